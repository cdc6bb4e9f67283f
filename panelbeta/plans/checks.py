"""Panel diagnostics: schema, quarantine, duplicates, funnels, null counts and coverage.

Each job reads the panel folder and returns a DataFrame. Where a plain SQL
statement can state the result exactly, it sits next to the job as a constant
(``*_SQL``) over views named after the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbeta import spec
from panelbeta.operators import quality as q
from panelbeta.operators.panel import regression_sample, universe_rows
from panelbeta.plans import sql_text as s
from panelbeta.session import job_path
from panelbeta.sources import read_panel, read_parquet, write_table


def panel_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required columns of the delivered panel: present (case-sensitive), type, usable."""
    return q.schema_check(spark, read_panel(spark, tables_dir))


QUARANTINE_SQL = f"""
SELECT security_id, date, delivered_at, source_file, reason FROM (
  SELECT *, CASE
    WHEN date IS NULL THEN 'null_date'
    WHEN {" OR ".join(f"NOT isfinite({c})" for c in ("ret", "srisk", *spec.FACTORS))} THEN 'nonfinite_value'
    WHEN srisk = 0 THEN 'zero_srisk'
    WHEN (aci_us IS NOT NULL AND aci_us NOT IN (0, 1)) OR (aci_usmc IS NOT NULL AND aci_usmc NOT IN (0, 1))
      THEN 'bad_flag'
  END AS reason
  FROM exposure_panel
) WHERE reason IS NOT NULL
"""


def panel_quarantine(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write invalid panel rows, each with its first reason, to their own table and return it.

    Valid rows stay available to the fits through ``quality.valid_rows``.
    """
    path = out_path or job_path(spark, "panel_quarantine", tables_dir)
    write_table(q.quarantine(read_panel(spark, tables_dir)), path)
    return read_parquet(spark, path).select("security_id", "date", "delivered_at", "source_file", "reason")


DUPLICATE_PANEL_KEYS_SQL = f"""
SELECT security_id, date, count(*) AS n_rows,
       count(DISTINCT ({", ".join(c for c in ("security_id", "asset_code", "name", "date", "country_gem4", "aci_us", "aci_usmc", "ret", "srisk", *spec.FACTORS, "source_file", "delivered_at"))})) AS n_versions,
       count(DISTINCT delivered_at) AS n_deliveries,
       min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at
FROM exposure_panel GROUP BY security_id, date HAVING count(*) > 1
"""


def duplicate_panel_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Security-months with more than one row: rows, distinct versions, deliveries and delivery span."""
    return q.duplicate_keys(read_panel(spark, tables_dir)).select(
        "security_id", "date", "n_rows", "n_versions", "n_deliveries", "first_delivered_at", "last_delivered_at"
    )


FILTER_FUNNEL_BY_DATE_SQL = f"""
SELECT date, count(*) AS n_rows,
       count(*) FILTER (WHERE {s.UNIVERSE}) AS n_universe,
       count(*) FILTER (WHERE {s.UNIVERSE} AND {s.COUNTRY}) AS n_country,
       count(*) FILTER (WHERE {s.SAMPLE}) AS n_complete
FROM exposure_panel GROUP BY date
"""


def filter_funnel_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, rows left after each preparation step: all, universe, country, complete."""
    return q.filter_funnel(read_panel(spark, tables_dir))


FACTOR_NULL_COUNTS_SQL = (
    f"WITH u AS (SELECT * FROM exposure_panel WHERE {s.UNIVERSE} AND {s.COUNTRY}),\n"
    "v AS (\n"
    + "\n  UNION ALL ".join(
        f"SELECT date, '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM u" for c in ("ret", "srisk", *spec.FACTORS)
    )
    + "\n)\nSELECT date, column_name, count(*) AS n_rows, count(*) FILTER (WHERE v IS NULL) AS n_null,\n"
    "       count(*) FILTER (WHERE NOT isfinite(v)) AS n_nan\nFROM v GROUP BY date, column_name\n"
)


def factor_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and input column (ret, srisk, 62 factors): universe US rows, nulls, NaN or infinite values."""
    rows = universe_rows(read_panel(spark, tables_dir)).where(F.col("country_gem4") == spec.DEFAULT_COUNTRY)
    return q.null_counts(rows, ["ret", "srisk", *spec.FACTORS])


def _one_hot_sql() -> tuple[str, str]:
    ones = " + ".join(f"CAST({c} = 1 AS INTEGER)" for c in spec.INDUSTRY_FACTORS)
    zeros = " + ".join(f"CAST({c} = 0 AS INTEGER)" for c in spec.INDUSTRY_FACTORS)
    total = " + ".join(spec.INDUSTRY_FACTORS)
    in_unit = " AND ".join(f"{c} BETWEEN 0 AND 1" for c in spec.INDUSTRY_FACTORS)
    one_hot = f"(({ones}) = 1 AND ({zeros}) = {len(spec.INDUSTRY_FACTORS) - 1})"
    frac = f"(NOT {one_hot} AND {in_unit} AND abs(({total}) - 1e0) <= 1e-9)"
    return one_hot, frac


_ONE_HOT, _FRACTIONAL = _one_hot_sql()

INDUSTRY_EXPOSURE_SUMS_SQL = f"""
SELECT date, count(*) AS n_obs,
       count(*) FILTER (WHERE {_ONE_HOT}) AS n_one_hot,
       count(*) FILTER (WHERE {_FRACTIONAL}) AS n_fractional,
       count(*) FILTER (WHERE NOT {_ONE_HOT} AND NOT {_FRACTIONAL}) AS n_other
FROM exposure_panel WHERE {s.SAMPLE} GROUP BY date
"""


def industry_exposure_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, sample rows whose industry exposures are one-hot, fractional or other."""
    return q.industry_mix(regression_sample(read_panel(spark, tables_dir)))


MISSING_MONTHS_SQL = f"""
WITH m AS (
  SELECT DISTINCT CAST(date_trunc('month', date) AS DATE) AS month
  FROM exposure_panel WHERE {s.SAMPLE} AND date IS NOT NULL
), span AS (SELECT min(month) AS lo, max(month) AS hi FROM m)
SELECT CAST(last_day(CAST(g.month AS DATE)) AS DATE) AS date
FROM span, generate_series(span.lo, span.hi, INTERVAL 1 MONTH) AS g(month)
WHERE span.lo IS NOT NULL AND CAST(g.month AS DATE) NOT IN (SELECT month FROM m)
"""


def missing_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month ends inside the sample's span that have no sample row (gaps in the monthly series)."""
    return q.missing_months(regression_sample(read_panel(spark, tables_dir)))


OBS_PER_DATE_SQL = f"SELECT date, count(*) AS n_obs FROM exposure_panel WHERE {s.SAMPLE} GROUP BY date"


def obs_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regression-sample rows per month (the n_obs of every monthly fit)."""
    return regression_sample(read_panel(spark, tables_dir)).groupBy("date").agg(F.count(F.lit(1)).alias("n_obs"))


DISTINCT_DATES_SQL = f"""
SELECT count(DISTINCT date) AS n_dates, coalesce(bool_or(date IS NULL), false) AS has_null_date,
       min(date) AS first_date, max(date) AS last_date
FROM exposure_panel WHERE {s.SAMPLE}
"""


def distinct_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null sample months, whether a null date occurs, and the first and last month."""
    sample = regression_sample(read_panel(spark, tables_dir))
    return sample.agg(
        F.count_distinct("date").alias("n_dates"),
        F.coalesce(F.bool_or(F.col("date").isNull()), F.lit(False)).alias("has_null_date"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


APPROX_SECURITIES_PER_DATE_SQL = """
SELECT date, count(DISTINCT security_id) AS n_securities_approx, count(*) AS n_rows
FROM exposure_panel GROUP BY date
"""


def approx_securities_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct securities per delivered month (exact below 4096), with exact row counts."""
    return q.approx_distinct_per_key(read_panel(spark, tables_dir)).select("date", "n_securities_approx", "n_rows")

