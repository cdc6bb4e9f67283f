"""Curated panel: latest delivered versions, applied corrections and their effect on the fits.

The curated panel has one row per (security_id, date): the latest delivered
version (greatest delivered_at, then greatest source_file), with each cell's latest
correction applied when it was issued after that delivery. Corrections name their
column in free text; names are matched ignoring case and surrounding white space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbeta import spec
from panelbeta.operators import curation as cur
from panelbeta.operators import regression as reg
from panelbeta.operators.panel import landed_layout, regression_sample
from panelbeta.plans import sql_text as s
from panelbeta.plans.fits import long_betas, multivariate_solution
from panelbeta.plans.ingest import landed_schema
from panelbeta.session import cut_lineage, job_path
from panelbeta.sources import (
    overwrite_partitions,
    read_corrections,
    read_panel,
    read_partitioned,
    upsert_by_key,
)

_LATEST_SUBQUERY = """(
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY security_id, date ORDER BY delivered_at DESC, source_file DESC) AS rn
    FROM exposure_panel
  ) WHERE rn = 1
)"""

PANEL_DEDUP_LATEST_SQL = f"SELECT {s.LANDED} FROM {_LATEST_SUBQUERY}"


def panel_dedup_latest(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """One row per security and month, the latest delivered version; written as a date-partitioned table."""
    panel = read_panel(spark, tables_dir)
    latest = landed_layout(cur.latest_rows(panel))
    path = out_path or job_path(spark, "latest_panel", tables_dir)
    latest = cut_lineage(latest)
    overwrite_partitions(latest, path, ["date"])
    return latest


def curated_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest panel with applicable corrections applied (factor columns kept wide)."""
    panel = read_panel(spark, tables_dir)
    return cur.apply_corrections(cur.latest_rows(panel), read_corrections(spark, tables_dir))


def _winners_sql() -> str:
    return f"""(
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY security_id, date, column_name ORDER BY corrected_at DESC, correction_id DESC) AS rn
    FROM (SELECT *, {s.canonical_case("field")} AS column_name FROM panel_corrections)
    WHERE column_name IS NOT NULL
  ) WHERE rn = 1
)"""


CORRECTIONS_LATEST_SQL = (
    "SELECT security_id, date, column_name, correction_id, value, corrected_at FROM " + _winners_sql()
)


def corrections_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning correction per security, month and canonical column name."""
    return cur.winning_corrections(read_corrections(spark, tables_dir))


def _apply_sql() -> str:
    pivots = ",\n    ".join(
        f"max(corrected_at) FILTER (WHERE column_name = '{c}') AS \"ca_{c}\", "
        f"max(value) FILTER (WHERE column_name = '{c}') AS \"v_{c}\""
        for c in spec.VALUE_COLUMNS
    )
    fixed = {
        c: f'CASE WHEN f."ca_{c}" > l.delivered_at THEN f."v_{c}" ELSE l.{c} END' for c in spec.VALUE_COLUMNS
    }
    exposures = "list_value(" + ", ".join(f"CAST({fixed[c]} AS DOUBLE)" for c in spec.FACTORS) + ")"
    return f"""
WITH l AS {_LATEST_SUBQUERY},
f AS (SELECT security_id, date,
    {pivots}
  FROM {_winners_sql()} GROUP BY security_id, date)
SELECT l.security_id, l.asset_code, l.name, l.date, l.country_gem4, l.aci_us, l.aci_usmc,
       {fixed["ret"]} AS ret, {fixed["srisk"]} AS srisk, {exposures} AS exposures,
       l.source_file, l.delivered_at
FROM l LEFT JOIN f ON l.security_id = f.security_id AND l.date = f.date
"""


APPLY_PANEL_CORRECTIONS_SQL = _apply_sql()


def apply_panel_corrections(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Merge the latest applicable corrections into the latest panel and upsert it by security and month."""
    corrected = cut_lineage(landed_layout(curated_panel(spark, tables_dir)))
    path = out_path or job_path(spark, "corrected_panel", tables_dir)
    upsert_by_key(spark, path, corrected, ["security_id", "date"], "date")
    return corrected


def stored_corrected_panel(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a corrected-panel table written by :func:`apply_panel_corrections`."""
    return read_partitioned(spark, path, landed_schema(like))


CORRECTIONS_REJECTED_SQL = f"""
SELECT correction_id, CASE WHEN column_name IS NULL THEN 'unknown_field' ELSE 'no_panel_row' END AS reason
FROM (SELECT *, {s.canonical_case("field")} AS column_name FROM panel_corrections) c
WHERE column_name IS NULL
   OR NOT EXISTS (SELECT 1 FROM exposure_panel p WHERE p.security_id = c.security_id AND p.date = c.date)
"""


def corrections_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections that cannot apply, with reason 'unknown_field' or 'no_panel_row'."""
    return cur.rejected_corrections(read_corrections(spark, tables_dir), read_panel(spark, tables_dir))


def _restatement_sql() -> str:
    cols = [*spec.UNIVERSE_FLAGS, *spec.VALUE_COLUMNS]
    order = "delivered_at {d}, source_file {d}"
    base = f"""
WITH r AS (
  SELECT *,
    row_number() OVER (PARTITION BY security_id, date ORDER BY {order.format(d="ASC")}) AS rf,
    row_number() OVER (PARTITION BY security_id, date ORDER BY {order.format(d="DESC")}) AS rl
  FROM exposure_panel
), f AS (SELECT * FROM r WHERE rf = 1), l AS (SELECT * FROM r WHERE rl = 1)
"""
    parts = [
        f"SELECT f.security_id, f.date, '{c}' AS column_name, CAST(f.{c} AS DOUBLE) AS first_value, "
        f"CAST(l.{c} AS DOUBLE) AS latest_value, f.delivered_at AS first_delivered_at, "
        f"l.delivered_at AS latest_delivered_at FROM f JOIN l ON f.security_id = l.security_id "
        f"AND f.date IS NOT DISTINCT FROM l.date WHERE f.{c} IS DISTINCT FROM l.{c}"
        for c in cols
    ]
    return base + "\nUNION ALL\n".join(parts)


RESTATEMENT_DIFFS_SQL = _restatement_sql()


def restatement_diffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restated security-month and column: values of the first and latest delivery where they differ."""
    return cur.restatement_diffs(read_panel(spark, tables_dir))


def multivariate_betas_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly 62-factor betas fitted on the curated (deduplicated, corrected) panel."""
    return long_betas(multivariate_solution(regression_sample(curated_panel(spark, tables_dir))))


def controlled_betas_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Industry-controlled monthly style betas fitted on the curated panel."""
    return reg.controlled_fit(regression_sample(curated_panel(spark, tables_dir)))


def betas_diff_curated_vs_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and factor: raw and curated 62-factor betas, their difference, and both n_obs."""
    raw = long_betas(multivariate_solution(regression_sample(read_panel(spark, tables_dir))))
    curated = long_betas(multivariate_solution(regression_sample(curated_panel(spark, tables_dir))))
    r = raw.select(F.col("date").alias("r_date"), F.col("factor").alias("r_factor"), F.col("beta").alias("beta_raw"), F.col("n_obs").alias("n_raw"))
    c = curated.select(F.col("date").alias("c_date"), F.col("factor").alias("c_factor"), F.col("beta").alias("beta_curated"), F.col("n_obs").alias("n_cur"))
    joined = r.join(c, F.col("r_date").eqNullSafe(F.col("c_date")) & (F.col("r_factor") == F.col("c_factor")), "full_outer")
    return joined.select(
        F.when(F.col("r_factor").isNotNull(), F.col("r_date")).otherwise(F.col("c_date")).alias("date"),
        F.coalesce("r_factor", "c_factor").alias("factor"),
        "beta_raw",
        "beta_curated",
        (F.col("beta_curated") - F.col("beta_raw")).alias("diff"),
        F.coalesce(F.col("n_raw"), F.lit(0)).cast("long").alias("n_obs_raw"),
        F.coalesce(F.col("n_cur"), F.lit(0)).cast("long").alias("n_obs_curated"),
    )
