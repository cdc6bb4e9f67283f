"""Data-quality checks and diagnostics of the exposure panel.

Every check is a single aggregation (or a projection) over the panel, written with
built-in expressions, so it runs with partial aggregation before the shuffle and
never funnels a hot month's rows into one task. Wide per-column counts are
computed as one aggregation over all columns and unpivoted afterwards, instead
of unpivoting the panel itself (which would multiply its rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelbeta import spec
from panelbeta.functions.columns import any_nonfinite, any_of, nonfinite_sql, quote, universe_flag
from panelbeta.operators.panel import complete_condition, country_condition

_NUMERIC = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)


def required_columns(factors: Sequence[str] = spec.FACTORS) -> list[str]:
    """Columns every regression job needs, in check order."""
    return ["date", "aci_us", "aci_usmc", "country_gem4", "ret", "srisk", *factors]


def schema_check(spark: SparkSession, df: DataFrame, factors: Sequence[str] = spec.FACTORS) -> DataFrame:
    """One row per required column: whether it exists (case-sensitive), its type, and whether it is usable.

    Only the DataFrame's schema is inspected; no data is read.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    rows = []
    for pos, name in enumerate(required_columns(factors)):
        typ = fields.get(name)
        if typ is None:
            ok = False
        elif name == "date":
            ok = isinstance(typ, T.DateType)
        elif name == "country_gem4":
            ok = isinstance(typ, T.StringType)
        else:
            ok = isinstance(typ, _NUMERIC)
        rows.append((name, pos, typ is not None, None if typ is None else typ.simpleString(), ok))
    schema = T.StructType(
        [
            T.StructField("column_name", T.StringType(), False),
            T.StructField("position", T.IntegerType(), False),
            T.StructField("present", T.BooleanType(), False),
            T.StructField("data_type", T.StringType(), True),
            T.StructField("ok", T.BooleanType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


class SchemaError(ValueError):
    """A delivered panel lacks a required column or has one of an unusable type."""


def require_schema(df: DataFrame, factors: Sequence[str] = spec.FACTORS) -> None:
    """Stop the calling job when the panel lacks a required column or has an unusable type."""
    report = schema_check(df.sparkSession, df, factors).where(~F.col("ok")).collect()
    if report:
        bad = ", ".join(f"{r['column_name']} ({r['data_type'] or 'missing'})" for r in report)
        raise SchemaError(f"panel is not usable for regressions: {bad}")


def quarantine_reason(
    factors: Sequence[str] = spec.FACTORS, flags: Sequence[str] = spec.UNIVERSE_FLAGS
) -> Column:
    """The first reason a row is invalid, or null for a valid row.

    Order: null date; NaN or infinite value in ret, srisk or a factor; zero srisk;
    a universe flag that is neither null, 0 nor 1. Nulls alone are not invalid.
    """
    values = ["ret", "srisk", *factors]
    bad_flag = any_of(F.col(f).isNotNull() & ~F.col(f).isin(0, 1) for f in flags)
    return (
        F.when(F.col("date").isNull(), F.lit("null_date"))
        .when(any_nonfinite(values), F.lit("nonfinite_value"))
        .when(F.col("srisk") == 0, F.lit("zero_srisk"))
        .when(bad_flag, F.lit("bad_flag"))
    )


def quarantine(panel: DataFrame, factors: Sequence[str] = spec.FACTORS) -> DataFrame:
    """Invalid rows with their reason: security_id, date, delivered_at, source_file, reason."""
    return (
        panel.withColumn("reason", quarantine_reason(factors))
        .where(F.col("reason").isNotNull())
        .select("security_id", "date", "delivered_at", "source_file", "reason")
    )


def valid_rows(panel: DataFrame, factors: Sequence[str] = spec.FACTORS) -> DataFrame:
    """The rows :func:`quarantine` leaves for the fits."""
    return panel.where(quarantine_reason(factors).isNull())


def filter_funnel(
    panel: DataFrame,
    factors: Sequence[str] = spec.FACTORS,
    country: str | None = spec.DEFAULT_COUNTRY,
    keys: Sequence[str] = ("date",),
) -> DataFrame:
    """Rows per key surviving each preparation step: all, universe, country, complete."""
    uni = universe_flag()
    ctry = uni & country_condition(country)
    comp = ctry & complete_condition(factors)
    return panel.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(uni).alias("n_universe"),
        F.count_if(ctry).alias("n_country"),
        F.count_if(F.coalesce(comp, F.lit(False))).alias("n_complete"),
    )


def null_counts(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("date",)
) -> DataFrame:
    """Per key and column: rows, nulls, and NaN-or-infinite values (one aggregation, then unpivot)."""
    aggs = ["count(1) AS _n"]
    for i, c in enumerate(columns):
        aggs.append(f"count_if({quote(c)} IS NULL) AS _null{i}")
        aggs.append(f"count_if({nonfinite_sql(c)}) AS _nan{i}")
    wide = rows.groupBy(*keys).agg(*[F.expr(a) for a in aggs])
    entries = ", ".join(
        f"named_struct('column_name', '{c}', 'n_null', _null{i}, 'n_nan', _nan{i})" for i, c in enumerate(columns)
    )
    return wide.selectExpr(*[quote(k) for k in keys], "_n AS n_rows", f"inline(array({entries}))").select(
        *keys, "column_name", "n_rows", "n_null", "n_nan"
    )


def industry_mix(sample: DataFrame, industries: Sequence[str] = spec.INDUSTRY_FACTORS, tol: float = 1e-9) -> DataFrame:
    """Per date: rows whose industry exposures are one-hot, fractional (in [0, 1], summing to 1) or other."""
    ones = " + ".join(f"CAST({quote(c)} = 1 AS INT)" for c in industries)
    zeros = " + ".join(f"CAST({quote(c)} = 0 AS INT)" for c in industries)
    total = " + ".join(quote(c) for c in industries)
    in_unit = " AND ".join(f"{quote(c)} BETWEEN 0 AND 1" for c in industries)
    one_hot = f"(({ones}) = 1 AND ({zeros}) = {len(industries) - 1})"
    fractional = f"(NOT {one_hot} AND {in_unit} AND abs(({total}) - 1.0D) <= {tol!r}D)"
    return sample.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.expr(f"count_if({one_hot})").alias("n_one_hot"),
        F.expr(f"count_if({fractional})").alias("n_fractional"),
        F.expr(f"count_if(NOT {one_hot} AND NOT {fractional})").alias("n_other"),
    )


def missing_months(sample: DataFrame, date_col: str = "date") -> DataFrame:
    """Month ends inside the sample's span (earliest to latest non-null date) with no sample row."""
    months = (
        sample.where(F.col(date_col).isNotNull())
        .select(F.trunc(F.col(date_col), "month").alias("month"))
        .distinct()
    )
    span = months.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).where(F.col("lo").isNotNull())
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month"))
    gaps = calendar.join(months, "month", "left_anti")
    return gaps.select(F.last_day("month").alias(date_col))


def duplicate_keys(panel: DataFrame, keys: Sequence[str] = spec.KEY_COLUMNS) -> DataFrame:
    """Keys with more than one row: row count, distinct versions, distinct deliveries, delivery span.

    Versions compare whole rows; grouping treats null as equal to null and NaN as equal to NaN.
    Only a 128-bit digest of each row is shuffled, and repeats of a row shrink to one before that.
    """
    columns = ", ".join(quote(c) for c in panel.columns)
    # Hashes pass over nulls, so their places count too.
    nulls = ", ".join(f"{quote(c)} IS NULL" for c in panel.columns)
    digest = [F.expr(f"xxhash64({seed}, {columns}, {nulls})").alias(f"_digest{seed}") for seed in (1, 2)]
    versions = panel.select(*keys, "delivered_at", *digest).groupBy(*keys, "delivered_at", "_digest1", "_digest2").count()
    deliveries = versions.groupBy(*keys, "delivered_at").agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_versions"))
    found = deliveries.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_versions").alias("n_versions"),
        F.count("delivered_at").alias("n_deliveries"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
    )
    return found.where("n_rows > 1")


def file_counts(panel: DataFrame) -> DataFrame:
    """Per delivered file: rows read, rows kept by the universe filter, share kept, delivery span."""
    return panel.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(universe_flag()).alias("rows_kept"),
        (F.count_if(universe_flag()) / F.count(F.lit(1))).alias("share_kept"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
    )


def approx_distinct_per_key(
    panel: DataFrame,
    value: str = "security_id",
    keys: Sequence[str] = ("date",),
    *,
    alias: str = "n_securities_approx",
    lg_nom_entries: int = 14,
) -> DataFrame:
    """Approximate distinct ``value`` count per key with a mergeable theta sketch, plus exact row count.

    A theta sketch with 2^12 nominal entries is exact below 4096 distinct values and
    has a relative standard error of about 1.6% above; its state is bounded, so a hot
    key costs one small sketch per task.
    """
    return panel.groupBy(*keys).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(F.col(value), lg_nom_entries)).cast("long").alias(alias),
        F.count(F.lit(1)).alias("n_rows"),
    )
