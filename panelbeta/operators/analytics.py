"""Reporting on monthly factor returns: mean / Sharpe summaries and trailing means.

Inputs are small (one row per month, or per month and factor), so these are
plain aggregates and window functions. The trailing windows count rows, not
calendar months: a missing month is simply skipped, and a window is null unless
it holds ``n`` rows that are all non-null.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelbeta import spec
from panelbeta.functions.columns import sharpe_ratio


def factor_list(spark: SparkSession, factors: Sequence[str]) -> DataFrame:
    """A (factor, position) table for an ordered factor list."""
    schema = T.StructType(
        [T.StructField("factor", T.StringType(), False), T.StructField("position", T.IntegerType(), False)]
    )
    return spark.createDataFrame([(f, i) for i, f in enumerate(factors)], schema)


def catalog_list(catalog: DataFrame, position_col: str) -> DataFrame:
    """The (factor, position) list the catalog defines through one of its position columns."""
    return catalog.where(F.col(position_col).isNotNull()).select(
        "factor", F.col(position_col).cast("int").alias("position")
    )


def catalog_names(catalog: DataFrame, position_col: str) -> list[str]:
    """Factor names of a catalog list in position order (the catalog is a fixed, small table)."""
    rows = catalog_list(catalog, position_col).orderBy("position").collect()
    return [r["factor"] for r in rows]


def wide_to_long(betas_wide: DataFrame, keys: Sequence[str], factors: Sequence[str]) -> DataFrame:
    """Unpivot one column per factor to (keys..., factor, beta) rows; null betas are kept."""
    return betas_wide.unpivot(list(keys), list(factors), "factor", "beta")


def factor_summary(
    betas_long: DataFrame,
    factors: DataFrame,
    *,
    periods_per_year: int = spec.PERIODS_PER_YEAR,
    mean_digits: int = 6,
    sharpe_digits: int = 3,
) -> DataFrame:
    """Mean and annualised Sharpe ratio of each listed factor's series.

    ``betas_long`` has ``factor`` and ``beta`` columns (one row per period and factor);
    ``factors`` is the (factor, position) list to report. ``mean`` is the average of
    the non-null values rounded half to even; ``sharpe`` is sqrt(periods) * unrounded
    mean / sample standard deviation, rounded half to even, and null with fewer than
    two values or zero spread. Every listed factor gets a row, with null mean if it
    has no values.
    """
    stats = (
        betas_long.select("factor", "beta")
        .join(factors.select("factor"), "factor")
        .groupBy("factor")
        .agg(
            F.avg("beta").alias("_m"),
            F.stddev_samp("beta").alias("_s"),
            F.count("beta").alias("_n"),
        )
    )
    out = factors.join(stats, "factor", "left")
    return out.select(
        "factor",
        F.col("position").cast("int").alias("position"),
        F.bround(F.col("_m"), mean_digits).alias("mean"),
        F.bround(sharpe_ratio(F.col("_m"), F.col("_s"), F.col("_n"), periods_per_year), sharpe_digits).alias(
            "sharpe"
        ),
    )


def trailing_means(series: DataFrame, factors: Sequence[str], window: int, order_col: str = spec.DATE) -> DataFrame:
    """Trailing ``window``-row mean of each factor column of a one-row-per-period series.

    Rows are ordered by ``order_col`` with nulls first. The series has one row per
    period, so the unpartitioned window holds at most the number of periods.
    """
    w = Window.orderBy(F.col(order_col).asc_nulls_first()).rowsBetween(1 - window, 0)
    cols = [
        F.when(F.count(F.col(f)).over(w) == window, F.avg(F.col(f)).over(w)).alias(f) for f in factors
    ]
    return series.select(order_col, *cols)


def trailing_means_long(
    betas_long: DataFrame, window: int, order_col: str = spec.DATE, by: Sequence[str] = ("factor",)
) -> DataFrame:
    """Trailing ``window``-row mean of ``beta`` within each factor, in ``order_col`` order."""
    w = (
        Window.partitionBy(*by)
        .orderBy(F.col(order_col).asc_nulls_first())
        .rowsBetween(1 - window, 0)
    )
    return betas_long.withColumn(
        "trailing_mean", F.when(F.count("beta").over(w) == window, F.avg("beta").over(w))
    )


def scorecard(
    betas_long: DataFrame, factors: DataFrame, *, periods_per_year: int = spec.PERIODS_PER_YEAR, order_col: str = spec.DATE
) -> DataFrame:
    """Mean, volatility, t-statistic, total and worst drawdown of each factor's series.

    ``betas_long`` has one row per period and factor, ``factors`` a ``factor`` column with the
    factors to rate, each of which gets a row. The drawdown is the greatest fall of the running
    sum below its highest earlier value, the start at 0 included.
    """
    upto = Window.partitionBy("factor").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    running = betas_long.withColumn("_sum", F.sum("beta").over(upto))
    fall = F.greatest(F.lit(0.0), F.max("_sum").over(upto)) - F.col("_sum")
    stats = running.withColumn("_fall", fall).groupBy("factor").agg(
        F.count("*").alias("n_months"),
        F.avg("beta").alias("mean"),
        F.stddev_samp("beta").alias("_s"),
        F.sum("beta").alias("total"),
        F.max("_fall").alias("max_drawdown"),
    )
    rated = factors.join(stats, "factor", "left").na.fill(0, ["n_months"])
    return rated.withColumns(
        {
            "volatility": math.sqrt(periods_per_year) * F.col("_s"),
            "t_stat": F.when(F.col("_s") != 0, F.sqrt("n_months") * F.col("mean") / F.col("_s")),
        }
    ).drop("_s")
