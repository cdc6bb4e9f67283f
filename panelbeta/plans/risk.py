"""What the factor returns say about risk and about the universe's return.

Both jobs start from the monthly 62-factor betas and apply them to the rows of the same
regression sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelbeta import spec
from panelbeta.operators.matrices import apply_by_date
from panelbeta.plans.fits import load_sample, multivariate_solution
from panelbeta.session import cut_lineage, job_path
from panelbeta.sources import read_parquet, write_table

def trailing_covariances(betas: DataFrame, window: int = 36) -> DataFrame:
    """Sample covariance matrix of the ``betas`` vectors of the ``window`` dates before each date.

    Dates are counted, not months; a date with fewer earlier ones has no row. There is one
    vector per date, so one task can order them all.
    """
    earlier = Window.orderBy("date").rowsBetween(-window, -1)
    past = betas.where("date is not null").select("date", F.collect_list("betas").over(earlier).alias("past"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.cov(np.array(p), rowvar=False).tolist() for p in batch.column("past").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("date"), pa.array(found, pa.list_(pa.list_(pa.float64())))], ["date", "covariance"])

    return past.where(F.size("past") == window).repartition("date").mapInArrow(run, "date date, covariance array<array<double>>")


def _annual_risk(x: np.ndarray, covariance: np.ndarray) -> np.ndarray:
    # Rounding can push the variance of a riskless mix just below 0.
    return np.sqrt(spec.PERIODS_PER_YEAR * np.maximum(np.einsum("ij,ij->i", x @ covariance, x), 0))


def run_risk_forecast(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write each date's factor covariance and each security's risk forecast; return both tables."""
    sample = load_sample(spark, tables_dir)
    betas = cut_lineage(multivariate_solution(sample).select("date", "betas"))
    write_table(trailing_covariances(betas), f"{out_dir}/covariances", sort_by=["date"])
    covariances = read_parquet(spark, f"{out_dir}/covariances")

    rows = sample.withColumn("specific_risk", F.abs(spec.RISK))
    forecasts = apply_by_date(
        rows,
        covariances.withColumnRenamed("covariance", "matrix"),
        spec.FACTORS,
        ["security_id", "date", "delivered_at", "specific_risk"],
        T.StructField("factor_risk", T.DoubleType()),
        _annual_risk,
    )
    total = F.sqrt(F.col("factor_risk") * F.col("factor_risk") + F.col("specific_risk") * F.col("specific_risk"))
    forecasts = forecasts.select("security_id", "date", "delivered_at", "factor_risk", "specific_risk", total.alias("total_risk"))
    write_table(forecasts, f"{out_dir}/forecasts")
    return covariances, read_parquet(spark, f"{out_dir}/forecasts")


def security_risk_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Annual risk of each security and month: factor risk by the trailing 36-date covariance, specific and total.

    Only factor returns of earlier dates enter a forecast. Dates with fewer than 36 earlier
    ones have none. Covariances and forecasts are written as tables, replacing earlier ones.
    """
    _, forecasts = run_risk_forecast(spark, tables_dir, out_dir or job_path(spark, "risk_forecast", tables_dir))
    return forecasts


def universe_return_attribution(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The universe's equal-weighted return of each month, split over the 62 factors and a specific rest.

    A factor contributes its mean exposure times its return; the rest is the mean residual.
    Written as a table sorted by date, replacing earlier output.
    """
    sample = load_sample(spark, tables_dir)
    betas = multivariate_solution(sample).select(F.col("date").alias("_date"), "betas")
    means = sample.groupBy("date").agg(
        F.avg("ret").alias("mean_ret"), F.array(*(F.avg(f) for f in spec.FACTORS)).alias("means")
    )
    both = means.join(betas, F.col("date").eqNullSafe(F.col("_date"))).withColumn("names", F.array(*map(F.lit, spec.FACTORS)))
    split = F.zip_with("means", "betas", lambda x, b: x * b)
    rest = F.col("mean_ret") - F.aggregate(split, F.lit(0.0), lambda a, b: a + b)
    parts = both.withColumn("split", split).select(
        "date",
        "mean_ret",
        F.posexplode(F.concat("split", F.array(rest))).alias("position", "contribution"),
        *("means", "betas", "names"),
    )

    def tidy(column):
        return F.when(F.abs(column) < 1e-9, 0.0).otherwise(column)

    parts = parts.select(
        "date",
        F.coalesce(F.get("names", "position"), F.lit("specific")).alias("source"),
        tidy(F.get("means", "position")).alias("exposure"),
        F.get("betas", "position").alias("factor_return"),
        tidy(F.col("contribution")).alias("contribution"),
        "mean_ret",
        "position",
    )
    path = out_path or job_path(spark, "return_attribution", tables_dir)
    write_table(parts, path, sort_by=["date", "position"])
    return read_parquet(spark, path).drop("position")
