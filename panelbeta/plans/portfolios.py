"""Portfolios on the factor model: those behind the factor returns, the risk of any, and a test of forecasts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelbeta import spec
from panelbeta.operators import regression as reg
from panelbeta.operators.curation import latest_averages
from panelbeta.operators.grouped import fold_groups
from panelbeta.operators.matrices import apply_by_date, list_column
from panelbeta.operators.ranks import with_average_rank
from panelbeta.plans.fits import load_sample, multivariate_solution
from panelbeta.plans.risk import trailing_covariances
from panelbeta.session import cut_lineage, job_path
from panelbeta.sources import read_parquet, write_table

VECTOR = T.ArrayType(T.DoubleType())


def _tidy(value: Column, least: float) -> Column:
    return F.when(F.abs(value) < least, 0.0).otherwise(value)


def _dated_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_sample(spark, tables_dir, extra=F.col("date").isNotNull())


class Sides:
    """Per date, the sums of long and short holdings and half of all changes, from vectors ``now`` and ``before``."""

    def update(self, rows: pa.RecordBatch) -> np.ndarray:
        now, before = (rows.column(c).flatten().to_numpy().reshape(rows.num_rows, -1) for c in ("now", "before"))
        parts = np.maximum(now, 0), np.minimum(now, 0), np.abs(now - before) / 2
        return np.concatenate([x.sum(axis=0) for x in parts])

    def merge(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a + b

    def finish(self, key: dict, state: np.ndarray) -> pa.RecordBatch:
        vectors = [list_column(x[None]) for x in np.split(state, 3)]
        return pa.RecordBatch.from_arrays([pa.array([key["date"]], pa.date32()), *vectors], ["date", "long", "short", "turnover"])


def run_factor_portfolios(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write each security's holding in the 62 factor portfolios of a date, and their sides and turnover; return both."""
    sample = _dated_sample(spark, tables_dir)
    state = reg.fit_state(sample, [spec.DATE]).checkpoint()
    inverses = cut_lineage(reg.normal_inverses(state))
    # Holdings are linear in the exposures. Sums of these are mostly zeros, so they take much less to shuffle.
    sums = [F.sum(F.col(spec.WEIGHT) * F.col(f)).alias(f) for f in spec.FACTORS]
    summed = sample.groupBy("date", "security_id").agg(*sums)
    held = apply_by_date(summed, inverses, spec.FACTORS, ["date", "security_id"], T.StructField("h", VECTOR), lambda x, m: x @ m)
    each = [F.col("h")[i].alias(f) for i, f in enumerate(spec.FACTORS)]
    write_table(held.select("date", "security_id", *each), f"{out_dir}/holdings")
    holdings = read_parquet(spark, f"{out_dir}/holdings")

    # One row per date: a single task can order them.
    order = Window.orderBy("date")
    dates = reg.solve(state).select(
        "date", "betas", F.lag("date").over(order).alias("last_date"), F.lead("date").over(order).alias("next_date")
    )
    dates = cut_lineage(dates)
    rows = holdings.select("security_id", "date", F.array(*spec.FACTORS).alias("h"))
    rows = reg.join_by_key(rows, dates.drop("betas"), ["date"])
    own = Window.partitionBy("security_id").orderBy("date")
    none = F.array_repeat(F.lit(0.0), len(spec.FACTORS))
    stays = F.lead("date").over(own).eqNullSafe(F.col("next_date"))
    before = F.when(F.lag("date").over(own) == F.col("last_date"), F.lag("h").over(own))
    rows = rows.select("date", "next_date", "h", F.coalesce(before, none).alias("before"), stays.alias("stays"))
    # A security that is gone on the next date is sold there.
    sold = F.when(~F.col("stays"), F.struct(F.col("next_date").alias("date"), none.alias("now"), F.col("h").alias("before")))
    moves = rows.select(F.inline(F.array_compact(F.array(F.struct("date", F.col("h").alias("now"), "before"), sold))))
    sides = fold_groups(moves, ["date"], ["now", "before"], Sides(), "date date, long array<double>, short array<double>, turnover array<double>")

    names = F.array(*map(F.lit, spec.FACTORS)).alias("factor")
    both = reg.join_by_key(sides, dates.drop("next_date"), ["date"])
    each = both.select("date", "last_date", F.posexplode(F.arrays_zip(names, "long", "short", "betas", "turnover")).alias("position", "own"))
    report = each.select(
        "date",
        "position",
        F.col("own.factor").alias("factor"),
        _tidy(F.col("own.long"), 1e-7).alias("long"),
        _tidy(F.col("own.short"), 1e-7).alias("short"),
        F.col("own.betas").alias("factor_return"),
        F.when(F.col("last_date").isNotNull(), _tidy(F.col("own.turnover"), 1e-7)).alias("turnover"),
    )
    write_table(report, f"{out_dir}/report", sort_by=["date", "position"])
    return holdings, read_parquet(spark, f"{out_dir}/report").drop("position")


def factor_portfolios(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Long side, short side, return and turnover of the portfolio behind each monthly factor return.

    A beta is a weighted sum of returns; its weights are a portfolio that earns exactly this
    beta. Holdings are written with a column for each factor, replacing earlier output.
    """
    _, report = run_factor_portfolios(spark, tables_dir, out_dir or job_path(spark, "factor_portfolios", tables_dir))
    return report


def industry_holdings(levels: DataFrame) -> DataFrame:
    """One portfolio per date and industry: in equal weights, the securities most exposed to it.

    Of equally high exposures the first in the model's order counts.
    """
    exposures = F.array(*spec.INDUSTRY_FACTORS)
    names = F.array(*map(F.lit, spec.INDUSTRY_FACTORS))
    own = F.element_at(names, F.array_position(exposures, F.array_max(exposures)).cast("int"))
    held = levels.select("date", "security_id", own.alias("portfolio"))
    sizes = held.groupBy("date", "portfolio").agg((1 / F.count("*")).alias("weight"))
    return held.join(sizes, ["date", "portfolio"])


def run_portfolio_risk(
    spark: SparkSession, tables_dir: str, out_dir: str, holdings: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Write the risk report of ``holdings`` and those of them without a sample row; return both tables.

    ``holdings`` has ``portfolio``, ``date``, ``security_id`` and ``weight``; weights of
    repeated rows add up.
    """
    sample = _dated_sample(spark, tables_dir)
    levels = cut_lineage(latest_averages(sample, [spec.RISK, *spec.FACTORS]))
    if holdings is None:
        holdings = industry_holdings(levels)
    keys = ["portfolio", "date", "security_id"]
    holdings = holdings.groupBy(*keys).agg(F.sum(F.col("weight").cast("double")).alias("weight"))
    write_table(holdings.join(levels, ["date", "security_id"], "left_anti").select(*keys, "weight"), f"{out_dir}/unmatched")

    sums = [F.sum(F.col("weight") * F.col(f)).alias(f) for f in spec.FACTORS]
    specific = F.sum(F.pow(F.col("weight") * F.col(spec.RISK), 2)).alias("specific")
    totals = holdings.join(levels, ["date", "security_id"]).groupBy("date", "portfolio").agg(specific, *sums)
    betas = cut_lineage(multivariate_solution(sample).select("date", "betas"))
    covariances = cut_lineage(trailing_covariances(betas).withColumnRenamed("covariance", "matrix"))
    totals = totals.withColumn("x", F.array(*spec.FACTORS))
    kept = ["date", "portfolio", "specific", "x"]
    found = apply_by_date(totals, covariances, spec.FACTORS, kept, T.StructField("fx", VECTOR), lambda x, m: x @ m)

    parts = F.zip_with("x", "fx", lambda x, v: spec.PERIODS_PER_YEAR * x * v)
    found = found.withColumn("parts", F.concat(parts, F.array("specific")))
    variance = F.aggregate("parts", F.lit(0.0), lambda a, b: a + b)
    found = found.withColumn("total_risk", F.sqrt(F.greatest(variance, F.lit(0.0))))
    names = F.array(*map(F.lit, [*spec.FACTORS, "specific"]))
    each = found.select("date", "portfolio", "x", "total_risk", F.posexplode("parts").alias("position", "part"))
    share = F.when(F.col("total_risk") > 0, F.try_divide("part", "total_risk")).otherwise(0.0)
    report = each.select(
        "date",
        "portfolio",
        F.get(names, "position").alias("source"),
        _tidy(F.get("x", "position"), 1e-9).alias("exposure"),
        _tidy(share, 1e-9).alias("contribution"),
        "total_risk",
        "position",
    )
    write_table(report, f"{out_dir}/report", sort_by=["date", "portfolio", "position"])
    return read_parquet(spark, f"{out_dir}/report").drop("position"), read_parquet(spark, f"{out_dir}/unmatched")


def portfolio_risk_report(
    spark: SparkSession, tables_dir: str, holdings: DataFrame | None = None, out_dir: str | None = None
) -> DataFrame:
    """Annual risk of each portfolio and month, split over the 62 factors and specific risk.

    The parts add up to the total; a factor that hedges the others has a negative one.
    Without ``holdings`` there is one portfolio per industry. Dates with fewer than 36
    earlier ones have no covariance and no report.
    """
    out_dir = out_dir or job_path(spark, "portfolio_risk", tables_dir)
    return run_portfolio_risk(spark, tables_dir, out_dir, holdings)[0]


def trailing_premiums(betas: DataFrame, window: int = 36) -> DataFrame:
    """Mean ``betas`` vector of the ``window`` dates before each date, and before the end of the month after the last."""
    upcoming = betas.agg(F.max("date").alias("date")).where("date is not null")
    upcoming = upcoming.select(F.last_day(F.add_months("date", 1)).alias("date"), F.lit(None).cast(VECTOR).alias("betas"))
    earlier = Window.orderBy("date").rowsBetween(-window, -1)
    past = betas.select("date", "betas").union(upcoming).select("date", F.collect_list("betas").over(earlier).alias("past"))
    sums = F.aggregate("past", F.array_repeat(F.lit(0.0), len(spec.FACTORS)), lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
    return past.where(F.size("past") == window).select("date", F.transform(sums, lambda x: x / window).alias("premium"))


def run_return_forecasts(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write each security's return forecasts, the coming month's included, and their test; return both tables."""
    sample = _dated_sample(spark, tables_dir)
    premiums = cut_lineage(trailing_premiums(multivariate_solution(sample)))
    month = F.year("date") * 12 + F.month("date")
    # Exposures and returns come from the same rows, so these are read and reduced once for both.
    levels = latest_averages(sample, [spec.TARGET, *spec.FACTORS]).withColumn("month", month)
    newest = F.col("date") == F.max("date").over(Window.partitionBy("security_id", "month"))
    coming = premiums.select(F.col("date").alias("next_date"), (month - 1).alias("_month"), "premium")
    # One row per date of the panel, however many securities it has.
    paired = levels.withColumn("newest", newest).join(F.broadcast(coming), F.col("newest") & (F.col("month") == F.col("_month")), "left")
    forecast = reg.dot_product(spec.FACTORS, "premium").alias("forecast")
    paired = cut_lineage(paired.select("security_id", "date", spec.TARGET, "next_date", forecast))
    forecasts = paired.where("next_date is not null").select("security_id", F.col("next_date").alias("date"), "forecast")
    # A row stands here once for each date of the next month.
    returns = paired.select("security_id", "date", spec.TARGET).dropDuplicates(["security_id", "date"])
    write_table(forecasts.join(returns, ["security_id", "date"], "left"), f"{out_dir}/forecasts")

    stored = read_parquet(spark, f"{out_dir}/forecasts")
    tested = stored.where("ret is not null").withColumn("place", F.struct("forecast", "security_id"))
    ranked = with_average_rank(tested, ["date"], "place", "rank")
    sizes = tested.groupBy("date").agg(F.count("*").alias("n"))
    bucket = (1 + F.floor(10 * (F.col("rank").cast("long") - 1) / F.col("n"))).cast("int")
    report = reg.join_by_key(ranked, sizes, ["date"]).groupBy("date", bucket.alias("bucket"))
    report = report.agg(F.count("*").alias("n_pairs"), F.avg("forecast").alias("mean_forecast"), F.avg("ret").alias("mean_ret"))
    write_table(report, f"{out_dir}/report", sort_by=["date", "bucket"])
    return stored, read_parquet(spark, f"{out_dir}/report")


def return_forecast_backtest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast and realised mean returns in ten buckets of securities by forecast, per date.

    A forecast is the exposures of the month before times the mean factor returns of the 36
    dates before, so nothing of its own date enters. Forecasts are written as a table,
    replacing earlier output.
    """
    return run_return_forecasts(spark, tables_dir, out_dir or job_path(spark, "return_forecasts", tables_dir))[1]
