"""Factor-return reports: summaries, trailing means and the combined monthly report.

The factor lists come from ``factor_catalog``: ``summary_position`` orders the
mean / Sharpe summary and ``trailing_position`` the trailing-mean chart series.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbeta import spec
from panelbeta.functions.columns import position_of
from panelbeta.operators import analytics as an
from panelbeta.operators import regression as reg
from panelbeta.plans.fits import controlled_long, load_sample, long_betas
from panelbeta.session import cut_lineage, job_path
from panelbeta.sources import read_catalog, read_parquet, write_table


def factor_summary_multivariate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and annualised Sharpe of each summary factor's 62-factor monthly betas, in list order."""
    solved = reg.solve(reg.fit_state(load_sample(spark, tables_dir), ["date"], spec.FACTORS))
    catalog = read_catalog(spark, tables_dir)
    return an.factor_summary(long_betas(solved), an.catalog_list(catalog, "summary_position"))


def factor_scorecard(spark: SparkSession, tables_dir: str, first: Sequence[str] | None = None) -> DataFrame:
    """Rate all catalog factors by their monthly 62-factor betas, those of the list ``first`` at the top in its order.

    By default the list is the catalog's summary list. ``position`` is a factor's place in the
    list, or the list's length for the others, which follow in catalog order. Without any
    month all factors remain, with no values.
    """
    catalog = read_catalog(spark, tables_dir)
    names = an.catalog_names(catalog, "summary_position") if first is None else list(first)
    betas = long_betas(reg.solve(reg.fit_state(load_sample(spark, tables_dir), ["date"], spec.FACTORS)))
    factors = catalog.select("factor", F.col("position").alias("_catalog"), position_of("factor", names).alias("position"))
    rated = an.scorecard(betas.where("date is not null").select("date", "factor", "beta"), factors)
    columns = ("factor", "position", "n_months", "mean", "volatility", "t_stat", "total", "max_drawdown")
    return rated.orderBy("position", "_catalog").select(*columns)


def _controlled_wide_from_state(state: reg.FitState) -> DataFrame:
    return reg.controlled_wide(reg.solve(state, reg.controlled_models()), ["date"])


def _trailing(spark: SparkSession, tables_dir: str, wide: DataFrame, window: int) -> DataFrame:
    names = an.catalog_names(read_catalog(spark, tables_dir), "trailing_position")
    return an.trailing_means(wide, names, window)


def trailing_mean_36_controlled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 36-row means of the controlled betas of the catalog's chart factors."""
    return _trailing(spark, tables_dir, reg.controlled_fit(load_sample(spark, tables_dir)), 36)


def trailing_mean_12_controlled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 12-row means of the controlled betas of the catalog's chart factors."""
    return _trailing(spark, tables_dir, reg.controlled_fit(load_sample(spark, tables_dir)), 12)


def trailing_mean_36_multivariate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 36-row means of the 62-factor betas of the catalog's chart factors."""
    solved = reg.solve(reg.fit_state(load_sample(spark, tables_dir), ["date"], spec.FACTORS))
    wide = reg.betas_wide(solved, ["date"], spec.FACTORS)
    return _trailing(spark, tables_dir, wide, 36)


def trailing_mean_36_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 36-row mean of every factor's 62-factor monthly beta, as (date, factor, position, trailing_mean)."""
    solved = reg.solve(reg.fit_state(load_sample(spark, tables_dir), ["date"], spec.FACTORS))
    out = an.trailing_means_long(long_betas(solved), 36)
    return out.select("date", "factor", "position", "trailing_mean")


@dataclass
class FactorReport:
    """Everything the monthly report produces from one load of the panel."""

    summary: DataFrame
    multivariate_path: str
    controlled_path: str
    trailing_36: DataFrame
    trailing_12: DataFrame


def run_factor_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> FactorReport:
    """Monthly report from one load: write multivariate and controlled betas, summarise, smooth.

    The panel is scanned once: its per-month least-squares states are checkpointed
    to shared storage and every output (62-factor betas, 17 controlled fits, the
    summary and both trailing series) is solved from those states.
    """
    base = out_dir or job_path(spark, "factor_report", tables_dir)
    state = reg.fit_state(load_sample(spark, tables_dir), ["date"], spec.FACTORS).checkpoint()
    solved = cut_lineage(reg.solve(state, {"full": spec.FACTORS, **reg.controlled_models()}))

    multivariate = long_betas(solved.where(F.col("model") == "full"))
    mv_path = f"{base}/multivariate_betas"
    write_table(multivariate, mv_path, sort_by=["date", "position"])

    controlled = reg.controlled_wide(solved, ["date"])
    ctl_path = f"{base}/controlled_betas"
    write_table(controlled, ctl_path, sort_by=["date"])

    catalog = read_catalog(spark, tables_dir)
    summary = an.factor_summary(controlled_long(solved), an.catalog_list(catalog, "summary_position"))
    names = an.catalog_names(catalog, "trailing_position")
    stored = read_parquet(spark, ctl_path)
    trailing = {}
    for window in (36, 12):
        path = f"{base}/trailing_{window}"
        write_table(an.trailing_means(stored, names, window), path, sort_by=["date"])
        trailing[window] = read_parquet(spark, path)
    return FactorReport(
        summary=summary,
        multivariate_path=mv_path,
        controlled_path=ctl_path,
        trailing_36=trailing[36],
        trailing_12=trailing[12],
    )


def factor_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly report's summary table: mean and Sharpe of the controlled betas per summary factor."""
    return run_factor_report(spark, tables_dir).summary
