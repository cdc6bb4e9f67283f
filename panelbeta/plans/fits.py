"""Monthly factor-return jobs: every fit reads the panel folder and returns a DataFrame.

Each function takes ``(spark, tables_dir)``; ``tables_dir`` holds ``exposure_panel``
(and, where used, ``panel_corrections`` and ``factor_catalog``) as Parquet. Jobs that
persist results take an ``out_path``; without one they write under the session's
shared checkpoint folder.

The regression sample (see ``operators.panel``) is the universe rows of one
country with finite ret, srisk and exposures and a non-zero srisk, weighted by
1 / srisk^2; repeated and restated rows all count and a null date is its own
month. Fits are least-norm weighted least squares without intercept, singular
values at or below 1e-10 of the largest counting as zero; an industry with no
nonzero exposure in a month gets beta 0.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelbeta import spec
from panelbeta.operators import regression as reg
from panelbeta.operators import robust
from panelbeta.operators.panel import regression_sample
from panelbeta.operators.quality import require_schema
from panelbeta.plans import sql_text as s
from panelbeta.session import job_path
from panelbeta.sources import read_panel, read_parquet, upsert_by_key, write_table

LONG_COLUMNS = ("date", "factor", "position", "n_obs", "beta")


def load_sample(
    spark: SparkSession,
    tables_dir: str,
    *,
    country: str | None = spec.DEFAULT_COUNTRY,
    extra: Column | None = None,
) -> DataFrame:
    """The weighted regression sample of the panel stored in ``tables_dir``.

    Stops the job when the panel lacks a column that the regressions need.
    """
    panel = read_panel(spark, tables_dir)
    require_schema(panel)
    return regression_sample(panel, country=country, extra=extra)


def multivariate_solution(
    sample: DataFrame,
    keys: Sequence[str] = (spec.DATE,),
    *,
    weight: str | None = spec.WEIGHT,
    alpha: float | None = None,
    factors: Sequence[str] = spec.FACTORS,
) -> DataFrame:
    """Solution rows (model 'full') of the all-factor fit per key; ridge when ``alpha`` is given."""
    state = reg.fit_state(sample, keys, factors, weight=weight)
    alphas = None if alpha is None else {"full": alpha}
    return reg.solve(state, {"full": tuple(factors)}, alphas=alphas)


def long_betas(solved: DataFrame, keys: Sequence[str] = (spec.DATE,), factors: Sequence[str] = spec.FACTORS) -> DataFrame:
    """One row per key and factor: factor, 0-based position, n_obs, beta."""
    out = reg.betas_long(solved, keys, {"full": tuple(factors)})
    return out.select(*keys, "factor", "position", "n_obs", "beta")


def multivariate_betas(
    spark: SparkSession, tables_dir: str, *, country: str | None = spec.DEFAULT_COUNTRY, extra: Column | None = None
) -> DataFrame:
    """Monthly 62-factor betas as long rows (date, factor, position, n_obs, beta).

    ``country`` (None for all) and the condition ``extra`` choose the rows.
    """
    return long_betas(multivariate_solution(load_sample(spark, tables_dir, country=country, extra=extra)))


def multivariate_betas_job(
    spark: SparkSession,
    tables_dir: str,
    out_path: str | None = None,
    *,
    country: str | None = spec.DEFAULT_COUNTRY,
    extra: Column | None = None,
) -> DataFrame:
    """Fit the monthly 62-factor betas and write them as a table sorted by date, replacing earlier output.

    A rerun (for example after a stop) rewrites the whole table, so each date is
    stored exactly once. Returns the written table read back.
    """
    path = out_path or job_path(spark, "multivariate_betas", tables_dir)
    write_table(multivariate_betas(spark, tables_dir, country=country, extra=extra), path, sort_by=["date", "position"])
    return read_parquet(spark, path).select(*LONG_COLUMNS)


def multivariate_betas_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly 62-factor betas as (date, factor, position, beta, n_obs) rows."""
    return multivariate_betas(spark, tables_dir).select("date", "factor", "position", "beta", "n_obs")


def betas_array_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly 62-factor betas as one coefficient vector per month (date, n_obs, betas)."""
    solved = multivariate_solution(load_sample(spark, tables_dir))
    return solved.select("date", "n_obs", "betas")


def _stats_columns() -> list:
    return [
        F.col("sse"),
        F.col("wmean"),
        F.col("tss"),
        reg.r_squared().alias("r2"),
    ]


def fit_stats_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: n_obs, weighted sse, weighted mean return, centred weighted tss and R squared."""
    solved = multivariate_solution(load_sample(spark, tables_dir))
    return solved.select("date", "n_obs", *_stats_columns())


def multivariate_betas_with_stats_job(
    spark: SparkSession, tables_dir: str, out_path: str | None = None
) -> DataFrame:
    """Monthly 62-factor betas with the month's sse, tss and r2 on each row, written sorted by date."""
    solved = multivariate_solution(load_sample(spark, tables_dir)).withColumn("r2", reg.r_squared())
    out = reg.betas_long(solved, ["date"], {"full": spec.FACTORS}, extra=["sse", "tss", "r2"]).select(
        *LONG_COLUMNS, "sse", "tss", "r2"
    )
    path = out_path or job_path(spark, "multivariate_betas_with_stats", tables_dir)
    write_table(out, path, sort_by=["date", "position"])
    return read_parquet(spark, path).select(*LONG_COLUMNS, "sse", "tss", "r2")


def controlled_betas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and style: the style's beta in its fit with the 45 industries (wide: date, n_obs, styles)."""
    return reg.controlled_fit(load_sample(spark, tables_dir))


def controlled_betas_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Fit the industry-controlled style betas and write them sorted by date, replacing earlier output."""
    path = out_path or job_path(spark, "controlled_betas", tables_dir)
    write_table(controlled_betas(spark, tables_dir), path, sort_by=["date"])
    return read_parquet(spark, path).select("date", "n_obs", *spec.STYLE_FACTORS)


def controlled_long(solved: DataFrame, keys: Sequence[str] = (spec.DATE,), styles: Sequence[str] = spec.STYLE_FACTORS) -> DataFrame:
    """Controlled solutions as (keys, factor, position, beta, n_obs): each style's own beta."""
    names = F.create_map(*[x for i, s in enumerate(styles) for x in (F.lit(f"ctl_{s}"), F.struct(F.lit(s).alias("f"), F.lit(i).alias("p")))])
    tag = F.element_at(names, F.col("model"))
    return solved.where(tag.isNotNull()).select(
        *keys,
        tag["f"].alias("factor"),
        tag["p"].cast("int").alias("position"),
        F.col("betas")[0].alias("beta"),
        "n_obs",
    )


def controlled_betas_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The industry-controlled style betas as (date, factor, position, beta, n_obs) rows."""
    state = reg.fit_state(load_sample(spark, tables_dir), ["date"], spec.FACTORS)
    return controlled_long(reg.solve(state, reg.controlled_models()))


def ols_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the unweighted least-norm fit on all 62 factors over the same sample."""
    return long_betas(multivariate_solution(load_sample(spark, tables_dir), weight=None))


def ridge_by_date(spark: SparkSession, tables_dir: str, alpha: float = 1.0) -> DataFrame:
    """Per month, the weighted ridge fit on all 62 factors: min sum w*resid^2 + alpha*|beta|^2."""
    if not alpha > 0:
        raise ValueError("alpha must be positive")
    return long_betas(multivariate_solution(load_sample(spark, tables_dir), alpha=alpha))


def wls_pooled_all_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One weighted fit of returns on the 62 factors over every month pooled (factor, position, beta, n_obs)."""
    solved = multivariate_solution(load_sample(spark, tables_dir), keys=())
    return reg.betas_long(solved, [], {"full": spec.FACTORS}).select("factor", "position", "beta", "n_obs")


def multi_model_fits(
    spark: SparkSession, tables_dir: str, models: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Several models per month from one scan: 'full', 'styles' and 'ctl_<style>' by default.

    All models share the regression sample (complete in all 62 factors).
    """
    models = dict(models or spec.default_models())
    state = reg.fit_state(load_sample(spark, tables_dir), ["date"], spec.FACTORS)
    solved = reg.solve(state, models)
    return reg.betas_long(solved, ["date"], models).select("date", "model", "factor", "beta", "n_obs")


def betas_by_date_and_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and country (as stored, null its own group), the 62-factor weighted fit."""
    sample = load_sample(spark, tables_dir, country=None)
    solved = multivariate_solution(sample, keys=("date", "country_gem4"))
    return long_betas(solved, ("date", "country_gem4")).select(
        "date", "country_gem4", "factor", "position", "n_obs", "beta"
    )


SEGMENTS = {"all": "true", "us": "aci_us = 1", "usmc": "aci_usmc = 1"}


def betas_by_segment(
    spark: SparkSession,
    tables_dir: str,
    out_path: str | None = None,
    *,
    country: str | None = spec.DEFAULT_COUNTRY,
    segments: Mapping[str, str | Column] = SEGMENTS,
) -> DataFrame:
    """Fit the monthly 62-factor betas of several segments in one scan and write them as a table.

    ``segments`` names conditions on panel columns (SQL text or columns). A row counts in
    every segment whose condition is true for it, so segments may overlap.
    """
    conditions = [F.expr(c) if isinstance(c, str) else c for c in segments.values()]
    named = F.array(*(F.when(c, F.lit(name)) for name, c in zip(segments, conditions)))
    rows = load_sample(spark, tables_dir, country=country).withColumn("segment", F.explode(F.array_compact(named)))
    keys = ["segment", "date"]
    path = out_path or job_path(spark, "betas_by_segment", tables_dir)
    write_table(long_betas(multivariate_solution(rows, keys), keys), path, sort_by=["segment", "date", "position"])
    return read_parquet(spark, path).select("segment", *LONG_COLUMNS)


def huber_by_date(sample: DataFrame, k: float = 1.345) -> DataFrame:
    """The default estimator of :func:`robust_betas_by_date`: Huber's, on returns in units of monthly risk."""
    return robust.huber_fit(
        sample.withColumn("_scale", F.lit(math.sqrt(spec.PERIODS_PER_YEAR)) / F.abs(spec.RISK)), [spec.DATE], spec.FACTORS, k=k
    )


def robust_betas_by_date(
    spark: SparkSession, tables_dir: str, estimator: Callable[[DataFrame], DataFrame] = huber_by_date
) -> DataFrame:
    """Monthly 62-factor betas that extreme returns don't drive (date, n_obs, objective, betas).

    ``estimator`` takes the regression sample and returns these columns, one row per date.
    The default weighs a return by its square up to ``k`` monthly standard deviations from
    the fit, and beyond only by its size.
    """
    return estimator(load_sample(spark, tables_dir)).select("date", "n_obs", "objective", "betas")


def residual_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample row: fitted return under its month's betas and the residual (specific) return."""
    sample = load_sample(spark, tables_dir)
    solved = multivariate_solution(sample)
    rows = sample.select("security_id", "date", "delivered_at", "ret", F.col(spec.WEIGHT).alias("w"), *spec.FACTORS)
    fitted = reg.fitted_values(rows, solved, ["date"], spec.FACTORS)
    return fitted.select(
        "security_id", "date", "delivered_at", "ret", "w", "fitted", (F.col("ret") - F.col("fitted")).alias("resid")
    )


def design_rank_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: n_obs, industries present, numerical rank of the weighted design and its deficiency."""
    state = reg.fit_state(load_sample(spark, tables_dir), ["date"], spec.FACTORS)
    solved = reg.solve(state, {"full": spec.FACTORS, "industries": spec.INDUSTRY_FACTORS})
    out = solved.groupBy("date", "n_obs").agg(
        F.max(F.when(F.col("model") == "industries", F.col("n_nonzero"))).alias("n_industries"),
        F.max(F.when(F.col("model") == "full", F.col("rank"))).alias("design_rank"),
    )
    return out.select(
        "date",
        "n_obs",
        "n_industries",
        "design_rank",
        (F.lit(len(spec.FACTORS)) - F.col("design_rank")).cast("long").alias("deficiency"),
    )


def latest_date(panel: DataFrame):
    """The greatest non-null date of the panel (a single value), or None for an empty panel."""
    return panel.agg(F.max("date")).first()[0]


def betas_for_month(
    spark: SparkSession, tables_dir: str, month=None, out_path: str | None = None
) -> DataFrame:
    """Fit the 62-factor betas of one month (default: the panel's latest) and upsert them by date.

    Only that month's rows are read (the date filter reaches the scan). The stored
    betas table is partitioned by date; this run replaces only the month's partition.
    """
    panel = read_panel(spark, tables_dir)
    if month is None:
        month = latest_date(panel)
    if month is None:
        return long_betas(multivariate_solution(regression_sample(panel).where(F.lit(False))))
    sample = regression_sample(panel.where(F.col("date") == F.lit(month)))
    rows = long_betas(multivariate_solution(sample))
    from panelbeta.session import cut_lineage

    rows = cut_lineage(rows)
    path = out_path or job_path(spark, "monthly_betas", tables_dir)
    upsert_by_key(spark, path, rows, ["date", "factor"], "date")
    return rows


def betas_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` months of the 62-factor betas in date order (null date first), numbered 1..n."""
    sample = load_sample(spark, tables_dir)
    # Dates alone are read to find the months; only those are fitted.
    dates = sample.select(F.col("date").alias("_date")).distinct().orderBy(F.col("_date").asc_nulls_first()).limit(n)
    chosen = sample.join(F.broadcast(dates), F.col("date").eqNullSafe(F.col("_date")), "left_semi")
    numbered = multivariate_solution(chosen).withColumn(
        "row_number", F.row_number().over(Window.orderBy(F.col("date").asc_nulls_first())).cast("int")
    )
    out = reg.betas_long(numbered, ["row_number", "date"], {"full": spec.FACTORS})
    return out.select("row_number", "date", "factor", "position", "n_obs", "beta")


CROSS_SECTION_PROFILE_SQL = f"""
WITH s AS (SELECT date, ret, 1e0 / (srisk * srisk) AS w FROM exposure_panel WHERE {s.SAMPLE}),
a AS (
  SELECT date, count(*) AS n_obs, sum(w) AS sum_w, sum(w * ret) / sum(w) AS m,
         min(ret) AS min_ret, max(ret) AS max_ret
  FROM s GROUP BY date
)
SELECT a.date, a.n_obs, a.sum_w, a.m AS wmean_ret, sum(s.w * (s.ret - a.m) * (s.ret - a.m)) AS wtss,
       a.min_ret, a.max_ret
FROM a JOIN s ON a.date IS NOT DISTINCT FROM s.date
GROUP BY a.date, a.n_obs, a.sum_w, a.m, a.min_ret, a.max_ret
"""


def cross_section_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of the sample: n_obs, total weight, weighted mean, centred weighted tss, return range.

    The spread comes from the same mergeable state as the fits (no factors), which is
    numerically stable where a one-pass sum of squares is not.
    """
    state = reg.fit_state(load_sample(spark, tables_dir), ["date"], ())
    solved = reg.solve(state, {"mean": ()})
    return solved.select(
        "date",
        "n_obs",
        "sum_w",
        F.col("wmean").alias("wmean_ret"),
        F.col("tss").alias("wtss"),
        F.col("y_min").alias("min_ret"),
        F.col("y_max").alias("max_ret"),
    )
