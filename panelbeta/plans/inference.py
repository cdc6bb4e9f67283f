"""How far the monthly factor returns can be trusted: their standard errors and what was known when."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbeta import spec
from panelbeta.operators import lsq_state as ls
from panelbeta.operators import regression as reg
from panelbeta.operators.matrices import list_column
from panelbeta.plans.fits import load_sample
from panelbeta.session import cut_lineage, job_path, shared_path
from panelbeta.sources import read_parquet, write_table


def _standard_errors(state: reg.FitState, solved: DataFrame, scores: DataFrame) -> DataFrame:
    """Per date ``std_error`` and ``robust_error``, arrays in factor order, beside the fit.

    ``scores`` holds the states of the exposures times weight and residual.
    """
    p = len(state.factors)
    spread = scores.select(F.col("date").alias("_date"), F.col("r").alias("scores"), F.col("r_rows").alias("n_scores"))
    fits = solved.select(F.col("date").alias("_fitted"), (F.col("n_obs") - F.col("rank")).alias("free"), "betas", "sse")
    joined = state.df.join(fits, F.col("date").eqNullSafe(F.col("_fitted"))).join(spread, F.col("date").eqNullSafe(F.col("_date")))
    kept = ["date", "n_obs", "free", "betas"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain, robust = np.empty((2, batch.num_rows, p))
            for i, row in enumerate(batch.select(["free", "sse", "nonzero", "r", "r_rows", "scores", "n_scores"]).to_pylist()):
                r = np.frombuffer(row["r"], "<f8").reshape(row["r_rows"], p + 2)
                scored = np.frombuffer(row["scores"], "<f8").reshape(row["n_scores"], p + 2)[:, :p]
                inverse = ls.normal_inverse(r, np.frombuffer(row["nonzero"], np.uint8) > 0, p, spec.DEFAULT_RCOND)
                plain[i] = np.sqrt(row["sse"] / max(row["free"], 1) * np.diag(inverse))
                robust[i] = np.linalg.norm(scored @ inverse, axis=0)
            columns = [*(batch.column(c) for c in kept), list_column(plain), list_column(robust)]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "std_error", "robust_error"])

    schema = "date date, n_obs long, free long, betas array<double>, std_error array<double>, robust_error array<double>"
    return joined.select(*kept, "sse", "nonzero", "r", "r_rows", "scores", "n_scores").mapInArrow(run, schema)


def factor_return_significance(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Monthly factor returns with standard errors and t-statistics, written as a table sorted by date.

    ``std_error`` takes the specific risks as right up to a common scale. ``robust_error``
    weighs each row by its own residual, so it also holds where they are not. Both are null
    in a month whose rows the factors fit exactly (``free`` is 0).
    """
    sample = load_sample(spark, tables_dir)
    state = reg.fit_state(sample, [spec.DATE]).checkpoint()
    solved = cut_lineage(reg.solve(state))
    rows = reg.fitted_values(sample.select("date", "ret", spec.WEIGHT, *spec.FACTORS), solved, ["date"], spec.FACTORS)
    score = F.pow(F.col(spec.WEIGHT) * (F.col("ret") - F.col("fitted")), 2)
    scores = reg.fit_state(rows.withColumn("_score", score), [spec.DATE], weight="_score")
    # Spark would rewrite the long formula of the residuals once for each set of factors to plan
    # a join above it, so the small scores are stored first.
    folder = shared_path(spark, "residual_scores", uuid.uuid4().hex)
    write_table(scores.df, folder)
    errors = _standard_errors(state, solved, read_parquet(spark, folder))

    names = F.array(*map(F.lit, spec.FACTORS))
    each = errors.withColumn("factor", names).select(
        "date", "n_obs", "free", F.posexplode(F.arrays_zip("factor", "betas", "std_error", "robust_error")).alias("position", "own")
    )

    def error(name: str) -> Column:
        # An exact fit leaves rounding errors only.
        value = F.col("own")[name]
        return F.when(F.col("free") > 0, F.when(value < 1e-8, 0.0).otherwise(value)).alias(name)

    out = each.select(
        "date", F.col("own.factor").alias("factor"), "position", "n_obs", "free", F.col("own.betas").alias("beta"), error("std_error"), error("robust_error")
    ).withColumn("t_stat", F.when(F.col("std_error") > 0, F.try_divide("beta", "std_error")))
    path = out_path or job_path(spark, "factor_return_significance", tables_dir)
    write_table(out, path, sort_by=["date", "position"])
    return read_parquet(spark, path)


def factor_return_vintages(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Each month's factor returns as they were known at the end of every later month with a delivery.

    A vintage is fitted on the rows delivered until then (months in UTC), so a backtest that
    reads the last vintage before its own date uses no hindsight. Rows are read once: the
    state of a vintage is that of the one before, joined with the rows delivered since.
    Written as a table sorted by date, replacing earlier output.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("delivered_at").cast("timestamp")) / 86400).cast("int"))
    sample = load_sample(spark, tables_dir).withColumn("known_at", F.last_day(day))
    keys = [spec.DATE, "known_at"]
    solved = reg.solve(reg.running_state(reg.fit_state(sample, keys)))
    out = reg.betas_long(solved, keys, {"full": spec.FACTORS}).select(*keys, "factor", "position", "n_obs", "beta")
    path = out_path or job_path(spark, "factor_return_vintages", tables_dir)
    write_table(out, path, sort_by=[*keys, "position"])
    return read_parquet(spark, path)
