"""Caller-supplied per-month functions (grouped map) over the panel.

``apply_per_group`` hands each group's rows to a caller function as a stream of
Arrow record batches, so the function can fold a large month batch by batch
instead of holding it whole, but the group still runs in one task. Estimators whose
partial results merge should run through ``operators.grouped.fold_groups``, which
never gathers a group in one task; ``StyleSlopes`` is such an estimator.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelbeta import spec
from panelbeta.operators.grouped import MergeableEstimator, fold_groups
from panelbeta.operators.panel import regression_sample
from panelbeta.sources import read_panel

GroupFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def apply_per_group(
    df: DataFrame, keys: Sequence[str], fn: GroupFunction, schema: T.StructType | str
) -> DataFrame:
    """Apply ``fn`` to each group's rows (an iterator of Arrow batches) and stack its outputs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from fn(batches)

    return df.groupBy(*keys).applyInArrow(run, schema)


STYLE_SLOPES_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("factor", T.StringType()),
        T.StructField("beta", T.DoubleType()),
        T.StructField("n_obs", T.LongType()),
    ]
)


class StyleSlopes:
    """Per group, the weighted slope of ``ret`` on each style alone, with intercept.

    A state is ``[n, sum w, mean y, mean x (k), sum w (x - mean x)^2 (k),
    sum w (x - mean x)(y - mean y) (k)]`` with weighted means. Two states merge by
    the pairwise update of means and co-moments, which stays accurate where raw
    power sums would cancel. A style that is constant in a month has no slope.
    """

    def __init__(self, styles: Sequence[str] = spec.STYLE_FACTORS[1:], target: str = "ret", weight: str = spec.WEIGHT):
        self.styles = list(styles)
        self.k = len(self.styles)
        self.target = target
        self.weight = weight

    @property
    def columns(self) -> list[str]:
        return [self.weight, self.target, *self.styles]

    def update(self, rows: pa.RecordBatch) -> np.ndarray:
        w = rows.column(self.weight).to_numpy(zero_copy_only=False).astype(np.float64)
        y = rows.column(self.target).to_numpy(zero_copy_only=False).astype(np.float64)
        x = np.column_stack([rows.column(c).to_numpy(zero_copy_only=False) for c in self.styles]).astype(np.float64)
        sw = float(w.sum())
        zeros = np.zeros(self.k)
        if sw <= 0:
            return np.concatenate([[len(y), 0.0, 0.0], zeros, zeros, zeros])
        my = float(w @ y) / sw
        mx = (w @ x) / sw
        xc = x - mx
        return np.concatenate([[len(y), sw, my], mx, w @ (xc * xc), (w * (y - my)) @ xc])

    def merge(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        k = self.k
        if a[1] <= 0 or b[1] <= 0:
            out = (b if a[1] <= 0 else a).copy()
            out[0] = a[0] + b[0]
            return out
        sw = a[1] + b[1]
        dy = b[2] - a[2]
        dx = b[3 : 3 + k] - a[3 : 3 + k]
        c = a[1] * b[1] / sw
        return np.concatenate(
            [
                [a[0] + b[0], sw, a[2] + dy * b[1] / sw],
                a[3 : 3 + k] + dx * b[1] / sw,
                a[3 + k : 3 + 2 * k] + b[3 + k : 3 + 2 * k] + dx * dx * c,
                a[3 + 2 * k :] + b[3 + 2 * k :] + dx * dy * c,
            ]
        )

    def finish(self, key: dict, state: np.ndarray) -> pa.RecordBatch:
        k = self.k
        n, sw = int(state[0]), state[1]
        mx, var, cov = state[3 : 3 + k], state[3 + k : 3 + 2 * k], state[3 + 2 * k :]
        # Rounding leaves a constant style a variance of order (1e-16 * mean)^2; treat that as zero.
        varies = (sw > 0) & (var > sw * (1e-12 * mx) ** 2)
        with np.errstate(divide="ignore", invalid="ignore"):
            beta = np.where(varies, cov / var, np.nan)
        return pa.RecordBatch.from_pydict(
            {
                "date": pa.array([key["date"]] * k, type=pa.date32()),
                "factor": pa.array(self.styles, type=pa.string()),
                "beta": pa.array(beta, type=pa.float64(), mask=np.isnan(beta)),
                "n_obs": pa.array([n] * k, type=pa.int64()),
            }
        )


def style_slopes(styles: Sequence[str] = spec.STYLE_FACTORS[1:]) -> GroupFunction:
    """``StyleSlopes`` as a whole-group function: folds the month batch by batch in one task."""
    est = StyleSlopes(styles)

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        date = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if state is None:
                date = batch.column("date")[0].as_py()
            s = est.update(batch.select(est.columns))
            state = s if state is None else est.merge(state, s)
        if state is not None:
            yield est.finish({"date": date}, state)

    return estimate


def grouped_map(
    spark: SparkSession,
    tables_dir: str,
    estimator: MergeableEstimator | None = None,
    columns: Sequence[str] = (),
    schema: T.StructType | str = STYLE_SLOPES_SCHEMA,
) -> DataFrame:
    """Run a custom estimator on each month of the regression sample.

    ``estimator`` reads ``columns`` of the sample and returns rows of ``schema``; without one,
    each style gets its own weighted slope. The estimator merges, so each month is folded in
    every input task and the partial states are merged: no month is ever gathered into one task.
    """
    sample = regression_sample(read_panel(spark, tables_dir))
    if estimator is None:
        estimator = StyleSlopes()
        columns = estimator.columns
    return fold_groups(sample, ["date"], columns, estimator, schema)
