"""One matrix per date, applied to all rows of that date."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Dates whose matrices (31 kB each for 62 factors) are sent to all tasks at once.
DATES_AT_ONCE = 1000


def list_column(values: np.ndarray) -> pa.Array:
    """A vector as a column of numbers, a matrix as a column of arrays, one for each of its rows."""
    if values.ndim == 1:
        return pa.array(values)
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.reshape(-1)))


def apply_by_date(
    rows: DataFrame,
    matrices: DataFrame,
    inputs: Sequence[str],
    kept: Sequence[str],
    result: T.StructField,
    compute: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """The ``kept`` columns (``date`` among them) of each row and ``result``, computed from its ``inputs``.

    ``matrices`` is a stored table of ``date`` and ``matrix``; rows of other dates are left
    out. ``compute`` takes the inputs of some rows of one date and the matrix of that date.
    """

    def some(dates: list) -> DataFrame:
        found = matrices.where(F.col("date").isin(dates)).collect() if dates else []
        sent = rows.sparkSession.sparkContext.broadcast({r.date: np.array(r.matrix) for r in found})

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                x = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(len(inputs))], axis=1)
                own = batch.column("date").dictionary_encode()
                codes = own.indices.to_numpy()
                out = None
                for code, date in enumerate(own.dictionary.to_pylist()):
                    at = np.flatnonzero(codes == code)
                    values = compute(x[at], sent.value[date])
                    if out is None:
                        out = np.empty((len(x), *values.shape[1:]))
                    out[at] = values
                columns = [*(batch.column(c) for c in kept), list_column(out)]
                yield pa.RecordBatch.from_arrays(columns, [*kept, result.name])

        dated = rows.where(F.col("date").isin(dates)) if dates else rows.where(F.lit(False))
        numbered = [F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(inputs)]
        return dated.select(*numbered, *kept).mapInArrow(run, T.StructType([*(rows.schema[c] for c in kept), result]))

    dates = [r.date for r in matrices.select("date").orderBy("date").collect()]
    return reduce(DataFrame.union, (some(dates[at : at + DATES_AT_ONCE]) for at in range(0, max(1, len(dates)), DATES_AT_ONCE)))
