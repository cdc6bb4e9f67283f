"""Streaming monthly betas: keep every month's least-squares state in the state store.

Each micro-batch of delivered rows is first reduced to partial least-squares states
per month inside its tasks (no row leaves its task), then merged into the month's
stored state with ``applyInPandasWithState``. Every month that changed in the batch
is re-solved and its 62 beta rows replace the month's partition of the betas table.
Late or restated rows simply update their month; no watermark drops anything.

The state store and source offsets live in the checkpoint, so a restart resumes
exactly where it stopped; replaying a batch rewrites the same partitions with the
same values, so the table never holds a month twice.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from panelbeta import spec
from panelbeta.operators import lsq_state as ls
from panelbeta.sources import overwrite_partitions

STATE_SCHEMA = T.StructType(
    [
        T.StructField(ls.N_OBS, T.LongType()),
        T.StructField(ls.SUM_W, T.DoubleType()),
        T.StructField(ls.SUM_WY, T.DoubleType()),
        T.StructField(ls.Y_MIN, T.DoubleType()),
        T.StructField(ls.Y_MAX, T.DoubleType()),
        T.StructField(ls.NONZERO, T.BinaryType()),
        T.StructField(ls.R, T.BinaryType()),
        T.StructField(ls.R_ROWS, T.IntegerType()),
    ]
)

BETAS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("factor", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("n_obs", T.LongType()),
        T.StructField("beta", T.DoubleType()),
    ]
)


def _partial_task(batches, *, x_names, flush_rows):
    ctx = TaskContext.get()
    part = ctx.partitionId() if ctx is not None else 0
    yield from ls.partial_states(
        batches, key_names=["date"], x_names=x_names, y_name="_y", w_name="_w", part=part, flush_rows=flush_rows
    )


def partial_state_stream(sample: DataFrame, factors: Sequence[str], flush_rows: int = 2048) -> DataFrame:
    """Per task and month, the partial least-squares state of a stream's rows."""
    x_names = [f"_x{j}" for j in range(len(factors))]
    inp = sample.selectExpr(
        "date",
        f"CAST(`{spec.WEIGHT}` AS DOUBLE) AS _w",
        "CAST(ret AS DOUBLE) AS _y",
        *[f"CAST(`{f}` AS DOUBLE) AS {x}" for f, x in zip(factors, x_names)],
    )
    schema = T.StructType(
        [T.StructField("date", T.DateType())]
        + [T.StructField(ls.PART, T.LongType())]
        + list(STATE_SCHEMA.fields)
    )
    return inp.mapInArrow(partial(_partial_task, x_names=x_names, flush_rows=flush_rows), schema)


def _refit_month(
    key: tuple,
    pdfs: Iterator[pd.DataFrame],
    state: GroupState,
    *,
    factors: Sequence[str],
    rcond: float,
) -> Iterator[pd.DataFrame]:
    p = len(factors)
    k = p + 2
    acc = ls.Accumulator(p, 2048)
    if state.exists:
        n, sw, swy, ymin, ymax, nz, r, rr = state.get
        acc.add_state(n, sw, swy, ymin, ymax, np.frombuffer(nz, dtype=np.uint8).astype(bool),
                      np.frombuffer(r, dtype="<f8").reshape(int(rr), k))
    for pdf in pdfs:
        for row in pdf.itertuples(index=False):
            acc.add_state(
                row.n_obs, row.sum_w, row.sum_wy, row.y_min, row.y_max,
                np.frombuffer(row.nonzero, dtype=np.uint8).astype(bool),
                np.frombuffer(row.r, dtype="<f8").reshape(int(row.r_rows), k),
            )
    n, sw, swy, ymin, ymax, nz_b, r_b, rr = acc.row()
    state.update((int(n), float(sw), float(swy), float(ymin), float(ymax), nz_b, r_b, int(rr)))
    model = ls.ModelSpec("full", tuple(range(p)))
    beta, _, _, _ = ls.solve_model(acc.r, acc.nz, p, model, rcond)
    date = key[0]
    yield pd.DataFrame(
        {
            "date": [date] * p,
            "factor": list(factors),
            "position": np.arange(p, dtype=np.int32),
            "n_obs": np.full(p, int(n), dtype=np.int64),
            "beta": beta,
        }
    )


def monthly_betas_stream(
    sample: DataFrame, factors: Sequence[str] = spec.FACTORS, rcond: float = spec.DEFAULT_RCOND
) -> DataFrame:
    """Streaming DataFrame of refreshed monthly betas: 62 rows for each month changed in a batch."""
    states = partial_state_stream(sample, factors)
    return states.groupBy("date").applyInPandasWithState(
        partial(_refit_month, factors=tuple(factors), rcond=rcond),
        BETAS_SCHEMA,
        STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )


def start_betas_stream(
    sample: DataFrame, betas_path: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Maintain the date-partitioned betas table at ``betas_path`` from a stream of sample rows."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch, betas_path, ["date"])

    writer = (
        monthly_betas_stream(sample)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stored_betas(spark, betas_path: str) -> DataFrame:
    return spark.read.schema(BETAS_SCHEMA).parquet(betas_path).select(*BETAS_SCHEMA.fieldNames())

