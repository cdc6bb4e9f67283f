"""Per-group estimators whose partial results merge, run without any group in one task.

An estimator reduces a slice of one group's rows to a fixed-length state vector,
merges two states, and turns a group's final state into output rows. Each input
task folds its own rows per group (a map-side combine: only states are shuffled),
then states meet in two merge levels: first spread over ``fan_in`` tasks per group
by the producing task's id, then one task per group that sees at most ``fan_in`` states. A month holding a
third of all rows therefore costs no more than any other month in every task.

Functions that need a group's rows all at once belong in
``plans.custom.apply_per_group`` instead.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Groups whose states an input task holds before it passes them on.
MAX_OPEN_GROUPS = 4096

_PART = "_part"
_STATE = "_state"


class MergeableEstimator(Protocol):
    """What ``fold_groups`` needs from an estimator."""

    def update(self, rows: pa.RecordBatch) -> np.ndarray:
        """The state of some rows of one group."""

    def merge(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The state of the union of two disjoint row sets of one group."""

    def finish(self, key: dict, state: np.ndarray) -> pa.RecordBatch:
        """The output rows of one group from its final state."""


def _key_alias(i: int) -> str:
    return f"_k{i}"


def _split_by_key(batch: pa.RecordBatch, key_names: Sequence[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield (key values, rows) for each distinct key in ``batch``; null keys form one group."""
    table = pa.Table.from_batches([batch]).append_column("_i", pa.array(np.arange(batch.num_rows)))
    groups = table.group_by(list(key_names), use_threads=False).aggregate([("_i", "list")])
    keys = [groups.column(k).to_pylist() for k in key_names]
    for j, idx in enumerate(groups.column("_i_list").to_pylist()):
        yield tuple(col[j] for col in keys), batch.take(pa.array(idx, type=pa.int64()))


def _states_batch(states: dict, key_names, key_types, part: int) -> pa.RecordBatch:
    keys = list(states)
    cols = {k: pa.array([key[i] for key in keys], type=t) for i, (k, t) in enumerate(zip(key_names, key_types))}
    cols[_PART] = pa.array([part] * len(keys), type=pa.int64())
    cols[_STATE] = pa.array([states[key].tolist() for key in keys], type=pa.list_(pa.float64()))
    return pa.RecordBatch.from_pydict(cols)


def _partial_task(batches, *, key_names, value_names, estimator):
    ctx = TaskContext.get()
    part = ctx.partitionId() if ctx is not None else 0
    states: dict = {}
    key_types = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        key_types = [batch.schema.field(k).type for k in key_names]
        for key, rows in _split_by_key(batch, key_names):
            s = estimator.update(rows.select(list(value_names)))
            states[key] = s if key not in states else estimator.merge(states[key], s)
        # A group may leave a task in several states; the merge levels join them.
        if len(states) > MAX_OPEN_GROUPS:
            yield _states_batch(states, key_names, key_types, part)
            states = {}
    if states:
        yield _states_batch(states, key_names, key_types, part)


def _merge_task(batches, *, key_names, estimator):
    """One state per group, from states sorted by group; only the last group of a batch stays open."""
    ctx = TaskContext.get()
    part = ctx.partitionId() if ctx is not None else 0
    states: dict = {}
    key_types = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        key_types = [batch.schema.field(k).type for k in key_names]
        keys = [batch.column(k).to_pylist() for k in key_names]
        vectors = batch.column(_STATE).to_pylist()
        for j, vec in enumerate(vectors):
            key = tuple(col[j] for col in keys)
            s = np.asarray(vec, dtype=np.float64)
            states[key] = s if key not in states else estimator.merge(states[key], s)
        last = {key: states.pop(key)}
        if states:
            yield _states_batch(states, key_names, key_types, part)
        states = last
    if states:
        yield _states_batch(states, key_names, key_types, part)


def _merge_finish_task(batches, *, key_names, keys, estimator):
    for merged in _merge_task(batches, key_names=key_names, estimator=estimator):
        key_cols = [merged.column(k).to_pylist() for k in key_names]
        for j, vec in enumerate(merged.column(_STATE).to_pylist()):
            key = {name: col[j] for name, col in zip(keys, key_cols)}
            out = estimator.finish(key, np.asarray(vec, dtype=np.float64))
            if out.num_rows:
                yield out


def fold_groups(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    estimator: MergeableEstimator,
    schema: T.StructType | str,
    *,
    fan_in: int = 64,
) -> DataFrame:
    """Run ``estimator`` per group of ``keys`` over the ``values`` columns and stack its outputs."""
    key_names = [_key_alias(i) for i in range(len(keys))]
    inp = df.select(*[F.col(k).alias(a) for k, a in zip(keys, key_names)], *values)
    state_schema = T.StructType(
        [T.StructField(a, inp.schema[a].dataType) for a in key_names]
        + [T.StructField(_PART, T.LongType()), T.StructField(_STATE, T.ArrayType(T.DoubleType()))]
    )
    states = inp.mapInArrow(
        partial(_partial_task, key_names=key_names, value_names=list(values), estimator=estimator), state_schema
    )
    merge = partial(_merge_task, key_names=key_names, estimator=estimator)
    salted = states.repartition(*key_names, F.pmod(F.col(_PART), F.lit(fan_in)))
    states = salted.sortWithinPartitions(*key_names).mapInArrow(merge, state_schema)
    finish = partial(_merge_finish_task, key_names=key_names, keys=list(keys), estimator=estimator)
    return states.repartition(*key_names).sortWithinPartitions(*key_names).mapInArrow(finish, schema)
