"""Distributed least-squares fits per group, built on the mergeable state in ``lsq_state``.

Plan shape of a fit::

    Scan -> Filter -> Project -> MapInArrow (partial states per task and key)
         -> Exchange(keys, level) -> FlatMapGroupsInArrow (merge)   [repeated per level]
         -> MapInArrow (solve every model per merged state)

Only the small states cross the network; raw rows never leave the task that read
them. A hot key (one month holding a third of the panel) costs one state per task,
and merge levels bound how many states any one merge task receives (``fan_in``),
so no task or Python worker ever holds a whole group. One state serves any number
of models, so the multivariate fit, the 17 controlled fits, fit statistics, ridge
and rank diagnostics all come from one scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelbeta import spec
from panelbeta.operators import lsq_state as ls

_STATE_SPARK_FIELDS = [
    T.StructField(ls.PART, T.LongType()),
    T.StructField(ls.N_OBS, T.LongType()),
    T.StructField(ls.SUM_W, T.DoubleType()),
    T.StructField(ls.SUM_WY, T.DoubleType()),
    T.StructField(ls.Y_MIN, T.DoubleType()),
    T.StructField(ls.Y_MAX, T.DoubleType()),
    T.StructField(ls.NONZERO, T.BinaryType()),
    T.StructField(ls.R, T.BinaryType()),
    T.StructField(ls.R_ROWS, T.IntegerType()),
]

_SOLUTION_SPARK_FIELDS = [
    T.StructField("model", T.StringType()),
    T.StructField(ls.N_OBS, T.LongType()),
    T.StructField("betas", T.ArrayType(T.DoubleType())),
    T.StructField("rank", T.LongType()),
    T.StructField("n_nonzero", T.LongType()),
    T.StructField("sse", T.DoubleType()),
    T.StructField("tss", T.DoubleType()),
    T.StructField("wmean", T.DoubleType()),
    T.StructField(ls.SUM_W, T.DoubleType()),
    T.StructField(ls.Y_MIN, T.DoubleType()),
    T.StructField(ls.Y_MAX, T.DoubleType()),
]

_POOLED_KEY = "_pooled"
# What a task holds before it reduces rows: rows of each key, and bytes of all keys.
TASK_LIMITS = {"flush_rows": 256, "max_open_bytes": 256 << 20}


def _key_alias(i: int) -> str:
    return f"_k{i}"


def _partial_task(batches, *, key_names, x_names, flush_rows, max_open_bytes):
    ctx = TaskContext.get()
    part = ctx.partitionId() if ctx is not None else 0
    yield from ls.partial_states(
        batches,
        key_names=key_names,
        x_names=x_names,
        y_name="_y",
        w_name="_w",
        part=part,
        flush_rows=flush_rows,
        max_open_bytes=max_open_bytes,
    )


def _merge_task(batches, *, key_names, p, flush_rows):
    ctx = TaskContext.get()
    part = ctx.partitionId() if ctx is not None else 0
    yield from ls.merge_states(batches, key_names=key_names, p=p, part=part, flush_rows=flush_rows)


class FitState:
    """Merged least-squares states, one row per key, over a fixed factor list."""

    def __init__(self, df: DataFrame, keys: Sequence[str], factors: Sequence[str]):
        self.df = df
        self.keys = tuple(keys)
        self.factors = tuple(factors)

    def checkpoint(self) -> FitState:
        from panelbeta.session import cut_lineage

        return FitState(cut_lineage(self.df), self.keys, self.factors)

    def persist(self) -> FitState:
        return FitState(self.df.persist(), self.keys, self.factors)


def fit_state(
    sample: DataFrame,
    keys: Sequence[str],
    factors: Sequence[str] = spec.FACTORS,
    *,
    target: str = spec.TARGET,
    weight: str | None = spec.WEIGHT,
    fan_in: int = 64,
    flush_rows: int = TASK_LIMITS["flush_rows"],
    max_open_bytes: int = TASK_LIMITS["max_open_bytes"],
) -> FitState:
    """Reduce ``sample`` to one least-squares state per key.

    ``keys`` may be empty for one pooled fit over all rows. ``weight=None`` fits
    unweighted. Rows must already be complete (see ``panel.regression_sample``). A task
    holds up to ``flush_rows`` rows of each key before it reduces them.
    """
    keys = tuple(keys)
    pooled = not keys
    src = sample
    if pooled:
        src = src.withColumn(_POOLED_KEY, F.lit(True))
        keys = (_POOLED_KEY,)
    key_names = [_key_alias(i) for i in range(len(keys))]
    x_names = [f"_x{j}" for j in range(len(factors))]
    # One SQL projection instead of hundreds of Column calls keeps planning cheap at 60+ columns.
    w_expr = "CAST(1.0 AS DOUBLE)" if weight is None else f"CAST(`{weight}` AS DOUBLE)"
    inp = src.selectExpr(
        *[f"`{k}` AS {a}" for k, a in zip(keys, key_names)],
        f"{w_expr} AS _w",
        f"CAST(`{target}` AS DOUBLE) AS _y",
        *[f"CAST(`{f}` AS DOUBLE) AS {x}" for f, x in zip(factors, x_names)],
    )
    key_fields = [T.StructField(a, inp.schema[a].dataType) for a in key_names]
    schema = T.StructType(key_fields + _STATE_SPARK_FIELDS)
    p = len(factors)

    states = inp.mapInArrow(
        partial(
            _partial_task,
            key_names=key_names,
            x_names=x_names,
            flush_rows=flush_rows,
            max_open_bytes=max_open_bytes,
        ),
        schema,
    )
    merge = partial(_merge_task, key_names=key_names, p=p, flush_rows=flush_rows)
    # Level 1: a key's partial states are spread over ``fan_in`` merge tasks by the
    # producing task's id, so a key present in every input task is still merged in
    # parallel. Level 2: all (at most ``fan_in`` per key) states of a key meet in one
    # task. States arrive sorted by key, so a merge holds one unfinished key at a time.
    salted = states.repartition(*key_names, F.pmod(F.col(ls.PART), F.lit(fan_in)))
    states = salted.sortWithinPartitions(*key_names).mapInArrow(merge, schema)
    states = states.repartition(*key_names).sortWithinPartitions(*key_names).mapInArrow(merge, schema)
    out = states.select(
        *[F.col(a).alias(k) for a, k in zip(key_names, keys)],
        *[f.name for f in _STATE_SPARK_FIELDS if f.name != ls.PART],
    )
    if pooled:
        out = out.drop(_POOLED_KEY)
        keys = ()
    return FitState(out, keys, factors)


def model_specs(
    factors: Sequence[str], models: Mapping[str, Sequence[str]], alphas: Mapping[str, float] | None = None
) -> list[ls.ModelSpec]:
    index = {f: i for i, f in enumerate(factors)}
    alphas = alphas or {}
    out = []
    for name, cols in models.items():
        missing = [c for c in cols if c not in index]
        if missing:
            raise ValueError(f"model {name!r} uses factors outside the state: {missing}")
        out.append(ls.ModelSpec(name, tuple(index[c] for c in cols), alphas.get(name)))
    return out


def _solve_task(batches, *, key_names, p, models, rcond):
    yield from ls.solve_states(batches, key_names=key_names, p=p, models=models, rcond=rcond)


def solve(
    state: FitState,
    models: Mapping[str, Sequence[str]] | None = None,
    *,
    alphas: Mapping[str, float] | None = None,
    rcond: float = spec.DEFAULT_RCOND,
) -> DataFrame:
    """Solve models on merged states.

    Returns one row per key and model: ``model``, ``n_obs``, ``betas`` (in the
    model's factor order; all-zero columns get 0), ``rank``, ``n_nonzero``, ``sse``,
    ``tss`` (centred, weighted), ``wmean``, ``sum_w``, ``y_min`` and ``y_max``.
    Without ``alphas`` a model's fit is the least-norm weighted least-squares
    solution; with ``alphas[name]`` it is the ridge solution with that penalty.
    """
    if models is None:
        models = {"full": state.factors}
    specs = model_specs(state.factors, models, alphas)
    df = state.df
    keys = state.keys
    tmp_keys = [_key_alias(i) for i in range(len(keys))]
    if not keys:
        df = df.withColumn(_POOLED_KEY, F.lit(True))
        keys_in = (_POOLED_KEY,)
        tmp_keys = [_key_alias(0)]
    else:
        keys_in = keys
    inp = df.select(
        *[F.col(k).alias(a) for k, a in zip(keys_in, tmp_keys)],
        *[f.name for f in _STATE_SPARK_FIELDS if f.name != ls.PART],
    )
    schema = T.StructType(
        [T.StructField(a, inp.schema[a].dataType) for a in tmp_keys] + _SOLUTION_SPARK_FIELDS
    )
    out = inp.mapInArrow(
        partial(_solve_task, key_names=tmp_keys, p=len(state.factors), models=specs, rcond=rcond),
        schema,
    )
    out = out.select(
        *[F.col(a).alias(k) for a, k in zip(tmp_keys, keys_in)],
        *[f.name for f in _SOLUTION_SPARK_FIELDS],
    )
    if not keys:
        out = out.drop(_POOLED_KEY)
    return out


def normal_inverses(state: FitState, *, rcond: float = spec.DEFAULT_RCOND) -> DataFrame:
    """One row per key: ``matrix``, the pseudo-inverse of its weighted normal matrix.

    ``weight * matrix @ exposures`` of a row is the change of all betas per unit of its target.
    """
    run = partial(ls.inverse_states, key_names=state.keys, p=len(state.factors), rcond=rcond)
    keys = [state.df.schema[k] for k in state.keys]
    return state.df.mapInArrow(run, T.StructType([*keys, T.StructField("matrix", T.ArrayType(T.ArrayType(T.DoubleType())))]))


def running_state(state: FitState) -> FitState:
    """The state of each key joined with those of all smaller values of its last key column.

    The other keys name the groups. Only states move, so no row is read again for a later value.
    """
    group = [F.col(k) for k in state.keys[:-1]]
    ordered = state.df.repartition(*group).sortWithinPartitions(*state.keys)
    run = partial(ls.running_states, key_names=state.keys, p=len(state.factors))
    schema = T.StructType([*(state.df.schema[k] for k in state.keys), *_STATE_SPARK_FIELDS])
    return FitState(ordered.mapInArrow(run, schema).drop(ls.PART), state.keys, state.factors)


def r_squared(sse: str = "sse", tss: str = "tss", y_min: str = ls.Y_MIN, y_max: str = ls.Y_MAX):
    """1 - sse / tss; NaN whenever every target value of the group is equal (or tss is 0)."""
    flat = (F.col(y_min) == F.col(y_max)) | (F.col(tss) == 0)
    return F.when(flat, F.lit(float("nan"))).otherwise(F.lit(1.0) - F.col(sse) / F.col(tss))


def betas_long(
    solved: DataFrame,
    keys: Sequence[str],
    models: Mapping[str, Sequence[str]],
    *,
    extra: Sequence[str] = (),
) -> DataFrame:
    """One row per key, model and factor: ``factor``, ``position`` (0-based in the model), ``beta``."""
    names = F.create_map(
        *[x for m, cols in models.items() for x in (F.lit(m), F.array(*[F.lit(c) for c in cols]))]
    )
    exploded = solved.select(
        *keys, "model", ls.N_OBS, *extra, F.posexplode("betas").alias("position", "beta")
    )
    return exploded.select(
        *keys,
        "model",
        F.element_at(F.element_at(names, F.col("model")), F.col("position") + 1).alias("factor"),
        F.col("position").cast("int").alias("position"),
        "beta",
        ls.N_OBS,
        *extra,
    )


def betas_wide(solved: DataFrame, keys: Sequence[str], factors: Sequence[str], model: str = "full") -> DataFrame:
    """One row per key: ``n_obs`` then one column per factor of ``model``."""
    return solved.where(F.col("model") == model).select(
        *keys, ls.N_OBS, *[F.col("betas")[i].alias(f) for i, f in enumerate(factors)]
    )


# ---------------------------------------------------------------------------
# The model's standard fits


def multivariate_fit(
    sample: DataFrame,
    keys: Sequence[str] = (spec.DATE,),
    factors: Sequence[str] = spec.FACTORS,
    *,
    weight: str | None = spec.WEIGHT,
    rcond: float = spec.DEFAULT_RCOND,
) -> DataFrame:
    """Per key, the least-norm WLS fit of the target on all factors (solution rows, model 'full')."""
    state = fit_state(sample, keys, factors, weight=weight)
    return solve(state, {"full": tuple(factors)}, rcond=rcond)


def controlled_models(
    styles: Sequence[str] = spec.STYLE_FACTORS, industries: Sequence[str] = spec.INDUSTRY_FACTORS
) -> dict[str, tuple[str, ...]]:
    return {f"ctl_{s}": spec.controlled_model(s, tuple(industries)) for s in styles}


def controlled_wide(solved: DataFrame, keys: Sequence[str], styles: Sequence[str] = spec.STYLE_FACTORS) -> DataFrame:
    """Collapse controlled-model solutions to one row per key: ``n_obs`` and each style's own beta."""
    names = [f"ctl_{s}" for s in styles]
    own = solved.where(F.col("model").isin(names)).select(
        *keys, ls.N_OBS, "model", F.col("betas")[0].alias("b")
    )
    wide = own.groupBy(*keys, ls.N_OBS).pivot("model", names).agg(F.first("b"))
    return wide.select(*keys, ls.N_OBS, *[F.col(n).alias(s) for n, s in zip(names, styles)])


def controlled_fit(
    sample: DataFrame,
    keys: Sequence[str] = (spec.DATE,),
    styles: Sequence[str] = spec.STYLE_FACTORS,
    industries: Sequence[str] = spec.INDUSTRY_FACTORS,
    *,
    rcond: float = spec.DEFAULT_RCOND,
    state: FitState | None = None,
) -> DataFrame:
    """Per key and style, the fit of the target on that style plus all industries; each style's own beta.

    The sample must be complete in every factor of the full model, so all 17 fits share
    one sample and one ``n_obs`` per key. Passing a ``state`` of the full model reuses it.
    """
    if state is None:
        state = fit_state(sample, keys, tuple(styles) + tuple(industries))
    solved = solve(state, controlled_models(styles, industries), rcond=rcond)
    return controlled_wide(solved, keys, styles)


def join_by_key(rows: DataFrame, table: DataFrame, keys: Sequence[str], *, max_broadcast_keys: int = 200_000) -> DataFrame:
    """``rows`` with the other columns of ``table``, which has one row per key; a null key is a key.

    ``table`` is broadcast only after its row count is checked against
    ``max_broadcast_keys``; beyond that the join shuffles both sides and relies on adaptive
    skew handling for hot keys. Rows without a match are dropped.
    """
    from panelbeta.session import cut_lineage

    others = [c for c in table.columns if c not in keys]
    side = cut_lineage(table.select(*[F.col(k).alias(f"_bk_{k}") for k in keys], *others))
    if side.count() <= max_broadcast_keys:
        side = F.broadcast(side)
    cond = None
    for k in keys:
        c = rows[k].eqNullSafe(side[f"_bk_{k}"])
        cond = c if cond is None else cond & c
    return rows.join(side, cond, "inner").drop(*[f"_bk_{k}" for k in keys])


def dot_product(factors: Sequence[str], vector: str) -> Column:
    """Exposures times the array column ``vector``, both in the order of ``factors``."""
    return F.expr(" + ".join(f"`{f}` * `{vector}`[{i}]" for i, f in enumerate(factors)))


def fitted_values(
    rows: DataFrame,
    betas: DataFrame,
    keys: Sequence[str],
    factors: Sequence[str],
    *,
    betas_col: str = "betas",
) -> DataFrame:
    """Attach ``fitted`` = exposures . betas of the row's key to every row (null-safe key join)."""
    joined = join_by_key(rows, betas.select(*keys, F.col(betas_col).alias("_b")), keys)
    return joined.withColumn("fitted", dot_product(factors, "_b")).drop("_b")
