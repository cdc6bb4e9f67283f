"""Mergeable least-squares state: the per-task kernels behind the distributed fits.

A group's weighted rows ``sqrt(w) * [x_1 .. x_p, 1, y]`` are reduced to a small
upper-triangular factor ``R`` (tall-skinny QR, TSQR). Stacking the factors of two
row sets and factorising again gives the factor of their union, so states merge in
any order and any tree shape. Any least-squares problem on a column subset ``S``
of the rows is the same problem on ``R[:, S]`` against ``R[:, y]``: the same
solutions, the same residual sum of squares. No group ever has to be held whole.

The state also carries exact side sums (row count, sum of weights, weighted sum
of the target, target range) and which columns hold a nonzero value.

Numerically the factor keeps the conditioning of the data (no normal equations),
which matters for the rank cutoff: a singular value counts as zero when it is at
most ``rcond`` times the largest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

N_OBS = "n_obs"
SUM_W = "sum_w"
SUM_WY = "sum_wy"
Y_MIN = "y_min"
Y_MAX = "y_max"
NONZERO = "nonzero"
R = "r"
R_ROWS = "r_rows"
PART = "_part"
# States that are turned into Arrow at once, about 8 MB with 62 factors.
BATCH_STATES = 256

STATE_FIELDS = (
    (PART, pa.int64()),
    (N_OBS, pa.int64()),
    (SUM_W, pa.float64()),
    (SUM_WY, pa.float64()),
    (Y_MIN, pa.float64()),
    (Y_MAX, pa.float64()),
    (NONZERO, pa.binary()),
    (R, pa.binary()),
    (R_ROWS, pa.int32()),
)


class Accumulator:
    """Running state of one group: a triangular factor plus pending raw row blocks."""

    __slots__ = ("k", "p", "flush_rows", "r", "blocks", "pending", "n", "sw", "swy", "ymin", "ymax", "nz")

    def __init__(self, p: int, flush_rows: int):
        self.p = p
        self.k = p + 2
        self.flush_rows = max(flush_rows, 2 * self.k)
        self.r: np.ndarray | None = None
        self.blocks: list[np.ndarray] = []
        self.pending = 0
        self.n = 0
        self.sw = 0.0
        self.swy = 0.0
        self.ymin = np.inf
        self.ymax = -np.inf
        self.nz = np.zeros(p, dtype=bool)

    def add_rows(self, x: np.ndarray, y: np.ndarray, w: np.ndarray) -> None:
        """Add raw rows: exposures ``x`` (m x p), targets ``y`` and weights ``w``."""
        m = y.shape[0]
        if m == 0:
            return
        s = np.sqrt(w)
        block = np.empty((m, self.k))
        block[:, : self.p] = x * s[:, None]
        block[:, self.p] = s
        block[:, self.p + 1] = y * s
        self.n += m
        self.sw += float(w.sum())
        self.swy += float((w * y).sum())
        self.ymin = min(self.ymin, float(y.min()))
        self.ymax = max(self.ymax, float(y.max()))
        self.nz |= (x != 0).any(axis=0)
        self._push(block)

    def add_state(self, n, sw, swy, ymin, ymax, nz: np.ndarray, r: np.ndarray) -> None:
        """Merge another group state into this one."""
        self.n += int(n)
        self.sw += float(sw)
        self.swy += float(swy)
        self.ymin = min(self.ymin, float(ymin))
        self.ymax = max(self.ymax, float(ymax))
        self.nz |= nz
        if r.shape[0]:
            self._push(r)

    def _push(self, block: np.ndarray) -> None:
        self.blocks.append(block)
        self.pending += block.shape[0]
        if self.pending >= self.flush_rows:
            self.compress()

    def compress(self) -> np.ndarray:
        parts = ([self.r] if self.r is not None else []) + self.blocks
        if not parts:
            self.r = np.zeros((0, self.k))
        else:
            a = parts[0] if len(parts) == 1 else np.vstack(parts)
            self.r = np.linalg.qr(a, mode="r") if a.shape[0] > self.k else a
        self.blocks = []
        self.pending = 0
        return self.r

    def nbytes(self) -> int:
        rows = (0 if self.r is None else self.r.shape[0]) + self.pending
        return rows * self.k * 8

    def row(self) -> tuple:
        r = self.compress()
        return (
            self.n,
            self.sw,
            self.swy,
            self.ymin,
            self.ymax,
            self.nz.astype(np.uint8).tobytes(),
            np.ascontiguousarray(r, dtype="<f8").tobytes(),
            r.shape[0],
        )


def _group_codes(batch: pa.RecordBatch, key_names: Sequence[str]) -> tuple[list[tuple], np.ndarray]:
    """Group ids of a batch's rows by the key columns (a null key is its own value)."""
    n = batch.num_rows
    if not key_names:
        return [()], np.zeros(n, dtype=np.int64)
    idx_cols = []
    dicts = []
    for name in key_names:
        enc = pc.dictionary_encode(batch.column(name), null_encoding="encode")
        idx_cols.append(enc.indices.to_numpy(zero_copy_only=False).astype(np.int64))
        dicts.append(enc.dictionary.to_pylist())
    if len(idx_cols) == 1:
        uniq, inverse = np.unique(idx_cols[0], return_inverse=True)
        keys = [(dicts[0][u],) for u in uniq]
        return keys, inverse.reshape(-1)
    stacked = np.stack(idx_cols, axis=1)
    uniq, inverse = np.unique(stacked, axis=0, return_inverse=True)
    keys = [tuple(dicts[j][u[j]] for j in range(len(key_names))) for u in uniq]
    return keys, inverse.reshape(-1)


def _state_batches(
    accs: dict[tuple, Accumulator], key_names: Sequence[str], key_types: Sequence[pa.DataType], part: int
) -> Iterator[pa.RecordBatch]:
    """Hand out the states of ``accs`` in small batches, letting go of each one."""
    while accs:
        items = [accs.popitem() for _ in range(min(len(accs), BATCH_STATES))]
        yield _state_batch(items, key_names, key_types, part)


def _state_batch(
    items: list[tuple[tuple, Accumulator]],
    key_names: Sequence[str],
    key_types: Sequence[pa.DataType],
    part: int,
) -> pa.RecordBatch:
    rows = [acc.row() for _, acc in items]
    arrays = [pa.array([k[j] for k, _ in items], type=key_types[j]) for j in range(len(key_names))]
    arrays.append(pa.array([part] * len(items), type=pa.int64()))
    for i, (_, typ) in enumerate(STATE_FIELDS[1:]):
        arrays.append(pa.array([r[i] for r in rows], type=typ))
    names = list(key_names) + [f for f, _ in STATE_FIELDS]
    return pa.RecordBatch.from_arrays(arrays, names=names)


def partial_states(
    batches: Iterator[pa.RecordBatch],
    *,
    key_names: Sequence[str],
    x_names: Sequence[str],
    y_name: str,
    w_name: str,
    part: int,
    flush_rows: int = 2048,
    max_open_bytes: int = 256 << 20,
) -> Iterator[pa.RecordBatch]:
    """Reduce a task's rows to one state per key.

    At the memory cap pending rows are reduced first; states are handed out early only if
    they alone take half of it.
    """
    p = len(x_names)
    accs: dict[tuple, Accumulator] = {}
    key_types: list[pa.DataType] | None = None
    open_bytes = 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        if key_types is None:
            key_types = [batch.schema.field(k).type for k in key_names]
        keys, codes = _group_codes(batch, key_names)
        x = np.empty((batch.num_rows, p))
        for j, name in enumerate(x_names):
            x[:, j] = batch.column(name).to_numpy(zero_copy_only=False)
        y = batch.column(y_name).to_numpy(zero_copy_only=False).astype(np.float64)
        w = batch.column(w_name).to_numpy(zero_copy_only=False).astype(np.float64)
        order = np.argsort(codes, kind="stable")
        bounds = np.searchsorted(codes[order], np.arange(len(keys) + 1))
        for g, key in enumerate(keys):
            rows = order[bounds[g] : bounds[g + 1]]
            acc = accs.get(key)
            if acc is None:
                acc = accs[key] = Accumulator(p, flush_rows)
            before = acc.nbytes()
            acc.add_rows(x[rows], y[rows], w[rows])
            open_bytes += acc.nbytes() - before
        if open_bytes > max_open_bytes:
            for acc in accs.values():
                acc.compress()
            open_bytes = sum(acc.nbytes() for acc in accs.values())
            if open_bytes > max_open_bytes // 2:
                yield from _state_batches(accs, key_names, key_types, part)
                open_bytes = 0
    if accs and key_types is not None:
        yield from _state_batches(accs, key_names, key_types, part)


def _state_rows(batch: pa.RecordBatch, k: int):
    """Decode the state rows of a batch as (n, sw, swy, ymin, ymax, nonzero, r) tuples."""
    n = batch.column(N_OBS).to_numpy(zero_copy_only=False)
    sw = batch.column(SUM_W).to_numpy(zero_copy_only=False)
    swy = batch.column(SUM_WY).to_numpy(zero_copy_only=False)
    ymin = batch.column(Y_MIN).to_numpy(zero_copy_only=False)
    ymax = batch.column(Y_MAX).to_numpy(zero_copy_only=False)
    rr = batch.column(R_ROWS).to_numpy(zero_copy_only=False)
    nzs = batch.column(NONZERO).to_pylist()
    rs = batch.column(R).to_pylist()
    for i in range(batch.num_rows):
        nz = np.frombuffer(nzs[i], dtype=np.uint8).astype(bool)
        r = np.frombuffer(rs[i], dtype="<f8").reshape(int(rr[i]), k)
        yield n[i], sw[i], swy[i], ymin[i], ymax[i], nz, r


def merge_states(
    batches: Iterator[pa.RecordBatch],
    *,
    key_names: Sequence[str],
    p: int,
    part: int,
    flush_rows: int = 2048,
) -> Iterator[pa.RecordBatch]:
    """Merge a partition's states, sorted by key, into exactly one state per key.

    A key is finished when a batch ends with another key, so only the keys of one batch
    and one unfinished state are ever held.
    """
    k = p + 2
    accs: dict[tuple, Accumulator] = {}
    key_types: list[pa.DataType] | None = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        if key_types is None:
            key_types = [batch.schema.field(name).type for name in key_names]
        keys, codes = _group_codes(batch, key_names)
        for i, state in enumerate(_state_rows(batch, k)):
            key = keys[codes[i]]
            acc = accs.get(key)
            if acc is None:
                acc = accs[key] = Accumulator(p, flush_rows)
            acc.add_state(*state)
        unfinished = keys[codes[-1]]
        last = {unfinished: accs.pop(unfinished)}
        yield from _state_batches(accs, key_names, key_types, part)
        accs = last
    if accs and key_types is not None:
        yield from _state_batches(accs, key_names, key_types, part)


# ---------------------------------------------------------------------------
# Solving


@dataclass(frozen=True)
class ModelSpec:
    """A model to solve from a state: a name, column indices and an optional ridge penalty."""

    name: str
    columns: tuple[int, ...]
    alpha: float | None = None


def least_norm(a: np.ndarray, b: np.ndarray, rcond: float) -> tuple[np.ndarray, int]:
    """Least-norm least-squares solution of ``a @ beta ~ b`` with a relative singular-value cutoff.

    Returns the solution and the numerical rank.
    """
    m = a.shape[1]
    beta = np.zeros(m)
    if a.shape[0] == 0 or m == 0:
        return beta, 0
    u, s, vt = np.linalg.svd(a, full_matrices=False)
    if s.size == 0 or s[0] == 0:
        return beta, 0
    keep = s > rcond * s[0]
    beta = vt[keep].T @ ((u[:, keep].T @ b) / s[keep])
    return beta, int(keep.sum())


def solve_model(
    r: np.ndarray, nz: np.ndarray, p: int, model: ModelSpec, rcond: float
) -> tuple[np.ndarray, int, int, float]:
    """Solve one model on a state factor: (betas, rank, nonzero columns, sse).

    Columns that are zero in every row get beta 0 and are left out of the solve,
    which leaves the least-norm solution and the ridge solution unchanged.
    """
    cols = np.asarray(model.columns, dtype=np.int64)
    beta = np.zeros(cols.size)
    live = nz[cols]
    yv = r[:, p + 1]
    a = r[:, cols[live]]
    if model.alpha is None:
        coef, rank = least_norm(a, yv, rcond)
    else:
        m = a.shape[1]
        rank = m
        if m:
            aa = np.vstack([a, np.sqrt(model.alpha) * np.eye(m)])
            bb = np.concatenate([yv, np.zeros(m)])
            coef = np.linalg.lstsq(aa, bb, rcond=None)[0]
        else:
            coef = np.zeros(0)
    beta[live] = coef
    resid = yv - a @ coef if a.shape[1] else yv
    sse = float(resid @ resid)
    return beta, rank, int(live.sum()), sse


def normal_inverse(r: np.ndarray, nz: np.ndarray, p: int, rcond: float) -> np.ndarray:
    """Pseudo-inverse of the weighted normal matrix (p x p), with the rank cutoff of the fits.

    Times the weight and the exposures of a row it tells how much each beta moves with that
    row's target. Columns that are zero in every row get zeros.
    """
    inverse = np.zeros((p, p))
    live = np.flatnonzero(nz)
    if r.shape[0] and live.size:
        _, s, vt = np.linalg.svd(r[:, live], full_matrices=False)
        keep = s > rcond * s[0]
        half = vt[keep].T / s[keep]
        inverse[np.ix_(live, live)] = half @ half.T
    return inverse


def centred_tss(r: np.ndarray, p: int) -> float:
    """Weighted total sum of squares about the weighted mean, from the ones and target columns."""
    one = r[:, p]
    yv = r[:, p + 1]
    denom = float(one @ one)
    if denom == 0:
        return 0.0
    resid = yv - one * (float(one @ yv) / denom)
    return float(resid @ resid)


SOLUTION_FIELDS = (
    ("model", pa.string()),
    (N_OBS, pa.int64()),
    ("betas", pa.list_(pa.float64())),
    ("rank", pa.int64()),
    ("n_nonzero", pa.int64()),
    ("sse", pa.float64()),
    ("tss", pa.float64()),
    ("wmean", pa.float64()),
    (SUM_W, pa.float64()),
    (Y_MIN, pa.float64()),
    (Y_MAX, pa.float64()),
)


def solve_states(
    batches: Iterator[pa.RecordBatch],
    *,
    key_names: Sequence[str],
    p: int,
    models: Sequence[ModelSpec],
    rcond: float,
) -> Iterator[pa.RecordBatch]:
    """Solve every model for every merged state: one output row per state and model."""
    k = p + 2
    for batch in batches:
        if batch.num_rows == 0:
            continue
        out: dict[str, list] = {name: [] for name, _ in SOLUTION_FIELDS}
        key_idx: list[int] = []
        for i, (n, sw, swy, ymin, ymax, nz, r) in enumerate(_state_rows(batch, k)):
            tss = centred_tss(r, p)
            wmean = float(swy / sw) if sw != 0 else float("nan")
            for model in models:
                beta, rank, n_nz, sse = solve_model(r, nz, p, model, rcond)
                key_idx.append(i)
                out["model"].append(model.name)
                out[N_OBS].append(int(n))
                out["betas"].append(beta.tolist())
                out["rank"].append(rank)
                out["n_nonzero"].append(n_nz)
                out["sse"].append(sse)
                out["tss"].append(tss)
                out["wmean"].append(wmean)
                out[SUM_W].append(float(sw))
                out[Y_MIN].append(float(ymin))
                out[Y_MAX].append(float(ymax))
        take = pa.array(key_idx, type=pa.int64())
        arrays = [batch.column(name).take(take) for name in key_names]
        arrays += [pa.array(out[name], type=typ) for name, typ in SOLUTION_FIELDS]
        yield pa.RecordBatch.from_arrays(arrays, names=list(key_names) + [f for f, _ in SOLUTION_FIELDS])


def inverse_states(
    batches: Iterator[pa.RecordBatch], *, key_names: Sequence[str], p: int, rcond: float
) -> Iterator[pa.RecordBatch]:
    """The keys of every merged state with its ``matrix``, see :func:`normal_inverse`."""
    for batch in batches:
        found = [normal_inverse(r, nz, p, rcond).tolist() for *_, nz, r in _state_rows(batch, p + 2)]
        matrices = pa.array(found, pa.list_(pa.list_(pa.float64())))
        yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in key_names), matrices], [*key_names, "matrix"])


def running_states(
    batches: Iterator[pa.RecordBatch], *, key_names: Sequence[str], p: int, flush_rows: int = 2048
) -> Iterator[pa.RecordBatch]:
    """For states sorted by key, the state of each together with all earlier ones of its group.

    The last key puts the states of a group in order; the other keys name the group.
    """
    group, acc = None, None
    for batch in batches:
        key_types = [batch.schema.field(k).type for k in key_names]
        keys = list(zip(*(batch.column(k).to_pylist() for k in key_names)))
        for key, state in zip(keys, _state_rows(batch, p + 2)):
            if acc is None or key[:-1] != group:
                group, acc = key[:-1], Accumulator(p, flush_rows)
            acc.add_state(*state)
            yield _state_batch([(key, acc)], key_names, key_types, 0)
