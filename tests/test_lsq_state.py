"""The least-squares state kernels against direct NumPy solves."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from panelbeta.operators import lsq_state as ls
from panelbeta.operators.regression import TASK_LIMITS, _partial_task

# One cross-section with an absent industry (IND_C): columns WORLD, BETA, IND_A, IND_B, IND_C.
X = np.array(
    [
        [1, -1, 1, 0, 0],
        [1, 0, 1, 0, 0],
        [1, 1, 1, 0, 0],
        [1, -1, 0, 1, 0],
        [1, 0, 0, 1, 0],
        [1, 2, 0, 1, 0],
    ],
    dtype=float,
)
Y = np.array([0.01, 0.03, 0.04, -0.02, 0.00, 0.05])
SRISK = np.array([1.0, 0.5, 1.0, 0.5, 1.0, 1.0])
W = 1 / SRISK**2


def state_of(x, y, w, flush_rows=2048):
    acc = ls.Accumulator(x.shape[1], flush_rows)
    acc.add_rows(x, y, w)
    acc.compress()
    return acc


def solve(acc, cols, alpha=None):
    return ls.solve_model(acc.r, acc.nz, acc.p, ls.ModelSpec("m", tuple(cols), alpha), 1e-10)


def test_multivariate_golden():
    acc = state_of(X, Y, W)
    beta, rank, n_nz, sse = solve(acc, range(5))
    assert rank == 3 and n_nz == 4
    np.testing.assert_allclose(
        beta, [0.010158730159, 0.021428571429, 0.018174603175, -0.008015873016, 0.0], atol=1e-11
    )
    assert beta[4] == 0.0
    assert sse == pytest.approx(0.000147619048, abs=1e-12)
    assert ls.centred_tss(acc.r, acc.p) == pytest.approx(0.007766666667, abs=1e-12)
    assert acc.swy / acc.sw == pytest.approx(0.011666666667, abs=1e-12)


def test_controlled_golden():
    acc = state_of(X, Y, W)
    world, *_ = solve(acc, [0, 2, 3, 4])
    beta, *_ = solve(acc, [1, 2, 3, 4])
    assert world[0] == pytest.approx(0.007777777778, abs=1e-11)
    assert beta[0] == pytest.approx(0.021428571429, abs=1e-11)


def test_unweighted_and_ridge_golden():
    acc = state_of(X, Y, np.ones(6))
    beta, *_ = solve(acc, range(5))
    np.testing.assert_allclose(beta, [0.009888888889, 0.021, 0.016777777778, -0.006888888889, 0.0], atol=1e-11)
    acc = state_of(X, Y, W)
    ridge, *_ = solve(acc, range(5), alpha=1.0)
    np.testing.assert_allclose(
        ridge, [0.009428778019, 0.019573391179, 0.016203904555, -0.006775126537, 0.0], atol=1e-11
    )


def _random_design(rng, n, p, one_hot=True):
    x = rng.normal(size=(n, p))
    x[:, 0] = 1.0
    if one_hot:
        ind = rng.integers(0, p - 4, size=n)
        x[:, 4:] = 0.0
        x[np.arange(n), 4 + ind] = 1.0
    return x


@pytest.mark.parametrize("n", [3, 40, 500, 5000])
def test_matches_lstsq_and_merges_in_any_order(n):
    rng = np.random.default_rng(n)
    p = 14
    x = _random_design(rng, n, p)
    y = rng.normal(size=n) * 0.05
    w = rng.uniform(1, 20, size=n)
    s = np.sqrt(w)
    expected = np.linalg.lstsq(x * s[:, None], y * s, rcond=1e-10)[0]
    # Split rows into uneven chunks, reduce each, and merge the states in a shuffled order.
    cuts = np.sort(rng.choice(np.arange(1, n), size=min(5, n - 1), replace=False)) if n > 2 else []
    parts = [state_of(xc, yc, wc, flush_rows=64) for xc, yc, wc in zip(np.split(x, cuts), np.split(y, cuts), np.split(w, cuts))]
    merged = ls.Accumulator(p, 64)
    for i in rng.permutation(len(parts)):
        a = parts[i]
        merged.add_state(a.n, a.sw, a.swy, a.ymin, a.ymax, a.nz, a.r)
    merged.compress()
    beta, *_ = solve(merged, range(p))
    np.testing.assert_allclose(beta, expected, atol=1e-9)
    assert merged.n == n


def test_fractional_industries_and_residual_orthogonality():
    rng = np.random.default_rng(7)
    n, p = 300, 10
    x = _random_design(rng, n, p)
    split = rng.choice(n, 12, replace=False)
    x[split, 4:] = 0.0
    x[split, 4] = 0.7
    x[split, 5] = 0.3
    y = rng.normal(size=n)
    w = rng.uniform(0.5, 3, size=n)
    acc = state_of(x, y, w)
    beta, *_ = solve(acc, range(p))
    resid = y - x @ beta
    np.testing.assert_allclose(x.T @ (w * resid), 0.0, atol=1e-8)


def test_nearly_collinear_columns_keep_precision():
    rng = np.random.default_rng(3)
    n = 2000
    a = rng.normal(size=n)
    x = np.column_stack([np.ones(n), a, a + 1e-7 * rng.normal(size=n)])
    true = np.array([0.01, 0.5, -0.2])
    y = x @ true
    acc = state_of(x, y, np.ones(n), flush_rows=256)
    beta, rank, *_ = solve(acc, range(3))
    assert rank == 3
    np.testing.assert_allclose(beta, true, rtol=1e-5, atol=1e-5)


def test_fewer_rows_than_factors_gives_least_norm():
    rng = np.random.default_rng(11)
    x = rng.normal(size=(3, 8))
    y = rng.normal(size=3)
    acc = state_of(x, y, np.ones(3))
    beta, rank, *_ = solve(acc, range(8))
    np.testing.assert_allclose(beta, np.linalg.pinv(x) @ y, atol=1e-12)
    assert rank == 3


def test_empty_model_gives_spread_only():
    acc = state_of(X, Y, W)
    beta, rank, n_nz, sse = solve(acc, [])
    assert beta.size == 0 and rank == 0
    assert sse == pytest.approx(float((W * Y * Y).sum()), rel=1e-12)


@pytest.mark.parametrize("keys", [3, 1000])
def test_states_leave_a_task_once_and_in_small_batches(keys):
    rng = np.random.default_rng(0)
    names = [f"x{i}" for i in range(5)]
    rows = [
        pa.RecordBatch.from_pydict({"k": np.arange(2000) % keys, "y": rng.random(2000), "w": rng.random(2000), **{x: rng.random(2000) for x in names}})
        for _ in range(5)
    ]
    cap = 50_000 if keys == 3 else 1 << 20
    found = list(ls.partial_states(iter(rows), key_names=["k"], x_names=names, y_name="y", w_name="w", part=0, max_open_bytes=cap))
    assert sum(b.num_rows for b in found) == keys and max(b.num_rows for b in found) <= ls.BATCH_STATES
    assert sum(sum(b.column("n_obs").to_pylist()) for b in found) == 10_000


def test_a_task_holds_few_rows_of_each_key():
    rng = np.random.default_rng(0)
    names = [f"_x{i}" for i in range(62)]
    batch = pa.RecordBatch.from_pydict({"_k0": np.arange(4000) % 100, "_y": rng.random(4000), "_w": rng.random(4000), **{x: rng.random(4000) for x in names}})
    tracemalloc.start()
    found = list(_partial_task([batch] * 40, key_names=["_k0"], x_names=names, **TASK_LIMITS))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(sum(b.column("n_obs").to_pylist()) for b in found) == 160_000
    # All rows would take 82 MB.
    assert peak < 40e6
