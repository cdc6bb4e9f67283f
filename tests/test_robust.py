"""Huber fits against a direct minimisation in NumPy, and a caller's own estimator."""

import datetime

import numpy as np
import pytest

from panelbeta.operators.robust import huber_fit
from panelbeta.plans import fits

FACTORS = ["a", "b", "c", "d"]


def loss(z, k):
    size = np.abs(z)
    return np.where(size <= k, z * z / 2, k * size - k * k / 2).sum()


def least_loss(x, y, k):
    """The least sum of losses by plain reweighting, run far longer than needed."""
    b = np.linalg.lstsq(x, y, rcond=None)[0]
    best = loss(y - x @ b, k)
    for _ in range(20_000):
        w = np.sqrt(np.minimum(1, k / np.maximum(np.abs(y - x @ b), 1e-300)))
        b = np.linalg.lstsq(x * w[:, None], y * w, rcond=None)[0]
        now = loss(y - x @ b, k)
        if best - now < 1e-14 * best:
            break
        best = now
    return min(best, now)


@pytest.mark.parametrize("k", [1.345, 0.2])
def test_least_loss_in_groups_of_all_sizes(spark, k):
    rng = np.random.default_rng(4)
    rows, groups = [], {}
    sizes = {None: 40, datetime.date(2020, 1, 31): 3, datetime.date(2020, 2, 29): 300, datetime.date(2020, 3, 31): 6}
    for date, size in sizes.items():
        x = rng.normal(size=(size, 4)).round(2)
        x[:, 3] = x[:, 0] if date is None else x[:, 3]
        y, s = rng.standard_t(1, size) * 2, np.exp(rng.normal(size=size))
        if size == 3:
            x, y, s = np.vstack([x, x[:1]]), np.append(y, y[0] + 5), np.append(s, 1.0)
        groups[date] = x * s[:, None], y * s
        rows += [(date, float(b), float(c), *map(float, a)) for a, b, c in zip(x, y, s)]
    frame = spark.createDataFrame(rows, "date date, ret double, _scale double, a double, b double, c double, d double")
    found = huber_fit(frame.repartition(5), ["date"], FACTORS, k=k).collect()
    assert {r.date: r.n_obs for r in found} == {d: len(y) for d, (_, y) in groups.items()}
    for r in found:
        x, y = groups[r.date]
        assert loss(y - x @ np.array(r.betas), k) == pytest.approx(r.objective, rel=1e-6, abs=1e-9)
        assert r.objective <= least_loss(x, y, k) * (1 + 1e-6) + 1e-9


def test_job_and_another_estimator(spark, small_dir):
    found = fits.robust_betas_by_date(spark, small_dir).collect()
    dates = {r.date for r in fits.betas_array_by_date(spark, small_dir).collect()}
    assert {r.date for r in found} == dates and len(found) == len(dates)
    assert all(len(r.betas) == 62 and None not in r.betas for r in found)

    def constant(sample):
        return sample.groupBy("date").agg({"*": "count"}).selectExpr("date", "`count(1)` n_obs", "0D objective", "array(1D) betas")

    assert {tuple(r.betas) for r in fits.robust_betas_by_date(spark, small_dir, constant).collect()} == {(1.0,)}
