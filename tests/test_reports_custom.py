"""Summaries, trailing means and per-month custom estimators against brute-force pandas and NumPy."""

import datetime
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from panelbeta import spec
from panelbeta.operators import analytics
from panelbeta.operators.grouped import fold_groups
from panelbeta.operators.panel import regression_sample
from panelbeta.plans import custom
from panelbeta.sources import read_panel

MONTHS = [datetime.date(2020, m, 28) for m in range(1, 13)]


def test_factor_summary_matches_pandas(spark):
    rng = np.random.default_rng(7)
    rows = []
    for d in MONTHS:
        rows.append((d, "A", float(rng.normal(0.01, 0.02))))
        rows.append((d, "B", None if d.month % 3 == 0 else float(rng.normal(-0.01, 0.03))))
    rows.append((MONTHS[0], "C", 0.5))  # one value only: no Sharpe ratio
    rows += [(d, "D", 0.002) for d in MONTHS[:4]]  # no spread: no Sharpe ratio
    betas = spark.createDataFrame(rows, "date date, factor string, beta double")
    wanted = ["B", "A", "C", "D", "E"]  # E has no values at all
    out = analytics.factor_summary(betas, analytics.factor_list(spark, wanted)).orderBy("position").toPandas()
    assert list(out["factor"]) == wanted
    pdf = pd.DataFrame(rows, columns=["date", "factor", "beta"])
    for _, r in out.iterrows():
        vals = pdf.loc[pdf["factor"] == r["factor"], "beta"].dropna()
        if vals.empty:
            assert pd.isna(r["mean"]) and pd.isna(r["sharpe"])
            continue
        assert r["mean"] == round(vals.mean(), 6)
        sd = vals.std(ddof=1) if len(vals) > 1 else float("nan")
        if len(vals) < 2 or sd == 0:
            assert pd.isna(r["sharpe"])
        else:
            assert r["sharpe"] == round(math.sqrt(12) * vals.mean() / sd, 3)


def test_trailing_means_need_a_full_window(spark):
    vals = [0.01, 0.02, None, 0.04, 0.05, 0.06, 0.07]
    series = spark.createDataFrame(
        [(MONTHS[i], v) for i, v in enumerate(vals)] + [(None, 0.5)], "date date, MOMENTUM double"
    )
    out = analytics.trailing_means(series, ["MOMENTUM"], 3).toPandas()
    # The null date sorts first, then the months in order.
    expected = pd.Series([0.5, *vals], dtype="float64").rolling(3, min_periods=3).mean()
    got = out["MOMENTUM"].astype("float64")
    assert np.allclose(got.fillna(-9), expected.fillna(-9))


def test_per_month_estimator_matches_numpy(spark):
    rng = np.random.default_rng(3)
    styles = ["BETA", "SIZE", "MOMENTUM"]
    rows = []
    for d in MONTHS[:3]:
        for i in range(40):
            x = rng.normal(size=3)
            if d.month == 2:
                x[1] = 1.5  # a constant style in this month: its slope is undefined
            rows.append((d, float(0.01 + x @ [0.02, -0.01, 0.03] + rng.normal(0, 0.01)), float(rng.uniform(1, 4)), *map(float, x)))
    schema = "date date, ret double, regwt double, " + ", ".join(f"{s} double" for s in styles)
    df = spark.createDataFrame(rows, schema).repartition(4)
    whole = custom.apply_per_group(df, ["date"], custom.style_slopes(styles), custom.STYLE_SLOPES_SCHEMA)
    est = custom.StyleSlopes(styles)
    # Many small input tasks and a fan-in of 2 so every month's states go through both merge levels.
    split = fold_groups(df.repartition(7), ["date"], est.columns, est, custom.STYLE_SLOPES_SCHEMA, fan_in=2)
    pdf = pd.DataFrame(rows, columns=["date", "ret", "regwt", *styles])
    for out in (whole.toPandas(), split.toPandas()):
        _check_slopes(out, pdf, styles)


def _check_slopes(out, pdf, styles):
    assert len(out) == pdf["date"].nunique() * len(styles)
    for _, r in out.iterrows():
        g = pdf[pdf["date"] == r["date"]]
        assert r["n_obs"] == len(g)
        w, y, x = g["regwt"].to_numpy(), g["ret"].to_numpy(), g[r["factor"]].to_numpy()
        xm, ym = np.average(x, weights=w), np.average(y, weights=w)
        var = np.sum(w * (x - xm) ** 2)
        if var < 1e-12:
            assert pd.isna(r["beta"])
        else:
            assert math.isclose(r["beta"], np.sum(w * (x - xm) * (y - ym)) / var, rel_tol=1e-9)


def test_grouped_map_job_covers_every_month(spark, small_dir):
    out = custom.grouped_map(spark, small_dir)
    months = regression_sample(read_panel(spark, small_dir)).groupBy("date").count()
    got = {r["date"]: (r["n"], r["n_obs"]) for r in out.groupBy("date").agg(F.count("*").alias("n"), F.max("n_obs").alias("n_obs")).collect()}
    assert got == {r["date"]: (len(spec.STYLE_FACTORS) - 1, r["count"]) for r in months.collect()}


def test_grouped_map_job_takes_a_callers_estimator(spark, small_dir):
    # Defined here so Spark pickles it by value for the Python workers.
    class _BestReturn:
        """The highest return of a month."""

        def update(self, rows):
            return np.array([rows.column("ret").to_numpy(zero_copy_only=False).max()])

        def merge(self, a, b):
            return np.maximum(a, b)

        def finish(self, key, state):
            import pyarrow as pa

            return pa.RecordBatch.from_pydict({"date": pa.array([key["date"]], pa.date32()), "best": pa.array([state[0]], pa.float64())})

    out = custom.grouped_map(spark, small_dir, _BestReturn(), ["ret"], "date date, best double")
    sample = regression_sample(read_panel(spark, small_dir))
    expected = {r["date"]: r["best"] for r in sample.groupBy("date").agg(F.max("ret").cast("double").alias("best")).collect()}
    rows = out.collect()
    assert len(rows) == len(expected) and {r["date"]: r["best"] for r in rows} == expected


def test_fold_groups_keeps_null_keys_and_hot_groups(spark):
    # Defined here so Spark pickles it by value for the Python workers.
    class _CountSum:
        """A minimal mergeable estimator: row count and sum of ``v`` per group."""

        def update(self, rows):
            v = rows.column("v").to_numpy(zero_copy_only=False)
            return np.array([len(v), np.nansum(v)])

        def merge(self, a, b):
            return a + b

        def finish(self, key, state):
            import pyarrow as pa

            return pa.RecordBatch.from_pydict(
                {
                    "g": pa.array([key["g"]], type=pa.string()),
                    "h": pa.array([key["h"]], type=pa.int64()),
                    "n": pa.array([int(state[0])], type=pa.int64()),
                    "s": pa.array([state[1]], type=pa.float64()),
                }
            )

    rng = np.random.default_rng(5)
    rows = [("hot", 1, float(v)) for v in rng.normal(size=3000)]
    rows += [("cold", 2, 1.0), ("cold", 2, None), (None, 1, 2.5), (None, 1, 2.5), ("hot", None, 4.0)]
    df = spark.createDataFrame(rows, "g string, h long, v double").repartition(9)
    out = fold_groups(df, ["g", "h"], ["v"], _CountSum(), "g string, h long, n long, s double", fan_in=3).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "h", "v"])
    expected = pdf.groupby(["g", "h"], dropna=False).agg(n=("v", "size"), s=("v", "sum")).reset_index()
    got = {(r.g, None if pd.isna(r.h) else int(r.h)): (r.n, r.s) for r in out.itertuples()}
    want = {(r.g if isinstance(r.g, str) else None, None if pd.isna(r.h) else int(r.h)): (r.n, r.s) for r in expected.itertuples()}
    assert got.keys() == want.keys()
    for key, (n, total) in want.items():
        assert got[key][0] == n
        assert math.isclose(got[key][1], total, rel_tol=1e-9, abs_tol=1e-9)
