"""Distributed fits against brute-force NumPy solves and small golden cases."""

import datetime
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelbeta import spec
from panelbeta.operators import regression as reg
from panelbeta.operators.panel import regression_sample
from panelbeta.plans import fits
from panelbeta.sources import read_panel

GOLDEN_FACTORS = ["WORLD", "BETA", "IND_A", "IND_B", "IND_C"]


def golden_frame(spark, date=datetime.date(2020, 1, 31)):
    rows = [
        (date, 0.01, 1.0, 1.0, -1.0, 1.0, 0.0, 0.0),
        (date, 0.03, 0.5, 1.0, 0.0, 1.0, 0.0, 0.0),
        (date, 0.04, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0),
        (date, -0.02, 0.5, 1.0, -1.0, 0.0, 1.0, 0.0),
        (date, 0.00, 1.0, 1.0, 0.0, 0.0, 1.0, 0.0),
        (date, 0.05, 1.0, 1.0, 2.0, 0.0, 1.0, 0.0),
    ]
    df = spark.createDataFrame(rows, "date date, ret double, srisk double, WORLD double, BETA double, IND_A double, IND_B double, IND_C double")
    return df.withColumn("regwt", 1 / (F.col("srisk") * F.col("srisk")))


def test_golden_cross_section(spark):
    state = reg.fit_state(golden_frame(spark), ["date"], GOLDEN_FACTORS)
    models = {"full": GOLDEN_FACTORS, "ctl_WORLD": ["WORLD", "IND_A", "IND_B", "IND_C"], "ctl_BETA": ["BETA", "IND_A", "IND_B", "IND_C"]}
    rows = {r["model"]: r for r in reg.solve(state, models).collect()}
    full = rows["full"]
    assert full["n_obs"] == 6
    np.testing.assert_allclose(full["betas"], [0.010158730159, 0.021428571429, 0.018174603175, -0.008015873016, 0.0], atol=1e-11)
    assert full["sse"] == pytest.approx(0.000147619048, abs=1e-12)
    assert full["tss"] == pytest.approx(0.007766666667, abs=1e-12)
    assert full["wmean"] == pytest.approx(0.011666666667, abs=1e-12)
    assert rows["ctl_WORLD"]["betas"][0] == pytest.approx(0.007777777778, abs=1e-11)
    assert rows["ctl_BETA"]["betas"][0] == pytest.approx(0.021428571429, abs=1e-11)
    r2 = reg.solve(state).select(reg.r_squared().alias("r2")).first()["r2"]
    assert r2 == pytest.approx(0.980993255671, abs=1e-11)


def test_golden_unweighted_ridge_and_pooled(spark):
    df = golden_frame(spark)
    ols = reg.solve(reg.fit_state(df, ["date"], GOLDEN_FACTORS, weight=None)).first()["betas"]
    np.testing.assert_allclose(ols, [0.009888888889, 0.021, 0.016777777778, -0.006888888889, 0.0], atol=1e-11)
    state = reg.fit_state(df, ["date"], GOLDEN_FACTORS)
    ridge = reg.solve(state, alphas={"full": 1.0}).first()["betas"]
    np.testing.assert_allclose(ridge, [0.009428778019, 0.019573391179, 0.016203904555, -0.006775126537, 0.0], atol=1e-11)
    pooled = reg.solve(reg.fit_state(df, [], GOLDEN_FACTORS)).collect()
    assert len(pooled) == 1 and pooled[0]["n_obs"] == 6


def test_constant_return_gives_nan_r2(spark):
    df = golden_frame(spark).withColumn("ret", F.lit(0.02))
    r2 = reg.solve(reg.fit_state(df, ["date"], GOLDEN_FACTORS)).select(reg.r_squared().alias("r2")).first()["r2"]
    assert np.isnan(r2)


def _numpy_betas(pdf, factors, weighted=True):
    out = {}
    for date, g in pdf.groupby("date", dropna=False):
        x = g[list(factors)].to_numpy()
        y = g["ret"].to_numpy()
        w = g["regwt"].to_numpy() if weighted else np.ones(len(g))
        s = np.sqrt(w)
        out[date] = (len(g), np.linalg.lstsq(x * s[:, None], y * s, rcond=1e-10)[0])
    return out


@pytest.fixture(scope="module")
def panel_sample(spark, small_dir):
    sample = regression_sample(read_panel(spark, small_dir))
    return sample, sample.select("date", "ret", "regwt", *spec.FACTORS).toPandas()


def test_multivariate_matches_numpy(spark, small_dir, panel_sample):
    _, pdf = panel_sample
    expected = _numpy_betas(pdf, spec.FACTORS)
    got = fits.betas_array_by_date(spark, small_dir).collect()
    assert len(got) == len(expected)
    for row in got:
        n, beta = expected[row["date"]] if row["date"] is not None else expected[np.nan]
        assert row["n_obs"] == n
        np.testing.assert_allclose(row["betas"], beta, atol=1e-9)


def test_long_layout_and_absent_industries(spark, small_dir, panel_sample):
    _, pdf = panel_sample
    long = fits.multivariate_betas_long(spark, small_dir).toPandas()
    assert list(long.columns) == ["date", "factor", "position", "beta", "n_obs"]
    assert len(long) == 62 * pdf["date"].nunique(dropna=False)
    first = pdf["date"].dropna().min()
    absent = [f for f in spec.INDUSTRY_FACTORS if (pdf.loc[pdf["date"] == first, f] == 0).all()]
    sub = long[long["date"] == first].set_index("factor")
    assert absent and all(sub.loc[f, "beta"] == 0.0 for f in absent)
    assert (sub.loc[list(spec.FACTORS), "position"].to_numpy() == np.arange(62)).all()


def test_controlled_equals_separate_fits(spark, small_dir, panel_sample):
    _, pdf = panel_sample
    wide = fits.controlled_betas(spark, small_dir).toPandas()
    dates = sorted(d for d in pdf["date"].dropna().unique())[:5]
    for style in ("WORLD", "BETA", "MOMENTUM"):
        cols = [style, *spec.INDUSTRY_FACTORS]
        expected = _numpy_betas(pdf[pdf["date"].isin(dates)], cols)
        for d in dates:
            got = wide.loc[wide["date"] == d, style].iloc[0]
            assert got == pytest.approx(expected[d][1][0], abs=1e-9)


def test_unweighted_and_country_fits(spark, small_dir, panel_sample):
    _, pdf = panel_sample
    expected = _numpy_betas(pdf, spec.FACTORS, weighted=False)
    ols = fits.ols_by_date(spark, small_dir).where(F.col("date").isNotNull()).toPandas()
    for d, g in ols.groupby("date"):
        np.testing.assert_allclose(g.sort_values("position")["beta"].to_numpy(), expected[d][1], atol=1e-9)
    by_country = fits.betas_by_date_and_country(spark, small_dir)
    usa = by_country.where(F.col("country_gem4") == "USA").select("date", "factor", "beta")
    base = fits.multivariate_betas(spark, small_dir).select("date", "factor", F.col("beta").alias("b0"))
    diff = usa.join(base, ["date", "factor"]).select(F.max(F.abs(F.col("beta") - F.col("b0")))).first()[0]
    assert diff < 1e-12


def test_residual_laws(spark, small_dir):
    res = fits.residual_returns(spark, small_dir)
    stats = fits.fit_stats_by_date(spark, small_dir)
    got = res.groupBy("date").agg(F.sum(F.col("w") * F.col("resid") ** 2).alias("sse_rows"))
    joined = got.join(stats, "date").select(F.max(F.abs(F.col("sse_rows") - F.col("sse"))).alias("d")).first()["d"]
    assert joined < 1e-9
    sample = regression_sample(read_panel(spark, small_dir)).select("date", *spec.FACTORS, "ret")
    assert res.count() == sample.count()


def test_profile_and_rank(spark, small_dir, panel_sample):
    _, pdf = panel_sample
    prof = fits.cross_section_profile(spark, small_dir).toPandas()
    rank = fits.design_rank_by_date(spark, small_dir).toPandas()
    d = pdf["date"].dropna().iloc[0]
    g = pdf[pdf["date"] == d]
    w, y = g["regwt"].to_numpy(), g["ret"].to_numpy()
    m = (w * y).sum() / w.sum()
    row = prof[prof["date"] == d].iloc[0]
    assert row["wtss"] == pytest.approx((w * (y - m) ** 2).sum(), rel=1e-9)
    x = g[list(spec.FACTORS)].to_numpy() * np.sqrt(w)[:, None]
    sv = np.linalg.svd(x, compute_uv=False)
    rrow = rank[rank["date"] == d].iloc[0]
    assert rrow["design_rank"] == int((sv > 1e-10 * sv[0]).sum())
    assert rrow["deficiency"] == 62 - rrow["design_rank"]


def test_plan_scans_once_with_pushdown(spark, small_dir):
    solved = fits.multivariate_solution(fits.load_sample(spark, small_dir))
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(solved._jdf.queryExecution(), "formatted")
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    assert "EqualTo(country_gem4,USA)" in plan
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "asset_code" not in read_schema and "name:" not in read_schema and "source_file" not in read_schema
