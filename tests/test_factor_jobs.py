"""Jobs on monthly factor returns against pandas and NumPy."""

import datetime

import numpy as np
import pandas as pd
import pytest

from panelbeta import spec
from panelbeta.operators.analytics import scorecard
from panelbeta.plans import fits, reports, risk

FACTORS = list(spec.FACTORS)


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def sample(folder):
    panel = pd.read_parquet(f"{folder}/exposure_panel.parquet")
    panel = panel[((panel.aci_us == 1) | (panel.aci_usmc == 1)) & (panel.country_gem4 == "USA")]
    return panel[np.isfinite(panel[["ret", "srisk", *FACTORS]]).all(axis=1) & (panel.srisk != 0)]


@pytest.fixture(scope="module")
def betas(spark, folder):
    """The betas vector of each date, from the job that other tests compare with NumPy."""
    found = fits.betas_array_by_date(spark, folder).toPandas()
    return {None if pd.isna(d) else d: np.array(b) for d, b in zip(found.date, found.betas)}


def test_segments(spark, folder, tmp_path):
    found = fits.betas_by_segment(spark, folder, str(tmp_path / "a")).toPandas()
    job = fits.multivariate_betas_job(spark, folder, str(tmp_path / "b")).toPandas()
    every = found[found.segment == "all"].drop(columns="segment").reset_index(drop=True)
    pd.testing.assert_frame_equal(every, job, atol=1e-9)
    for name, flag in (("us", "aci_us"), ("usmc", "aci_usmc")):
        alone = fits.long_betas(fits.multivariate_solution(fits.load_sample(spark, folder).where(f"{flag} = 1"))).toPandas()
        order = ["date", "position"]
        own = found[found.segment == name].drop(columns="segment").sort_values(order).reset_index(drop=True)
        pd.testing.assert_frame_equal(own, alone.sort_values(order).reset_index(drop=True), atol=1e-9)


def test_segments_of_a_caller(spark, folder, tmp_path):
    chosen = {"large": "SIZE > 0", "none": "ret is null"}
    found = fits.betas_by_segment(spark, folder, str(tmp_path / "a"), country="CAN", segments=chosen)
    assert {r.segment for r in found.select("segment").distinct().collect()} <= {"large"}


def test_attribution(spark, folder, tmp_path, sample, betas):
    found = risk.universe_return_attribution(spark, folder, str(tmp_path / "a")).toPandas()
    assert len(found) == 63 * len(betas)
    assert found.date.isna().sum() in (0, 63) and found.date.dropna().is_monotonic_increasing
    for date, rows in found.groupby("date", dropna=False):
        date = None if pd.isna(date) else date
        own = sample[sample.date.isna() if date is None else sample.date == date]
        x, b = own[FACTORS].to_numpy(), betas[date]
        rows = rows.set_index("source")
        assert rows.contribution.sum() == pytest.approx(own.ret.mean(), abs=1e-7)
        np.testing.assert_allclose(rows.loc[FACTORS, "exposure"].astype(float), x.mean(axis=0), atol=2e-9)
        np.testing.assert_allclose(rows.loc[FACTORS, "contribution"], x.mean(axis=0) * b, atol=1e-8)
        assert rows.contribution["specific"] == pytest.approx((own.ret - x @ b).mean(), abs=1e-8)
        assert np.isnan(rows.exposure["specific"]) and np.isnan(rows.factor_return["specific"])


def test_risk_forecast(spark, folder, tmp_path, sample, betas):
    covariances, found = risk.run_risk_forecast(spark, folder, str(tmp_path))
    dates = sorted(d for d in betas if d is not None)
    assert [r.date for r in covariances.select("date").orderBy("date").collect()] == dates[36:]
    keys = ["security_id", "date", "delivered_at", "specific_risk", "factor_risk"]
    found = found.toPandas().sort_values(keys, ignore_index=True)
    wanted = []
    for i, date in enumerate(dates[36:]):
        own = sample[sample.date == date]
        past = np.cov(np.array([betas[d] for d in dates[i : i + 36]]), rowvar=False, ddof=1)
        x = own[FACTORS].to_numpy()
        factor = np.sqrt(12 * np.maximum(np.einsum("ij,jk,ik->i", x, past, x), 0))
        wanted.append(own[["security_id", "date", "delivered_at"]].assign(specific_risk=own.srisk.abs(), factor_risk=factor))
    wanted = pd.concat(wanted).sort_values(keys, ignore_index=True)
    assert len(found) == len(wanted) and (found.security_id == wanted.security_id).all() and (found.date == wanted.date).all()
    np.testing.assert_allclose(found.factor_risk, wanted.factor_risk, rtol=1e-7, atol=1e-9)
    np.testing.assert_allclose(found.total_risk, np.hypot(wanted.factor_risk, wanted.specific_risk), rtol=1e-7)


def test_scorecard_by_hand(spark):
    series = {"up": [1.0, 2.0, 3.0], "dip": [2.0, -5.0, 1.0], "flat": [0.5, 0.5, 0.5]}
    rows = [(datetime.date(2020, m + 1, 1), f, b) for f, values in series.items() for m, b in enumerate(values)]
    factors = spark.createDataFrame([(f,) for f in [*series, "missing"]], "factor string")
    found = {r.factor: r for r in scorecard(spark.createDataFrame(rows, "date date, factor string, beta double"), factors).collect()}
    assert (found["up"].total, found["up"].max_drawdown, found["up"].t_stat) == (6.0, 0.0, pytest.approx(12**0.5))
    assert (found["dip"].max_drawdown, found["dip"].n_months) == (5.0, 3)
    assert found["dip"].volatility == pytest.approx(12**0.5 * np.std([2, -5, 1], ddof=1))
    assert (found["flat"].volatility, found["flat"].t_stat) == (0.0, None)
    assert (found["missing"].n_months, found["missing"].mean, found["missing"].max_drawdown) == (0, None, None)


def test_scorecard_order(spark, folder, tmp_path, betas):
    found = reports.factor_scorecard(spark, folder).toPandas()
    assert found.factor.tolist() == [*spec.SUMMARY_FACTORS, *(f for f in FACTORS if f not in spec.SUMMARY_FACTORS)]
    assert found.position.tolist() == [*range(8), *[8] * 54]
    series = np.array([b for d, b in betas.items() if d is not None])
    np.testing.assert_allclose(found.set_index("factor")["mean"][FACTORS], series.mean(axis=0), atol=1e-9)
    chosen = reports.factor_scorecard(spark, folder, ["SIZE", "size", "BETA", "SIZE"]).limit(3).toPandas()
    assert chosen.factor.tolist() == ["SIZE", "BETA", "WORLD"] and chosen.position.tolist() == [0, 2, 4]
    for table in ("exposure_panel", "factor_catalog"):
        rows = spark.read.parquet(f"{folder}/{table}.parquet")
        rows.where("false" if table == "exposure_panel" else "true").write.parquet(str(tmp_path / f"{table}.parquet"))
    empty = reports.factor_scorecard(spark, str(tmp_path)).toPandas()
    assert len(empty) == 62 and set(empty.n_months) == {0} and empty["mean"].isna().all()
