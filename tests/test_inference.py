"""Standard errors and vintages of factor returns against NumPy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelbeta import spec
from panelbeta.plans import fits, inference

FACTORS = list(spec.FACTORS)


def sample_of(folder):
    panel = pd.read_parquet(f"{folder}/exposure_panel.parquet")
    panel = panel[((panel.aci_us == 1) | (panel.aci_usmc == 1)) & (panel.country_gem4 == "USA")]
    return panel[np.isfinite(panel[["ret", "srisk", *FACTORS]]).all(axis=1) & (panel.srisk != 0)]


@pytest.fixture(scope="module")
def dense(spark, data_dir, tmp_path_factory):
    """A panel whose months hold far more rows than factors: those of a few years moved to one date each."""
    folder = str(tmp_path_factory.mktemp("dense"))
    panel = spark.read.parquet(str(data_dir / "sf0.01" / "exposure_panel.parquet")).where("year(date) < 2001 or date is null")
    panel.withColumn("date", F.last_day(F.trunc("date", "year"))).write.parquet(f"{folder}/exposure_panel.parquet")
    return folder


def test_standard_errors(spark, dense, tmp_path):
    found = inference.factor_return_significance(spark, dense, str(tmp_path / "a")).toPandas()
    assert found.date.dropna().is_monotonic_increasing and (found.free > 0).any()
    sample = sample_of(dense)
    assert len(found) == 62 * sample.date.nunique(dropna=False)
    for date, rows in found.groupby("date", dropna=False):
        own = sample[sample.date.isna() if pd.isna(date) else sample.date == date]
        x, y, root = own[FACTORS].to_numpy(), own.ret.to_numpy(), 1 / own.srisk.abs().to_numpy()
        change = np.linalg.pinv(x * root[:, None], rcond=1e-10) * root
        beta = change @ y
        resid = y - x @ beta
        free = len(own) - np.linalg.matrix_rank(x[:, (x != 0).any(axis=0)] * root[:, None], tol=None)
        rows = rows.sort_values("position")
        assert rows.factor.tolist() == FACTORS and set(rows.n_obs) == {len(own)} and set(rows.free) == {free}
        np.testing.assert_allclose(rows.beta, beta, atol=1e-8)
        if free == 0:
            assert rows[["std_error", "robust_error", "t_stat"]].isna().all(axis=None)
            continue
        plain = np.sqrt((root**2 * resid**2).sum() / free * (change**2 / root**2).sum(axis=1))
        np.testing.assert_allclose(rows.std_error, plain, rtol=1e-6, atol=1e-8)
        np.testing.assert_allclose(rows.robust_error, np.sqrt((change**2 * resid**2).sum(axis=1)), rtol=1e-6, atol=1e-8)
        known = rows.std_error.to_numpy() > 0
        np.testing.assert_allclose(rows.t_stat[known], (beta / np.where(known, plain, 1))[known], rtol=1e-5, atol=1e-6)
        assert rows.t_stat[~known].isna().all()


def test_vintages(spark, dense, tmp_path):
    found = inference.factor_return_vintages(spark, dense, str(tmp_path / "a")).toPandas()
    sample = sample_of(dense)
    sample["known_at"] = (sample.delivered_at.dt.tz_localize(None) + pd.offsets.MonthEnd(0)).dt.date
    wanted = sample.groupby(["date", "known_at"], dropna=False).size()
    assert len(found) == 62 * len(wanted) > 62 * sample.date.nunique(dropna=False)
    for (date, known_at), rows in found.groupby(["date", "known_at"], dropna=False):
        own = sample[(sample.date.isna() if pd.isna(date) else sample.date == date) & (sample.known_at <= known_at)]
        root = 1 / own.srisk.abs().to_numpy()
        beta = np.linalg.pinv(own[FACTORS].to_numpy() * root[:, None], rcond=1e-10) @ (own.ret.to_numpy() * root)
        rows = rows.sort_values("position")
        assert rows.factor.tolist() == FACTORS and set(rows.n_obs) == {len(own)}
        np.testing.assert_allclose(rows.beta, beta, atol=1e-8)
    latest = found[found.known_at == found.groupby("date", dropna=False).known_at.transform("max")]
    job = fits.multivariate_betas_job(spark, dense, str(tmp_path / "b")).toPandas()
    order = ["date", "position"]
    latest, job = (f[list(job.columns)].sort_values(order, ignore_index=True) for f in (latest, job))
    pd.testing.assert_frame_equal(latest, job, atol=1e-8)
