"""Factor portfolios, portfolio risk and return forecasts against NumPy and pandas."""

import datetime

import numpy as np
import pandas as pd
import pytest

from panelbeta import spec
from panelbeta.plans import portfolios

FACTORS = list(spec.FACTORS)


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    """The first four years of the panel: enough for trailing windows of 36 months."""
    path = str(tmp_path_factory.mktemp("years"))
    panel = spark.read.parquet(str(data_dir / "sf0.01" / "exposure_panel.parquet"))
    first = panel.agg({"date": "min"}).first()[0].year
    panel.where(f"year(date) < {first + 4} or date is null").coalesce(4).write.parquet(f"{path}/exposure_panel.parquet")
    return path


@pytest.fixture(scope="module")
def months(folder):
    """Per date the sample rows, and each row's effect on the betas."""
    panel = pd.read_parquet(f"{folder}/exposure_panel.parquet")
    panel = panel[((panel.aci_us == 1) | (panel.aci_usmc == 1)) & (panel.country_gem4 == "USA") & panel.date.notna()]
    panel = panel[np.isfinite(panel[["ret", "srisk", *FACTORS]]).all(axis=1) & (panel.srisk != 0)]
    found = {}
    for date, own in panel.groupby("date"):
        root = 1 / own.srisk.abs().to_numpy()
        found[date] = own, np.linalg.pinv(own[FACTORS].to_numpy() * root[:, None], rcond=1e-10) * root
    return found


@pytest.fixture(scope="module")
def levels(months):
    rows = pd.concat([own for own, _ in months.values()])
    rows = rows[rows.delivered_at == rows.groupby(["security_id", "date"]).delivered_at.transform("max")]
    return rows.groupby(["date", "security_id"])[["ret", "srisk", *FACTORS]].mean()


def test_factor_portfolios(spark, folder, months, tmp_path):
    holdings, report = portfolios.run_factor_portfolios(spark, folder, str(tmp_path))
    holdings = holdings.toPandas().set_index(["date", "security_id"])[FACTORS]
    report = report.toPandas()
    assert len(report) == 62 * len(months)
    last = None
    for date, (own, change) in months.items():
        held = pd.DataFrame(change.T, own.security_id, FACTORS).groupby(level=0).sum()
        np.testing.assert_allclose(holdings.loc[date].sort_index(), held, atol=1e-7)
        rows = report[report.date == date].set_index("factor").loc[FACTORS]
        np.testing.assert_allclose(rows.long, held.clip(lower=0).sum(), atol=2e-7)
        np.testing.assert_allclose(rows.short, held.clip(upper=0).sum(), atol=2e-7)
        np.testing.assert_allclose(rows.factor_return, change @ own.ret, atol=1e-8)
        if last is None:
            assert rows.turnover.isna().all()
        else:
            np.testing.assert_allclose(rows.turnover, held.sub(last, fill_value=0).abs().sum() / 2, atol=2e-7)
        last = held


def check_risk(found, held, levels, months):
    """``held`` maps (date, portfolio) to weights by security."""
    dates = list(months)
    betas = np.array([change @ own.ret for own, change in months.values()])
    groups = dict(iter(found.groupby(["date", "portfolio"])))
    assert groups.keys() == {k for k in held if dates.index(k[0]) >= 36} and groups
    for (date, portfolio), rows in groups.items():
        weights, at = held[date, portfolio], dates.index(date)
        own = levels.loc[date].loc[weights.index]
        x = weights.to_numpy() @ own[FACTORS].to_numpy()
        factor = 12 * x * (np.cov(betas[at - 36 : at], rowvar=False) @ x)
        specific = (weights**2 * own.srisk**2).sum()
        total = np.sqrt(factor.sum() + specific)
        rows = rows.set_index("source").loc[[*FACTORS, "specific"]]
        np.testing.assert_allclose(rows.contribution, [*factor / total, specific / total], rtol=1e-6, atol=2e-8)
        np.testing.assert_allclose(rows.exposure, [*x, np.nan], atol=1e-8)
        np.testing.assert_allclose(rows.total_risk, total, rtol=1e-7)
        assert rows.contribution.sum() == pytest.approx(total)


def test_industry_risk(spark, folder, months, levels, tmp_path):
    report, unmatched = portfolios.run_portfolio_risk(spark, folder, str(tmp_path))
    industry = levels[list(spec.INDUSTRY_FACTORS)].idxmax(axis=1)
    held = {}
    for (date, name), own in industry.groupby([industry.index.get_level_values("date"), industry]):
        held[date, name] = pd.Series(1 / len(own), own.index.get_level_values("security_id"))
    check_risk(report.toPandas(), held, levels, months)
    assert unmatched.count() == 0


def test_risk_of_own_holdings(spark, folder, months, levels, tmp_path):
    date = list(months)[40]
    a, b = levels.loc[date].index[:2]
    rows = [("mine", date, int(a), 0.5), ("mine", date, int(a), 0.25), ("mine", date, int(b), -0.5), ("mine", date, -1, 1.0)]
    holdings = spark.createDataFrame(rows, "portfolio string, date date, security_id long, weight double")
    report, unmatched = portfolios.run_portfolio_risk(spark, folder, str(tmp_path), holdings)
    check_risk(report.toPandas(), {(date, "mine"): pd.Series([0.75, -0.5], [a, b])}, levels, months)
    assert [tuple(r) for r in unmatched.collect()] == [("mine", date, -1, 1.0)]


def test_forecasts(spark, folder, months, levels, tmp_path, monkeypatch):
    reduced, reduce = [], portfolios.latest_averages
    monkeypatch.setattr(portfolios, "latest_averages", lambda rows, values: reduced.append(values) or reduce(rows, values))
    forecasts, report = portfolios.run_return_forecasts(spark, folder, str(tmp_path))
    # One pass over the panel gives both exposures and returns.
    assert reduced == [["ret", *FACTORS]]
    dates = list(months)
    betas = np.array([change @ own.ret for own, change in months.values()])
    coming = (pd.Timestamp(dates[-1]) + pd.offsets.MonthEnd(1)).date()
    rows = levels.reset_index()
    month = {d: d.year * 12 + d.month for d in [*dates, coming]}
    last = rows.assign(month=rows.date.map(month)).sort_values("date").groupby(["security_id", "month"]).tail(1)
    wanted = {}
    for at in range(36, len(dates) + 1):
        date = [*dates, coming][at]
        own = last[last.month == month[date] - 1]
        for security, value in zip(own.security_id, own[FACTORS].to_numpy() @ betas[at - 36 : at].mean(axis=0)):
            wanted[security, date] = value
    found = {(r.security_id, r.date): (r.forecast, r.ret) for r in forecasts.collect()}
    assert found.keys() == wanted.keys() and any(date == coming for _, date in found)
    assert all(found[k][0] == pytest.approx(v, abs=1e-8) for k, v in wanted.items())
    pairs = [(date, f, s, levels.ret[date, s]) for (s, date), (f, _) in found.items() if (date, s) in levels.index]
    pairs = pd.DataFrame(pairs, columns=["date", "f", "s", "ret"]).sort_values(["date", "f", "s"])
    place, n = pairs.groupby("date").cumcount(), pairs.groupby("date").f.transform("size")
    buckets = pairs.groupby(["date", 1 + 10 * place // n]).agg(n=("f", "size"), f=("f", "mean"), ret=("ret", "mean"))
    report = report.toPandas().set_index(["date", "bucket"])
    assert report.index.tolist() == buckets.index.tolist() and isinstance(report.index[0][0], datetime.date)
    np.testing.assert_allclose(report, buckets, atol=1e-9)
