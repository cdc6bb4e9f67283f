"""Diagnostics, ingest and curation jobs against plain SQL statements of their results."""

import pytest

from panelbeta.operators.quality import duplicate_keys
from panelbeta.plans import checks, curation
from sqlcompare import duckdb_over


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    path = str(data_dir / request.param)
    return path, duckdb_over(path)


# Jobs built on the latest panel, where ties between differing rows are left open.
LATEST_PANEL_JOBS = {curation.panel_dedup_latest, curation.apply_panel_corrections}


@pytest.mark.parametrize("job", sorted(LATEST_PANEL_JOBS, key=lambda j: j.__name__))
def test_latest_panel_has_one_row_per_key(spark, tables, job):
    path, con = tables
    out = job(spark, path)
    n_keys = con.sql("SELECT count(*) FROM (SELECT DISTINCT security_id, date FROM exposure_panel)").fetchall()[0][0]
    assert out.count() == n_keys
    assert out.select("security_id", "date").distinct().count() == n_keys


def test_repeated_keys_are_found_without_shuffling_whole_rows(spark, small_dir):
    plan = checks.duplicate_panel_keys(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Expand" not in plan


def test_versions_differ_by_the_place_of_a_null(spark):
    rows = spark.sql("SELECT 1L AS security_id, DATE'2020-01-31' AS date, TIMESTAMP'2020-02-01' AS delivered_at, a, b FROM VALUES (1D, NULL), (NULL, 1D), (NULL, 1D), (0D, double('NaN')), (-0D, double('NaN')) t(a, b)")
    found = duplicate_keys(rows).first()
    assert (found.n_rows, found.n_versions, found.n_deliveries) == (5, 3, 1)
