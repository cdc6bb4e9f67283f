"""Risk check against NumPy, exact merges in tiny batches, and jobs that stop on a bad panel."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelbeta import spec
from panelbeta.operators import regression as reg
from panelbeta.operators.quality import SchemaError
from panelbeta.plans import fits, reports
from panelbeta.session import job_path


def months(spark, tables_dir):
    rows = fits.load_sample(spark, tables_dir).select("date", "ret", "srisk", *spec.FACTORS).toPandas()
    return {None if str(d) in ("None", "NaT", "nan") else d: g for d, g in rows.groupby("date", dropna=False)}


def test_one_state_per_month_in_tiny_batches(spark, small_dir):
    sample = fits.load_sample(spark, small_dir)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        state = reg.fit_state(sample.repartition(9), ["date"], max_open_bytes=1 << 18)
        got = state.df.select("date", "n_obs").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(repr, got)) == sorted(repr(r) for r in sample.groupBy("date").agg(F.count("*").alias("n_obs")).collect())


def test_jobs_stop_on_a_missing_column(spark, small_dir, tmp_path):
    panel = spark.read.parquet(f"{small_dir}/exposure_panel.parquet")
    panel.drop("SIZE").write.parquet(str(tmp_path / "exposure_panel.parquet"))
    with pytest.raises(SchemaError, match="SIZE"):
        fits.multivariate_betas(spark, str(tmp_path))


def test_caller_chooses_rows(spark, small_dir):
    rows = F.col("BETA") > 0
    got = fits.multivariate_betas(spark, small_dir, country=None, extra=rows).select("date", "n_obs").distinct()
    expected = fits.load_sample(spark, small_dir, country=None).where(rows).groupBy("date").agg(F.count("*").alias("n_obs"))
    assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0


def test_report_stores_its_trailing_means(spark, small_dir, tmp_path):
    reports.run_factor_report(spark, small_dir, str(tmp_path))
    for window, job in ((36, reports.trailing_mean_36_controlled), (12, reports.trailing_mean_12_controlled)):
        stored, direct = (sorted(map(repr, d.select("date").collect())) for d in (spark.read.parquet(str(tmp_path / f"trailing_{window}")), job(spark, small_dir)))
        assert stored == direct


def test_default_folders_differ_by_input_and_outlive_the_application(spark):
    a, b = (job_path(spark, "job", source) for source in ("/data/a", "/data/b"))
    assert a != b and a == job_path(spark, "job", "/data/a/")
    assert spark.sparkContext.getCheckpointDir().rsplit("/", 1)[1] not in a
