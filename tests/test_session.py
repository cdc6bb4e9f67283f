"""Settings under which wide tables are read."""

from panelbeta.operators.panel import regression_sample
from panelbeta.sources import read_panel


def test_wide_rows_are_read_without_fused_code(spark, small_dir):
    spark.conf.unset("spark.sql.codegen.maxFields")
    plan = regression_sample(read_panel(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" in plan and "*(1)" not in plan


def test_a_lower_limit_of_the_session_is_kept(spark, small_dir):
    spark.conf.set("spark.sql.codegen.maxFields", "20")
    read_panel(spark, small_dir)
    assert spark.conf.get("spark.sql.codegen.maxFields") == "20"
    spark.conf.unset("spark.sql.codegen.maxFields")
