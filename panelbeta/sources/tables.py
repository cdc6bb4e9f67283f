"""Parquet sources: the exposure panel, its corrections feed, the factor catalog and delivered SAS files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from panelbeta.session import read_wide_rows_fast

PANEL = "exposure_panel"
CORRECTIONS = "panel_corrections"
CATALOG = "factor_catalog"
SAS_DELIVERIES = "sas_deliveries"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder, failing clearly when the path does not exist."""
    read_wide_rows_fast(spark)
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"input not found: {path}") from exc
        raise


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(tables_dir, name))


def read_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PANEL)


def read_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CORRECTIONS)


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CATALOG)
