"""Jobs over native SAS exposure files: headers, rows, and landing them with the delivered panel.

The files are the cells of the ``sas_deliveries`` table (``file_id``, ``path``, ``content``).
For files in a folder, pass :func:`panelbeta.sources.sas.sas_files` to the functions of that
module. Files are decoded in row windows, so a large one is read by many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelbeta import spec
from panelbeta.functions.columns import exposures_array
from panelbeta.operators.panel import landed_layout
from panelbeta.operators.stacking import aligned
from panelbeta.plans.ingest import IngestReport, land_universe, observed_universe
from panelbeta.session import job_path
from panelbeta.sources import read_panel, read_parquet, read_table, write_table
from panelbeta.sources.sas import scan_sas
from panelbeta.sources.sas import sas_metadata as read_headers
from panelbeta.sources.tables import SAS_DELIVERIES

# The panel columns that a SAS file may hold, with their types in the panel.
TYPES = {
    "security_id": T.LongType(),
    "asset_code": T.StringType(),
    "name": T.StringType(),
    "date": T.DateType(),
    "country_gem4": T.StringType(),
}
PANEL_FIELDS = T.StructType(
    [T.StructField(c, TYPES.get(c, T.DoubleType())) for c in (*spec.PANEL_ID_COLUMNS, *spec.FACTORS)]
)


def sas_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, row count, column names and types of every delivered SAS file, from its header."""
    return read_headers(read_table(spark, tables_dir, SAS_DELIVERIES))


def sas7bdat_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of all delivered SAS files with their place in the file, the factors as one array."""
    files = read_table(spark, tables_dir, SAS_DELIVERIES).select("file_id", "content")
    rows = scan_sas(files, PANEL_FIELDS, row_number="row_number")
    return rows.select("file_id", "row_number", *spec.PANEL_ID_COLUMNS, exposures_array(spec.FACTORS).alias("exposures"))


def sas_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered SAS files as a panel: one column per factor, ``source_file`` being the file's path."""
    files = read_table(spark, tables_dir, SAS_DELIVERIES).select(F.col("path").alias(spec.SOURCE_FILE), "content")
    return scan_sas(files, PANEL_FIELDS).select(*PANEL_FIELDS.names, spec.SOURCE_FILE)


def run_sas_ingest(spark: SparkSession, tables_dir: str, out_path: str) -> tuple[DataFrame, IngestReport]:
    """Land the universe rows of the SAS files as a table; return it and the rows read and kept."""
    rows = sas_scan(spark, tables_dir).withColumn(spec.DELIVERED_AT, F.lit(None).cast("timestamp"))
    return land_universe(rows, out_path)


def sas_file_ingest(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Land the universe rows of the SAS files, replacing earlier output, and return the written table."""
    written, _ = run_sas_ingest(spark, tables_dir, out_path or job_path(spark, "landed_sas_panel", tables_dir))
    return written


@dataclass
class FeedCounts:
    rows_read: int
    rows_kept: int


def land_feeds(feeds: Mapping[str, DataFrame], out_path: str) -> tuple[DataFrame, dict[str, FeedCounts]]:
    """Stack feeds with differing columns and land their universe rows as one table.

    Returns the written table and, for each feed, the rows read and kept, counted while
    they are written.
    """
    seen = {name: observed_universe(feed) for name, feed in zip(feeds, aligned(list(feeds.values())))}
    stacked = None
    for kept, _, _ in seen.values():
        stacked = kept if stacked is None else stacked.union(kept)
    write_table(landed_layout(stacked), out_path)
    counts = {name: FeedCounts(read.get["n"], kept.get["n"]) for name, (_, read, kept) in seen.items()}
    return read_parquet(stacked.sparkSession, out_path), counts


def panel_from_all_feeds(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Land one universe panel from the delivered panel and the SAS files, and return the written table."""
    feeds = {"panel": read_panel(spark, tables_dir), "sas": sas_scan(spark, tables_dir)}
    written, _ = land_feeds(feeds, out_path or job_path(spark, "panel_from_all_feeds", tables_dir))
    return written
