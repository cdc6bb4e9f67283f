"""Sources and sinks: Parquet tables, SAS files and upserting writers."""

from panelbeta.sources.sinks import overwrite_partitions, read_partitioned, upsert_by_key, write_table
from panelbeta.sources.tables import (
    CATALOG,
    CORRECTIONS,
    PANEL,
    read_catalog,
    read_corrections,
    read_panel,
    read_parquet,
    read_table,
    table_path,
)

__all__ = [
    "CATALOG",
    "CORRECTIONS",
    "PANEL",
    "overwrite_partitions",
    "read_catalog",
    "read_corrections",
    "read_panel",
    "read_parquet",
    "read_partitioned",
    "read_table",
    "table_path",
    "upsert_by_key",
    "write_table",
]
