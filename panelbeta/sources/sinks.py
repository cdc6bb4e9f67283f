"""Parquet sinks: whole-table replacement, per-partition replacement and key upserts.

Plain Parquet has no MERGE, so an upsert rewrites only the partitions that hold
updated keys: it reads those partitions, replaces the updated keys, checkpoints the
result to shared storage (so the rewrite never reads the files it replaces) and
overwrites just those partitions. Partitions without updates are never touched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelbeta.session import cut_lineage


def write_table(
    df: DataFrame,
    path: str,
    *,
    sort_by: Sequence[str] | None = None,
    partition_by: Sequence[str] | None = None,
) -> None:
    """Write ``df`` as Parquet at ``path``, replacing earlier output.

    With ``sort_by`` the files hold rows in that order (a global range sort), so a
    reader that scans files in name order sees sorted rows.
    """
    out = df
    if sort_by:
        out = out.orderBy(*[F.col(c).asc_nulls_first() for c in sort_by])
    if partition_by and not sort_by:
        out = out.hint("rebalance", *partition_by)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions of ``path`` present in ``df`` (dynamic partition overwrite).

    Rows are first rebalanced on the partition columns, so each partition value is
    written by few tasks (few files) instead of by every task; adaptive execution
    splits a very large partition value over several tasks and packs small ones
    together. Running it again with the same input leaves the table unchanged.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned table back with an explicit schema, in the schema's column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def upsert_by_key(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: Sequence[str],
    partition_by: str,
) -> None:
    """Upsert ``updates`` into the Parquet table at ``path`` by ``keys``.

    The table is partitioned by ``partition_by``, which must be one of ``keys`` so
    that every key lives in exactly one partition. Rows of ``updates`` replace the
    stored rows with the same key; keys are null-safe (a null date is a key value).
    """
    if partition_by not in keys:
        raise ValueError("the partition column must be part of the key")
    schema = updates.schema
    if not path_exists(spark, path):
        overwrite_partitions(updates, path, [partition_by])
        return
    stored = read_partitioned(spark, path, schema)
    touched = updates.select(partition_by).distinct()
    stored_touched = stored.join(
        touched, stored[partition_by].eqNullSafe(touched[partition_by]), "left_semi"
    )
    upd_keys = updates.select(*keys).distinct()
    cond = None
    for k in keys:
        c = stored_touched[k].eqNullSafe(upd_keys[k])
        cond = c if cond is None else cond & c
    kept = stored_touched.join(upd_keys, cond, "left_anti")
    merged = cut_lineage(kept.unionByName(updates))
    overwrite_partitions(merged, path, [partition_by])
