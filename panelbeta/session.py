"""Session-level helpers: shared storage for job outputs and lineage cuts.

Jobs that write tables or cut lineage need a folder every executor can reach. On
a cluster that is the folder named by ``spark.checkpoint.dir``; this module reads
it from the session and never invents a machine-local one there. Only a local
session (tests, a laptop) without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"
_FIELDS_KEY = "spark.sql.codegen.maxFields"
# Tables with more columns, as the panel with its 62 factors, are read without fused code.
MAX_FUSED_FIELDS = 60


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a fresh local one if unset locally."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get(_CONF_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{_CONF_KEY} is not set; point it at shared storage so jobs can write and checkpoint"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelbeta-"))
    return sc.getCheckpointDir().rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path on shared storage for outputs with no caller-given path, the same in every session.

    Checkpoints lie in a folder of the running application; outputs lie beside it, so a
    later session finds them.
    """
    return "/".join([checkpoint_root(spark).rsplit("/", 1)[0], "panelbeta", *parts])


def job_path(spark: SparkSession, job: str, source: str) -> str:
    """The default output folder of a job over one input folder, apart from all others."""
    return shared_path(spark, job, hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16])


def read_wide_rows_fast(spark: SparkSession) -> None:
    """Keep Spark from fusing the steps over very wide rows into one method.

    Such a method is so long that the JVM takes long to compile it and interprets it until then, which
    made the first scan of a large panel about ten times slower. Results don't depend on it, and a
    lower limit that the session has already is kept.
    """
    if int(spark.conf.get(_FIELDS_KEY)) > MAX_FUSED_FIELDS:
        spark.conf.set(_FIELDS_KEY, str(MAX_FUSED_FIELDS))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame to the shared checkpoint folder and return it with short lineage.

    Reliable checkpoints survive executor loss, unlike cached or locally checkpointed data.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
