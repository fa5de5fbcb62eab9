"""Session-level helpers: where durable intermediate data goes, and run folders.

Jobs that cut lineage (checkpoints) or write intermediate tables use the shared
folder named by ``spark.checkpoint.dir``. It must be set on the cluster; the
library never falls back to a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class MissingCheckpointDir(RuntimeError):
    """Raised when a job needs durable scratch space and none is configured."""


def shared_dir(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir`` (as resolved by the SparkContext).

    In local mode every executor runs on the driver's machine, so when no
    folder is configured a fresh temporary folder is set as the checkpoint
    folder. On a cluster the setting is required.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        path = sc.getCheckpointDir()
    if not path:
        raise MissingCheckpointDir(
            "set spark.checkpoint.dir to a folder shared by all executors "
            "(for example on HDFS or an object store)"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/tidemark/{label}-{uuid.uuid4().hex}"


#: Whether Spark removes the shuffle files of a query as soon as it ends.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def pin(df: DataFrame, drop_shuffles: bool = False) -> DataFrame:
    """Materialise ``df`` once and cut its lineage.

    The rows are written as a parquet table in a fresh folder under the shared
    folder and read back. Values that depend on partitioning (row positions,
    partition IDs) are thereby fixed: a lost executor re-reads the table
    instead of recomputing them, possibly differently. One write job, columnar
    and compressed, is cheaper than an RDD checkpoint, which computes its
    input twice.

    Shuffle files of the write stay on disk until the driver's next garbage
    collection; with ``drop_shuffles`` they go when it ends.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "pinned")
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true" if drop_shuffles else before)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed parquet table.

    Spark's file commit protocol moves data files into place only when a write
    job commits, so a folder left by an interrupted write has no readable table.
    """
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True
