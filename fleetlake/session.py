"""Session helpers: time zone, shared work folders and checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Every event time in the lake is a UTC instant; hours and dates are UTC.
SESSION_TIME_ZONE = "UTC"

# Largest dimension table (rows) that operators will broadcast after counting it.
DEFAULT_BROADCAST_ROWS = 1_000_000


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone so that hour and date buckets are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != SESSION_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, lake tables written by jobs and lineage cuts live
    below it, so they survive the loss of any executor. The folder must be
    on shared storage (HDFS, S3, ...); it is never chosen by this library.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example hdfs:///tmp/fleetlake or s3a://bucket/fleetlake)"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/fleetlake/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` once as Parquet to ``folder`` (on shared storage) and read
    it back: later plans start from the stored rows instead of recomputing
    the lineage, and the rows survive the loss of any executor."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it provably has at most ``max_rows`` rows.

    The bound is checked by counting at most ``max_rows + 1`` rows; a larger
    table is returned unchanged, so the join falls back to a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    """Make sure that the folder ``path`` exists, on any Hadoop file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any Hadoop file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def check_resumable(spark: SparkSession, results: str, checkpoint: str) -> None:
    """Refuse stored results whose checkpoint is missing: a new checkpoint
    would start its batch numbers again and so lose or double rows."""
    if has_files(spark, results) and not has_files(spark, checkpoint):
        raise RuntimeError(f"{results} exists without its checkpoint {checkpoint}; restore the checkpoint or choose a new folder")


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder holding at least one entry."""
    if not path_exists(spark, path):
        return False
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return len(fs.listStatus(p)) > 0
