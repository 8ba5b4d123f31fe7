"""Lake layout: one Parquet table and one checkpoint per feed.

Under a root (any Hadoop URI: ``s3a://bucket``, ``hdfs:///lake``, ...)
each topic's table lives in ``data/<topic>`` and its streaming checkpoint
in ``checkpoints/<topic>``. A table and its checkpoint belong together: a
fresh checkpoint pointed at an existing table would skip input, so a job
refuses to start when a table exists without its checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from fleetlake.session import check_resumable, path_exists


@dataclass(frozen=True)
class Lake:
    root: str
    # Object-store settings applied to the session's Hadoop configuration,
    # for example {"fs.s3a.endpoint": ..., "fs.s3a.path.style.access": "true"}.
    hadoop_options: dict[str, str] = field(default_factory=dict)

    def data(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/data/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{name}"

    def apply(self, spark: SparkSession) -> None:
        """Set the object-store options on the running session."""
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for k, v in self.hadoop_options.items():
            conf.set(k, v)

    def check_resumable(self, spark: SparkSession, name: str) -> None:
        """Refuse a table that has data but no checkpoint."""
        check_resumable(spark, self.data(name), self.checkpoint(name))

    def read(self, spark: SparkSession, name: str, schema=None) -> DataFrame:
        """A lake table as written by the streaming sink (committed files only).
        With a ``schema``, a table that has no messages yet is empty."""
        if schema is not None and not path_exists(spark, self.data(name)):
            return spark.createDataFrame([], schema)
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(self.data(name))


def s3a_options(endpoint: str, path_style: bool = True, attempts: int = 5, retry_limit: int = 10,
                connection_timeout_ms: int = 10_000, committer: str = "magic") -> dict[str, str]:
    """Hadoop S3A settings for an object-store lake root. Credentials come
    from Hadoop's credential providers, never from code."""
    return {
        "fs.s3a.endpoint": endpoint,
        "fs.s3a.path.style.access": str(path_style).lower(),
        "fs.s3a.attempts.maximum": str(attempts),
        "fs.s3a.retry.limit": str(retry_limit),
        "fs.s3a.committer.name": committer,
        "fs.s3a.connection.timeout": str(connection_timeout_ms),
    }
