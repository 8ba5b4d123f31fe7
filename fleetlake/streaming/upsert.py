"""Latest state per device, kept as a stored table merged per micro-batch.

Every micro-batch reduces its records to the newest one per device, unions
them with the previous snapshot and keeps the newest per device again:
new devices are inserted and a device is updated only by a newer record,
so a late record never replaces a newer one. The result is written as a
new snapshot ``version=<batch id>``; a replayed batch rewrites its own
version from the same previous snapshot, so the merge is exactly once.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlake.session import check_resumable, path_exists

_VERSION = re.compile(r"^version=(\d+)$")

# Columns of the device state; ``broker_ts`` breaks ties between records
# with the same event time and is kept so later batches can compare.
STATE_COLUMNS = ["deviceId", "timestamp", "broker_ts", "id", "location", "speed", "make", "model", "fuelType"]


def newest_per_device(records: DataFrame) -> DataFrame:
    """The record with the greatest (timestamp, broker_ts, id) per device.
    A ``max`` over a struct pre-aggregates map-side, so a device sending a
    large share of all rows never gathers in one task."""
    rows = records.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
    best = F.max(F.struct(*STATE_COLUMNS[1:])).alias("s")
    return rows.groupBy("deviceId").agg(best).select("deviceId", *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS[1:]])


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Snapshot versions under ``root`` whose write completed."""
    if not path_exists(spark, root):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for st in fs.listStatus(p):
        m = _VERSION.match(st.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def read_state(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame | None:
    """The latest committed snapshot (older than ``before`` if given)."""
    versions = [v for v in committed_versions(spark, root) if before is None or v < before]
    if not versions:
        return None
    return spark.read.schema(schema).parquet(f"{root}/version={versions[-1]}")


def start_device_state(stream: DataFrame, root: str, checkpoint: str, available_now: bool = False,
                       processing_time: str | None = None) -> StreamingQuery:
    """Merge each micro-batch of decoded vehicle records (with ``broker_ts``)
    into the device state table under ``root``."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = newest_per_device(batch.select(*STATE_COLUMNS))
        prev = read_state(spark, root, fresh.schema, before=batch_id)
        merged = fresh if prev is None else newest_per_device(prev.unionByName(fresh))
        merged.write.mode("overwrite").parquet(f"{root}/version={batch_id}")

    check_resumable(stream.sparkSession, root, checkpoint)
    w = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()
