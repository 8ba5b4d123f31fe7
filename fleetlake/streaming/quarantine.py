"""Ingestion of validated messages: each good record once into the lake, bad
messages only into a quarantine table.

The lake tables and the quarantine table are streaming file sinks with a
checkpoint each, so a replayed batch or a restart adds nothing to any of them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.codec import FEED_TOPICS, STORED
from fleetlake.operators.feeds import with_quarantine_reason
from fleetlake.sources.lake import Lake
from fleetlake.sources.messages import MessageSource, read_all_messages
from fleetlake.streaming.ingest import ingest, write_feed

# Name of the quarantine table in the lake.
QUARANTINE = "quarantine"


def valid_records(messages: DataFrame) -> DataFrame:
    """Good messages, one for each distinct topic, key and value.

    On a stream, the state holds a digest for every record ever seen, since a
    copy may come at any time. It is in memory unless the session chooses the
    RocksDB state store, which keeps it on disk. Apply this before an event time is declared, or late records would be dropped."""
    good = with_quarantine_reason(messages).where("reason is null").drop("reason")
    return good.withColumn("_digest", F.sha2("value", 256)).dropDuplicates(["topic", "key", "_digest"]).drop("_digest")


def start_quarantine(messages: DataFrame, lake: Lake, available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Append bad messages, with the reason and their raw key and value, to
    the lake's quarantine table."""
    lake.check_resumable(messages.sparkSession, QUARANTINE)
    return write_feed(with_quarantine_reason(messages).where("reason is not null"), lake, QUARANTINE, available_now, processing_time)


def ingest_validated(spark: SparkSession, source: MessageSource, lake: Lake, feeds: Iterable[str] = FEED_TOPICS, profile: str = STORED,
                     available_now: bool = False, processing_time: str | None = None, state_partitions: int | None = None) -> list[StreamingQuery]:
    """Start the ingestion of each feed's good records, and the quarantine.

    ``state_partitions`` spreads the state of each feed, by default over one
    partition for each core. A checkpoint keeps the number it began with."""
    feeds = tuple(feeds)
    lake.check_resumable(spark, QUARANTINE)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    # A query keeps the settings that the session has when it starts.
    spark.conf.set("spark.sql.shuffle.partitions", state_partitions or spark.sparkContext.defaultParallelism)
    try:
        queries = ingest(spark, source, lake, feeds, profile, available_now, processing_time, prepare=valid_records)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    try:
        return [*queries, start_quarantine(read_all_messages(spark, source, feeds), lake, available_now, processing_time)]
    except Exception:
        for q in queries:
            q.stop()
        raise
