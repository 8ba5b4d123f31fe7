"""Streaming ingestion: topic -> decode -> watermark -> Parquet lake table.

One streaming query per feed, all in one session. Each decodes the message
value against the feed's schema, declares ``timestamp`` as event time with
a two-minute watermark and appends to ``data/<topic>`` with its checkpoint
in ``checkpoints/<topic>``. No stateful operator follows the watermark, so
late rows and rows without an event time are all stored. The file sink's
commit log makes every micro-batch land exactly once across restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.codec import COMMON_SCHEMA, FEED_TOPICS, STORED, decode_feed
from fleetlake.session import use_utc
from fleetlake.sources.lake import Lake
from fleetlake.sources.messages import MessageSource, read_messages

WATERMARK_DELAY = "2 minutes"


def with_event_time(df: DataFrame, column: str = "timestamp", delay: str = WATERMARK_DELAY) -> DataFrame:
    """Declare the event-time column and its watermark delay."""
    return df.withWatermark(column, delay)


def feed_stream(spark: SparkSession, source: MessageSource, topic: str, profile: str = STORED,
                extra: dict[str, Column] | None = None,
                prepare: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Decoded, watermarked stream of one feed; ``extra`` adds columns
    computed from the decoded record (for example a congestion grade), and
    ``prepare`` may filter the raw messages before."""
    messages = read_messages(spark, source, topic)
    decoded = decode_feed(prepare(messages) if prepare else messages, topic, profile)
    if extra:
        decoded = decoded.withColumns(extra)
    return with_event_time(decoded)


def write_feed(df: DataFrame, lake: Lake, name: str, available_now: bool = False,
               processing_time: str | None = None, partition_by: list[str] | None = None,
               query_name: str | None = None) -> StreamingQuery:
    """Append a stream to its lake table, checkpointed beside it."""
    w = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", lake.data(name))
        .option("checkpointLocation", lake.checkpoint(name))
    )
    if partition_by:
        w = w.partitionBy(*partition_by)
    if query_name:
        w = w.queryName(query_name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def ingest(spark: SparkSession, source: MessageSource, lake: Lake, feeds: Iterable[str] = FEED_TOPICS,
           profile: str = STORED, available_now: bool = False, processing_time: str | None = None,
           transform: Callable[[str, DataFrame], DataFrame] | None = None,
           prepare: Callable[[DataFrame], DataFrame] | None = None) -> list[StreamingQuery]:
    """Start one ingestion query per feed and return them.

    Refuses to start when any feed's table exists without its checkpoint.
    ``transform(topic, df)`` may add columns before the sink, and
    ``prepare(messages)`` may filter the raw messages.
    """
    use_utc(spark)
    lake.apply(spark)
    feeds = list(feeds)
    for topic in feeds:
        lake.check_resumable(spark, topic)
    queries = []
    try:
        for topic in feeds:
            df = feed_stream(spark, source, topic, profile, prepare=prepare)
            if transform is not None:
                df = transform(topic, df)
            queries.append(write_feed(df, lake, topic, available_now, processing_time))
    except Exception:
        for q in queries:
            q.stop()
        raise
    return queries


def await_all(spark: SparkSession, queries: list[StreamingQuery], poll_s: int = 10) -> None:
    """Wait for every query; the failure of any one stops the others and
    is raised. Terminations of other queries in the session are ignored."""
    try:
        while any(q.isActive for q in queries):
            try:
                spark.streams.awaitAnyTermination(poll_s)
            except StreamingQueryException:
                pass
            spark.streams.resetTerminated()
            for q in queries:
                if not q.isActive and q.exception() is not None:
                    raise q.exception()
        for q in queries:
            if q.exception() is not None:
                raise q.exception()
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        raise


def run_ingestion(spark: SparkSession, source: MessageSource, lake: Lake, feeds: Iterable[str] = FEED_TOPICS,
                  profile: str = STORED, transform=None) -> None:
    """Ingest everything available now, then return (a bounded run)."""
    queries = ingest(spark, source, lake, feeds, profile, available_now=True, transform=transform)
    await_all(spark, queries)


def lake_rows(spark: SparkSession, lake: Lake, feeds: Iterable[str] = FEED_TOPICS) -> DataFrame:
    """Common fields of the stored rows of several lake tables, by feed."""
    parts = [
        lake.read(spark, t, COMMON_SCHEMA).select(F.lit(t).alias("feed"), "id", "deviceId", "timestamp")
        for t in feeds
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
