"""Publishing keyed messages, routed by their ``topic`` column.

Live: the Kafka sink with an idempotent producer and a 5 s delivery
timeout; each row goes to the topic its ``topic`` column names. Offline:
Parquet partitioned by ``topic``, one folder per topic. Nothing is decoded
or changed: key and value bytes, nulls included, reach the sink as given.
Writing needs no shuffle; each task writes its rows to their topics.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

# Producer settings of the live sink.
DELIVERY_TIMEOUT_MS = 5000

SINK_SCHEMA = T.StructType(
    [T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()), T.StructField("topic", T.StringType())]
)


@dataclass(frozen=True)
class KafkaTarget:
    bootstrap_servers: str
    options: dict[str, str] = field(default_factory=dict)

    def writer_options(self) -> dict[str, str]:
        opts = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.enable.idempotence": "true",
            "kafka.acks": "all",
            "kafka.delivery.timeout.ms": str(DELIVERY_TIMEOUT_MS),
            "kafka.request.timeout.ms": str(DELIVERY_TIMEOUT_MS),
            "kafka.linger.ms": "0",
        }
        opts.update({k if k.startswith("kafka.") else f"kafka.{k}": v for k, v in self.options.items()})
        return opts


@dataclass(frozen=True)
class FolderTarget:
    """One Parquet folder per topic under ``root`` (``topic=<name>``)."""

    root: str


def topic_name(feed: Column, topics: dict[str, str]) -> Column:
    """The topic that ``topics`` gives a feed, or else the feed's own name."""
    return F.coalesce(*(F.when(feed == f, F.lit(name)) for f, name in topics.items()), feed)


def write_messages(messages: DataFrame, target: KafkaTarget | FolderTarget) -> None:
    """Write ``topic, key, value`` rows to their topics (batch)."""
    rows = messages.select("topic", "key", "value")
    if isinstance(target, KafkaTarget):
        rows.write.format("kafka").options(**target.writer_options()).save()
    else:
        rows.write.mode("append").partitionBy("topic").parquet(target.root)


def stream_messages(messages: DataFrame, target: KafkaTarget | FolderTarget, checkpoint: str,
                    available_now: bool = False) -> StreamingQuery:
    """Write a stream of ``topic, key, value`` rows to their topics."""
    rows = messages.select("topic", "key", "value")
    if isinstance(target, KafkaTarget):
        w = rows.writeStream.format("kafka").options(**target.writer_options())
    else:
        w = rows.writeStream.format("parquet").partitionBy("topic").option("path", target.root)
    w = w.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def read_published(spark: SparkSession, target: FolderTarget) -> DataFrame:
    """Messages written to a folder target, as ``topic, key, value``."""
    return spark.read.schema(SINK_SCHEMA).parquet(target.root).select("topic", "key", "value")
