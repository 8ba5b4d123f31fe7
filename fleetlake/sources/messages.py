"""Topic message sources: Kafka, or Parquet files of landed messages.

Both deliver ``topic, partition, offset, key, value, timestamp``. A first
run reads from the earliest message; later runs resume from the query's
checkpoint. Each micro-batch admits at most ``max_per_trigger`` units per
topic: offsets for Kafka, files for a file source.

A feed's topic has the feed's name unless the source's ``topics`` maps the
feed to another one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.codec import FEED_TOPICS, MESSAGE_SCHEMA
from fleetlake.session import make_folder

# Default micro-batch cap per topic.
DEFAULT_MAX_PER_TRIGGER = 100


@dataclass(frozen=True)
class KafkaSource:
    """A Kafka cluster. ``options`` pass through as ``kafka.*`` settings
    (security, timeouts); the session and request timeouts default to 30 s."""

    bootstrap_servers: str
    max_per_trigger: int | None = DEFAULT_MAX_PER_TRIGGER
    fail_on_data_loss: bool = False
    options: dict[str, str] = field(default_factory=dict)
    topics: dict[str, str] = field(default_factory=dict)

    def reader_options(self, topic: str) -> dict[str, str]:
        opts = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            "kafka.session.timeout.ms": "30000",
            "kafka.request.timeout.ms": "30000",
        }
        if self.max_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(self.max_per_trigger)
        opts.update({k if k.startswith("kafka.") else f"kafka.{k}": v for k, v in self.options.items()})
        return opts


@dataclass(frozen=True)
class FileSource:
    """A folder of Parquet files holding landed messages.

    ``glob`` selects files in the folder (a streaming file source needs a
    folder, not a single file). New files are picked up as they appear.
    With ``by_topic`` the folder holds one sub-folder per topic
    (``topic=<name>``, as the folder sink writes them) and each feed's query
    lists and reads only its own sub-folder; otherwise every query reads the
    whole folder and keeps its topic's rows.
    """

    folder: str
    glob: str = "*.parquet"
    max_per_trigger: int | None = DEFAULT_MAX_PER_TRIGGER
    by_topic: bool = False
    topics: dict[str, str] = field(default_factory=dict)

    def path(self, topic: str | None) -> str:
        return f"{self.folder}/topic={topic}" if self.by_topic and topic else self.folder

    def reader_options(self) -> dict[str, str]:
        opts = {"pathGlobFilter": self.glob}
        if self.max_per_trigger:
            opts["maxFilesPerTrigger"] = str(self.max_per_trigger)
        return opts


MessageSource = KafkaSource | FileSource

_WITHOUT_TOPIC = T.StructType([f for f in MESSAGE_SCHEMA.fields if f.name != "topic"])


def read_messages(spark: SparkSession, source: MessageSource, topic: str) -> DataFrame:
    """A streaming DataFrame of the messages of one feed's topic."""
    topic = source.topics.get(topic, topic)
    if isinstance(source, KafkaSource):
        df = spark.readStream.format("kafka").options(**source.reader_options(topic)).load()
        return df.select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA.fields])
    if source.by_topic:
        # A feed that has not published yet has no folder.
        make_folder(spark, source.path(topic))
        df = spark.readStream.schema(_WITHOUT_TOPIC).options(**source.reader_options()).parquet(source.path(topic))
        return df.select(F.lit(topic).alias("topic"), *_WITHOUT_TOPIC.fieldNames())
    df = spark.readStream.schema(MESSAGE_SCHEMA).options(**source.reader_options()).parquet(source.folder)
    return df.where(F.col("topic") == topic)


def read_all_messages(spark: SparkSession, source: MessageSource, topics: tuple[str, ...] | None = None) -> DataFrame:
    """One stream of the messages of several topics (all five feeds by
    default)."""
    feeds = tuple(topics or FEED_TOPICS)
    topics = tuple(source.topics.get(f, f) for f in feeds)
    if isinstance(source, KafkaSource):
        opts = source.reader_options(",".join(topics))
        df = spark.readStream.format("kafka").options(**opts).load()
        return df.select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA.fields])
    if source.by_topic:
        parts = [read_messages(spark, source, f) for f in feeds]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    df = spark.readStream.schema(MESSAGE_SCHEMA).options(**source.reader_options()).parquet(source.folder)
    return df.where(F.col("topic").isin(*topics))


def read_messages_batch(spark: SparkSession, source: MessageSource, topic: str | None = None) -> DataFrame:
    """The same messages as a bounded batch DataFrame."""
    topic = source.topics.get(topic, topic)
    if isinstance(source, KafkaSource):
        opts = {k: v for k, v in source.reader_options(topic).items() if k != "maxOffsetsPerTrigger"}
        df = spark.read.format("kafka").options(**opts).load()
        return df.select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA.fields])
    if source.by_topic and topic:
        df = spark.read.schema(_WITHOUT_TOPIC).option("pathGlobFilter", source.glob).parquet(source.path(topic))
        return df.select(F.lit(topic).alias("topic"), *_WITHOUT_TOPIC.fieldNames())
    df = spark.read.schema(MESSAGE_SCHEMA).option("pathGlobFilter", source.glob).parquet(source.folder)
    return df if topic is None else df.where(F.col("topic") == topic)
