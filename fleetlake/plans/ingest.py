"""Ingestion jobs: stream landed messages into a fresh lake and read back.

Each job treats the folder's ``feed_messages`` table as a file source of
topic messages, runs the streaming ingestion until everything available
has been stored (``availableNow``), and returns the stored lake table. The
lake is created below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.codec import EMERGENCY, FEED_TOPICS, FULL, GPS, STORED, TRAFFIC, VEHICLE, WEATHER, feed_schema
from fleetlake.functions.rules import congestion_level
from fleetlake.session import is_folder, run_folder, use_utc
from fleetlake.sources.lake import Lake
from fleetlake.sources.messages import DEFAULT_MAX_PER_TRIGGER, FileSource
from fleetlake.sources.tables import FEED_MESSAGES, table_path
from fleetlake.streaming.ingest import feed_stream, lake_rows, run_ingestion, await_all, write_feed


def landed_messages(spark: SparkSession, folder: str, max_per_trigger: int | None = DEFAULT_MAX_PER_TRIGGER) -> FileSource:
    """The folder's landed messages as a streaming file source, whether the
    table is one file or a folder of part files."""
    table = table_path(folder, FEED_MESSAGES)
    if is_folder(spark, table):
        return FileSource(table, max_per_trigger=max_per_trigger)
    return FileSource(folder.rstrip("/"), glob=f"{FEED_MESSAGES}.parquet", max_per_trigger=max_per_trigger)


def ingest_feed(spark: SparkSession, folder: str, topic: str, profile: str = STORED) -> DataFrame:
    """Ingest one feed into a new lake and return its stored table."""
    use_utc(spark)
    lake = Lake(run_folder(spark, f"lake-{topic}"))
    run_ingestion(spark, landed_messages(spark, folder), lake, [topic], profile)
    return lake.read(spark, topic, feed_schema(topic, profile))


def ingest_vehicle_feed(spark, folder):
    """Vehicle feed, stored profile."""
    return ingest_feed(spark, folder, VEHICLE)


def ingest_gps_feed(spark, folder):
    """GPS feed, stored profile."""
    return ingest_feed(spark, folder, GPS)


def ingest_traffic_feed(spark, folder):
    """Traffic-camera feed, stored profile."""
    return ingest_feed(spark, folder, TRAFFIC)


def ingest_weather_feed(spark, folder):
    """Weather feed, stored profile."""
    return ingest_feed(spark, folder, WEATHER)


def ingest_emergency_feed(spark, folder):
    """Emergency feed (three record shapes), stored profile."""
    return ingest_feed(spark, folder, EMERGENCY)


def ingest_vehicle_full(spark, folder):
    """Vehicle feed with fuel level, engine status and odometer."""
    return ingest_feed(spark, folder, VEHICLE, FULL)


def ingest_gps_full(spark, folder):
    """GPS feed with the coordinates text."""
    return ingest_feed(spark, folder, GPS, FULL)


def ingest_traffic_full(spark, folder):
    """Traffic-camera feed with the published flow fields."""
    return ingest_feed(spark, folder, TRAFFIC, FULL)


def ingest_weather_full(spark, folder):
    """Weather feed with pressure and visibility."""
    return ingest_feed(spark, folder, WEATHER, FULL)


def ingest_emergency_full(spark, folder):
    """Emergency feed with incident flag, services, severity and response."""
    return ingest_feed(spark, folder, EMERGENCY, FULL)


def ingest_all_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """All five feeds in one session, one query each; the union of the five
    lake tables by feed and common fields."""
    use_utc(spark)
    lake = Lake(run_folder(spark, "lake"))
    run_ingestion(spark, landed_messages(spark, folder), lake, FEED_TOPICS)
    return lake_rows(spark, lake, FEED_TOPICS)


def traffic_congestion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic readings ingested with their flow fields and graded, then
    counted per congestion grade from the stored table."""
    use_utc(spark)
    lake = Lake(run_folder(spark, "lake-graded"))
    graded = feed_stream(
        spark, landed_messages(spark, folder), TRAFFIC, FULL,
        extra={"gradedLevel": congestion_level("currentSpeed", "freeFlowSpeed")},
    )
    lake.check_resumable(spark, TRAFFIC)
    await_all(spark, [write_feed(graded, lake, TRAFFIC, available_now=True)])
    stored = spark.read.parquet(lake.data(TRAFFIC))
    return stored.groupBy(F.col("gradedLevel").alias("traffic_level")).agg(F.count(F.lit(1)).alias("readings"))


def lake_partition_by_event_date(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle feed stored partitioned by UTC event date; a late row lands
    in its own event date. Date-bounded reads prune other partitions."""
    use_utc(spark)
    lake = Lake(run_folder(spark, "lake-dated"))
    dated = feed_stream(spark, landed_messages(spark, folder), VEHICLE, STORED,
                        extra={"event_date": F.to_date("timestamp")})
    lake.check_resumable(spark, VEHICLE)
    await_all(spark, [write_feed(dated.select("id", "deviceId", "timestamp", "speed", "event_date"), lake,
                                 VEHICLE, available_now=True, partition_by=["event_date"])])
    schema = "id string, deviceId string, timestamp timestamp, speed double, event_date date"
    return spark.read.schema(schema).parquet(lake.data(VEHICLE)).select("id", "deviceId", "timestamp", "speed", "event_date")
