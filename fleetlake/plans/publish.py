"""Producer jobs: shape the published records of every fix and publish them.

The producer's loop (one vehicle, one record at a time, three blocking
lookups per tick) becomes one DataFrame plan over all journeys: cut each
journey at arrival, attach landed lookups and the catalogue, shape five
records per fix and write them keyed by id to five topics.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.codec import FEED_TOPICS, GPS, encode_messages, feed_schema
from fleetlake.operators.geo import emergency_facilities
from fleetlake.operators.records import (
    gps_records,
    record_values,
    split_feeds as split,
    traffic_records,
    vehicle_records,
    weather_records,
)
from fleetlake.operators.trips import until_arrival
from fleetlake.session import run_folder, use_utc
from fleetlake.sources.lake import Lake
from fleetlake.sources.messages import FileSource
from fleetlake.sources.tables import (
    FACILITY_NODES,
    JOURNEYS,
    POSITIONS,
    TRAFFIC_RESPONSES,
    VEHICLE_SPECS,
    WEATHER_RESPONSES,
    distinct_ticks,
    read_messages_table,
    read_table,
)
from fleetlake.streaming.ingest import run_ingestion
from fleetlake.streaming.sink import FolderTarget, read_published, topic_name, write_messages


# Topics of the fleet's feeds where a cluster serves other producers too.
FLEET_TOPICS = {feed: f"fleet_{feed}" for feed in FEED_TOPICS}


def _ticks(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return distinct_ticks(read_table(spark, folder, POSITIONS))


def build_vehicle_records(spark: SparkSession, folder: str) -> DataFrame:
    """Published vehicle record of each distinct fix."""
    return vehicle_records(_ticks(spark, folder), read_table(spark, folder, JOURNEYS),
                           read_table(spark, folder, VEHICLE_SPECS))


def build_traffic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Published traffic-camera record of each distinct fix."""
    return traffic_records(_ticks(spark, folder), read_table(spark, folder, TRAFFIC_RESPONSES))


def build_weather_records(spark: SparkSession, folder: str) -> DataFrame:
    """Published weather record of each distinct fix."""
    return weather_records(_ticks(spark, folder), read_table(spark, folder, WEATHER_RESPONSES))


def encode_gps_messages(spark: SparkSession, folder: str) -> DataFrame:
    """GPS records of each distinct fix as keyed JSON messages."""
    rec = gps_records(_ticks(spark, folder), read_table(spark, folder, JOURNEYS))
    return encode_messages(record_values(rec, GPS), GPS)


def _split(spark: SparkSession, folder: str, ticks: DataFrame) -> DataFrame:
    return split(
        ticks,
        read_table(spark, folder, JOURNEYS),
        read_table(spark, folder, VEHICLE_SPECS),
        read_table(spark, folder, WEATHER_RESPONSES),
        read_table(spark, folder, TRAFFIC_RESPONSES),
        emergency_facilities(read_table(spark, folder, FACILITY_NODES)),
    )


def split_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Five records per distinct fix, one per topic."""
    return _split(spark, folder, _ticks(spark, folder))


def tick_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """The producer plan: journeys cut at arrival, five records per fix."""
    return _split(spark, folder, until_arrival(_ticks(spark, folder), read_table(spark, folder, POSITIONS)))


def publish_tick_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Cut journeys at arrival, shape five records per fix and publish them
    keyed by id to one folder per topic; returns the published messages."""
    messages = encode_messages(tick_feed_records(spark, folder), F.col("topic"))
    target = FolderTarget(f"{run_folder(spark, 'published')}/topics")
    write_messages(messages, target)
    return read_published(spark, target)


def journeys_to_lake(spark: SparkSession, folder: str) -> DataFrame:
    """From journeys to the lake: the records of all fixes before arrival are
    published to topics with names of their own, and these are ingested. One
    row per stored record, with its topic, device, event time and position."""
    root = run_folder(spark, "journeys")
    target, lake = FolderTarget(f"{root}/topics"), Lake(f"{root}/lake")
    write_messages(encode_messages(tick_feed_records(spark, folder), topic_name(F.col("topic"), FLEET_TOPICS)), target)
    run_ingestion(spark, FileSource(target.root, by_topic=True, topics=FLEET_TOPICS), lake)

    def stored(feed: str) -> DataFrame:
        schema = feed_schema(feed)
        location = F.col("location") if "location" in schema.names else F.lit(None).cast("string")
        return lake.read(spark, feed, schema).select(F.lit(FLEET_TOPICS[feed]).alias("topic"), "deviceId", "timestamp", location.alias("location"))

    return reduce(DataFrame.unionByName, map(stored, FLEET_TOPICS))


def topic_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Route every landed message to its topic's folder, unchanged, and read
    the written messages back."""
    use_utc(spark)
    target = FolderTarget(f"{run_folder(spark, 'topic-sink')}/topics")
    write_messages(read_messages_table(spark, folder), target)
    return read_published(spark, target)


# Routing changes nothing: the messages read back equal the input rows.
TOPIC_SINK_SQL = "SELECT topic, key, value FROM feed_messages"
