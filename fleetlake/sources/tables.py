"""Loading the landed tables of the telemetry lake.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Reads are lazy: column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.functions.codec import MESSAGE_SCHEMA

FEED_MESSAGES = "feed_messages"
POSITIONS = "positions"
JOURNEYS = "journeys"
JOURNEY_STEPS = "journey_steps"
WEATHER_RESPONSES = "weather_responses"
TRAFFIC_RESPONSES = "traffic_responses"
FACILITY_NODES = "facility_nodes"
VEHICLE_SPECS = "vehicle_specs"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_messages_table(spark: SparkSession, folder: str) -> DataFrame:
    """The raw topic messages as a batch table."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(folder, FEED_MESSAGES))


def distinct_ticks(positions: DataFrame) -> DataFrame:
    """One row per ``tick_id``; rows sharing a tick id are resent copies."""
    return positions.dropDuplicates(["tick_id"])
