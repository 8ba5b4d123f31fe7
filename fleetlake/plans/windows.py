"""Streaming monitors over the feeds, and the upserted device state.

Each job streams the folder's landed messages (file source, ``availableNow``)
through decode and a two-minute watermark, merges every micro-batch into a
store below the shared checkpoint folder, and returns the merged result
over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.functions.codec import FULL, GPS, STORED, TRAFFIC, VEHICLE, WEATHER
from fleetlake.plans.ingest import landed_messages
from fleetlake.session import run_folder, use_utc
from fleetlake.functions.codec import decode_feed
from fleetlake.sources.messages import read_messages
from fleetlake.streaming import windows as win
from fleetlake.streaming.ingest import await_all, feed_stream, with_event_time
from fleetlake.streaming.upsert import read_state, start_device_state


def _run_partials(spark: SparkSession, folder: str, topic: str, profile: str, partial, schema, name: str) -> DataFrame:
    use_utc(spark)
    root = run_folder(spark, name)
    stream = feed_stream(spark, landed_messages(spark, folder), topic, profile)
    q = win.start_partials(stream, partial, f"{root}/partials", f"{root}/checkpoint", available_now=True)
    await_all(spark, [q])
    return win.read_partials(spark, f"{root}/partials", schema)


def congestion_tumbling_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic readings per congestion grade in 5-minute tumbling windows."""
    p = _run_partials(spark, folder, TRAFFIC, FULL, win.congestion_partial("5 minutes"), win.CONGESTION_PARTIAL,
                      "congestion-windows")
    return win.merge_congestion(p).select("window_start", "window_end", "traffic_level", "readings")


def weather_condition_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly weather summary per reported condition."""
    p = _run_partials(spark, folder, WEATHER, STORED, win.weather_partial("1 hour"), win.WEATHER_PARTIAL,
                      "weather-windows")
    return win.merge_weather(p).select("window_start", "weatherCondition", "records", "avg_temperature",
                                       "max_wind_speed")


def device_speed_sliding_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: GPS speed statistics in 10-minute windows every 5 minutes."""
    p = _run_partials(spark, folder, GPS, STORED, win.speed_partial("10 minutes", "5 minutes"), win.SPEED_PARTIAL,
                      "speed-windows")
    return win.merge_speed(p).select("deviceId", "window_start", "window_end", "records", "avg_speed", "max_speed")


def device_activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: activity sessions split by more than 10 minutes of silence."""
    p = _run_partials(spark, folder, VEHICLE, STORED, win.session_partial("10 minutes"), win.SESSION_PARTIAL,
                      "sessions")
    return win.merge_sessions(p, 600).select("deviceId", "session_start", "session_end", "records")


def latest_device_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's newest vehicle reading, upserted per micro-batch."""
    use_utc(spark)
    root = run_folder(spark, "device-state")
    msgs = read_messages(spark, landed_messages(spark, folder), VEHICLE)
    decoded = with_event_time(decode_feed(msgs, VEHICLE, STORED, keep={"timestamp": "broker_ts"}))
    q = start_device_state(decoded, f"{root}/state", f"{root}/checkpoint", available_now=True)
    await_all(spark, [q])
    state = read_state(spark, f"{root}/state", _STATE_SCHEMA)
    if state is None:
        state = spark.createDataFrame([], _STATE_SCHEMA)
    return state.select("deviceId", "timestamp", "id", "location", "speed", "make", "model", "fuelType")


_STATE_SCHEMA = (
    "deviceId string, timestamp timestamp, broker_ts timestamp, id string, location string, speed double, "
    "make string, model string, fuelType string"
)
