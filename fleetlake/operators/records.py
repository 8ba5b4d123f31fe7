"""Shaping the five published records of each GPS fix, and their messages.

A fix becomes one record per feed; the five share ``deviceId`` and
``timestamp`` and are keyed by the fix id. Records are encoded as JSON with
nulls omitted and event times as naive ISO text in UTC.

Each record is a list of field expressions over one enriched tick row (the
tick joined to its journey and catalogue row, its winning weather and
traffic replies and the facilities near an incident). ``split_feeds`` builds
that row once and turns it into five records with one generator, so the
tick table is read and shuffled once for all five feeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.codec import EMERGENCY, GPS, TRAFFIC, VEHICLE, WEATHER, encode_record, iso_text
from fleetlake.functions.rules import position_text, round_half_up, snapshot_key
from fleetlake.operators.enrich import with_traffic, with_vehicle_specs, with_weather
from fleetlake.operators.incidents import incident_fields, with_nearby_services

DEFAULT_VEHICLE_TYPE = "private"


def vehicle_fields() -> dict[str, Column]:
    """Vehicle record: position text, rounded speed and fuel level, and the
    catalogue's make, model, year and fuel type."""
    return {
        "id": F.col("tick_id"),
        "deviceId": F.col("device_id"),
        "timestamp": F.col("ts"),
        "location": position_text("lat", "lon", "location"),
        "speed": round_half_up("speed", 2),
        "direction": F.col("heading"),
        "make": F.col("make"),
        "model": F.col("model"),
        "year": F.col("year"),
        "fuelType": F.col("fuel_type"),
        "fuelLevel": round_half_up("fuel_level", 1),
        "engineStatus": F.col("engine_status"),
        "odometer": F.col("odometer"),
    }


def gps_fields() -> dict[str, Column]:
    """GPS record; vehicle type from the journey, ``private`` when unknown."""
    return {
        "id": F.col("tick_id"),
        "deviceId": F.col("device_id"),
        "timestamp": F.col("ts"),
        "speed": round_half_up("speed", 2),
        "direction": F.col("heading"),
        "vehicleType": F.coalesce(F.col("vehicle_type"), F.lit(DEFAULT_VEHICLE_TYPE)),
        "coordinates": position_text("lat", "lon", "coordinates"),
    }


def traffic_fields(source_col: str = "source") -> dict[str, Column]:
    """Traffic-camera record with the observed flow, or null flow fields."""
    return {
        "id": F.col("tick_id"),
        "deviceId": F.col("device_id"),
        "cameraId": F.col("camera_id"),
        "location": position_text("lat", "lon", "location"),
        "timestamp": F.col("ts"),
        "snapshot": snapshot_key("camera_id", "ts"),
        "source": F.col(source_col),
        "trafficLevel": F.col("traffic_level"),
        "currentSpeed": F.col("current_speed"),
        "freeFlowSpeed": F.col("free_flow_speed"),
        "confidence": F.col("confidence"),
        "roadClosure": F.col("road_closure"),
    }


def weather_fields(source_col: str = "source") -> dict[str, Column]:
    """Weather record from the observed weather, or null measures."""
    return {
        "id": F.col("tick_id"),
        "deviceId": F.col("device_id"),
        "timestamp": F.col("ts"),
        "location": position_text("lat", "lon", "location"),
        "source": F.col(source_col),
        "temperature": F.col("temperature"),
        "weatherCondition": F.col("weather_condition"),
        "precipitation": F.col("precipitation"),
        "windSpeed": F.col("wind_speed"),
        "humidity": F.col("humidity"),
        "airQualityIndex": F.col("air_quality_index"),
        "pressure": F.col("pressure"),
        "visibility": F.col("visibility"),
    }


def vehicle_records(ticks: DataFrame, journeys: DataFrame, catalogue: DataFrame) -> DataFrame:
    return with_vehicle_specs(ticks, journeys, catalogue).select(*columns(vehicle_fields()))


def gps_records(ticks: DataFrame, journeys: DataFrame) -> DataFrame:
    j = ticks.join(journeys.select("journey_id", "vehicle_type"), "journey_id", "left")
    return j.select(*columns(gps_fields()))


def traffic_records(ticks: DataFrame, responses: DataFrame) -> DataFrame:
    return with_traffic(ticks, responses).select(*columns(traffic_fields()))


def weather_records(ticks: DataFrame, responses: DataFrame) -> DataFrame:
    return with_weather(ticks, responses).select(*columns(weather_fields()))


def columns(fields: dict[str, Column]) -> list[Column]:
    return [c.alias(n) for n, c in fields.items()]


def record_json(fields: dict[str, Column], drop: tuple[str, ...] = ()) -> Column:
    """JSON text of a record's fields (``drop`` names left out), with the
    event time as published: naive ISO text, no fraction when zero."""
    return encode_record([
        (iso_text(c) if n == "timestamp" else c).alias(n) for n, c in fields.items() if n not in drop
    ])


def record_values(df: DataFrame, topic: str, drop: tuple[str, ...] = ()) -> DataFrame:
    """``topic, id, deviceId, timestamp, value`` from a record DataFrame:
    the record as JSON text, null fields omitted."""
    return df.select(
        F.lit(topic).alias("topic"), "id", "deviceId", "timestamp",
        record_json({c: F.col(c) for c in df.columns}, drop).alias("value"),
    )


def enriched_ticks(ticks: DataFrame, journeys: DataFrame, catalogue: DataFrame, weather: DataFrame,
                   traffic: DataFrame, facilities: DataFrame) -> DataFrame:
    """One wide row per tick with everything its five records need. Journeys
    come first, while rows are narrow; then the lookups, which join on the
    tick id and so share one partitioning."""
    t = with_vehicle_specs(ticks, journeys, catalogue)
    t = with_weather(t, weather, source_col="weather_source")
    t = with_traffic(t, traffic, source_col="traffic_source")
    return with_nearby_services(t, facilities)


def split_feeds(ticks: DataFrame, journeys: DataFrame, catalogue: DataFrame, weather: DataFrame,
                traffic: DataFrame, facilities: DataFrame) -> DataFrame:
    """Five records per fix, one per topic: ``topic, id, deviceId,
    timestamp, value`` where ``value`` is the record's JSON text.

    One enriched row per tick becomes five rows through ``inline``; every
    record keeps the fix's device and event time.
    """
    wide = enriched_ticks(ticks, journeys, catalogue, weather, traffic, facilities)
    records = [
        (VEHICLE, vehicle_fields(), ()),
        (GPS, gps_fields(), ()),
        (TRAFFIC, traffic_fields("traffic_source"), ("source",)),
        (WEATHER, weather_fields("weather_source"), ("source",)),
        (EMERGENCY, incident_fields(), ()),
    ]
    rows = F.array(*[
        F.struct(
            F.lit(topic).alias("topic"),
            F.col("tick_id").alias("id"),
            F.col("device_id").alias("deviceId"),
            F.col("ts").alias("timestamp"),
            record_json(fields, drop).alias("value"),
        )
        for topic, fields, drop in records
    ])
    return wide.select(F.inline(rows))
