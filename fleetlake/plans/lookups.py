"""Jobs over landed lookups: extraction, enrichment of fixes and monitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.rules import HEAVY, LIGHT, MODERATE, congestion_level
from fleetlake.operators.enrich import OBSERVED, with_last_known_traffic, with_traffic, with_vehicle_specs, with_weather
from fleetlake.operators.lookups import best_traffic, best_weather, extract_traffic, extract_weather
from fleetlake.session import checked_broadcast, use_utc
from fleetlake.sources.tables import (
    JOURNEYS,
    POSITIONS,
    TRAFFIC_RESPONSES,
    VEHICLE_SPECS,
    WEATHER_RESPONSES,
    distinct_ticks,
    read_table,
)


def weather_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every valid weather reply."""
    use_utc(spark)
    return extract_weather(read_table(spark, folder, WEATHER_RESPONSES)).drop("body")


def traffic_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Flow measures of every valid traffic reply."""
    use_utc(spark)
    return extract_traffic(read_table(spark, folder, TRAFFIC_RESPONSES)).drop("body")


def weather_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct fix with its winning weather observation or a fallback."""
    use_utc(spark)
    ticks = distinct_ticks(read_table(spark, folder, POSITIONS)).select("tick_id")
    j = with_weather(ticks, read_table(spark, folder, WEATHER_RESPONSES))
    return j.select("tick_id", "source", "temperature", "weather_condition", "humidity", "wind_speed", "pressure",
                    "visibility", "precipitation", "air_quality_index")


def traffic_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct fix with its winning traffic observation or a fallback."""
    use_utc(spark)
    ticks = distinct_ticks(read_table(spark, folder, POSITIONS)).select("tick_id", "camera_id")
    j = with_traffic(ticks, read_table(spark, folder, TRAFFIC_RESPONSES))
    return j.select("tick_id", "camera_id", "source", "current_speed", "free_flow_speed", "confidence",
                    "road_closure", "traffic_level")


def vehicle_spec_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct fix with its journey's catalogue specification."""
    use_utc(spark)
    ticks = distinct_ticks(read_table(spark, folder, POSITIONS)).select("tick_id", "journey_id")
    j = with_vehicle_specs(ticks, read_table(spark, folder, JOURNEYS), read_table(spark, folder, VEHICLE_SPECS))
    return j.select("tick_id", "journey_id", "spec_id", "make", "model", "year", "fuel_type")


VEHICLE_SPEC_JOIN_SQL = """
SELECT p.tick_id, p.journey_id, j.spec_id, s.make, s.model, s.year, s.fuel_type
FROM (SELECT DISTINCT tick_id, journey_id FROM positions) p
LEFT JOIN journeys j ON j.journey_id = p.journey_id
LEFT JOIN vehicle_specs s ON s.spec_id = j.spec_id
"""


def lookup_fallback_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: fixes, and how many got a valid weather or traffic reply."""
    use_utc(spark)
    ticks = distinct_ticks(read_table(spark, folder, POSITIONS)).where(F.col("ts").isNotNull()).select("tick_id", "ts")
    w = extract_weather(read_table(spark, folder, WEATHER_RESPONSES)).select(F.col("id").alias("tick_id")).distinct()
    t = extract_traffic(read_table(spark, folder, TRAFFIC_RESPONSES)).select(F.col("id").alias("tick_id")).distinct()
    j = (
        ticks.join(w.withColumn("_w", F.lit(1)), "tick_id", "left")
        .join(t.withColumn("_t", F.lit(1)), "tick_id", "left")
    )
    agg = j.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count("_w").alias("weather_observed"),
        F.count("_t").alias("traffic_observed"),
    )
    return agg.withColumn("weather_fallback", F.col("ticks") - F.col("weather_observed"))


def journey_lookup_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per journey: distinct fixes and how many got a valid weather or
    traffic reply, with the observed shares, to find journeys whose lookups
    failed."""
    use_utc(spark)
    ticks = distinct_ticks(read_table(spark, folder, POSITIONS)).select("tick_id", "journey_id")
    w = extract_weather(read_table(spark, folder, WEATHER_RESPONSES)).select(F.col("id").alias("tick_id")).distinct()
    t = extract_traffic(read_table(spark, folder, TRAFFIC_RESPONSES)).select(F.col("id").alias("tick_id")).distinct()
    j = ticks.join(w.withColumn("_w", F.lit(1)), "tick_id", "left").join(t.withColumn("_t", F.lit(1)), "tick_id", "left")
    agg = j.groupBy("journey_id").agg(
        F.count(F.lit(1)).alias("fixes"), F.count("_w").alias("weather_observed"), F.count("_t").alias("traffic_observed")
    )
    return agg.select(
        "journey_id", "fixes", "weather_observed", "traffic_observed",
        (F.col("weather_observed") / F.col("fixes")).alias("weather_share"),
        (F.col("traffic_observed") / F.col("fixes")).alias("traffic_share"),
    )


def camera_traffic_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per camera: observed readings by congestion grade and closures."""
    use_utc(spark)
    ticks = distinct_ticks(read_table(spark, folder, POSITIONS)).select("tick_id", "camera_id")
    j = with_traffic(ticks, read_table(spark, folder, TRAFFIC_RESPONSES)).where(F.col("source") == OBSERVED)

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return j.groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("observed"),
        n(F.col("traffic_level") == HEAVY).alias("heavy"),
        n(F.col("traffic_level") == MODERATE).alias("moderate"),
        n(F.col("traffic_level") == LIGHT).alias("light"),
        n(F.col("road_closure")).alias("closures"),
    )


def camera_hourly_congestion(spark: SparkSession, folder: str) -> DataFrame:
    """Per camera and UTC hour of the fix: observed readings by congestion
    grade, the camera profile as a time series."""
    use_utc(spark)
    ticks = distinct_ticks(read_table(spark, folder, POSITIONS)).where(F.col("ts").isNotNull())
    j = with_traffic(ticks.select("tick_id", "camera_id", "ts"), read_table(spark, folder, TRAFFIC_RESPONSES))
    j = j.where(F.col("source") == OBSERVED)

    def n(level):
        return F.sum(F.when(F.col("traffic_level") == level, 1).otherwise(0)).cast("long")

    return j.groupBy("camera_id", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("observed"), n(HEAVY).alias("heavy"), n(MODERATE).alias("moderate"),
        n(LIGHT).alias("light"),
    )


def congestion_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Per observed weather condition: how congested the road was at the same
    fixes. Fixes that lack either observation are left out."""
    use_utc(spark)
    ticks = distinct_ticks(read_table(spark, folder, POSITIONS)).select(F.col("tick_id").alias("id"))
    weather = best_weather(read_table(spark, folder, WEATHER_RESPONSES)).select("id", "weather_condition")
    traffic = best_traffic(read_table(spark, folder, TRAFFIC_RESPONSES)).select(
        "id", "current_speed", congestion_level("current_speed", "free_flow_speed").alias("level")
    )
    seen = ticks.join(weather, "id").join(traffic, "id")
    return seen.groupBy("weather_condition").agg(
        F.count("*").alias("fixes"), *(F.count_if(F.col("level") == level).alias(level.lower()) for level in (HEAVY, MODERATE, LIGHT)),
        F.avg("current_speed").alias("avg_current_speed"),
    )


def fleet_mix_by_fuel(spark: SparkSession, folder: str) -> DataFrame:
    """Journeys and distinct devices per catalogue fuel type and vehicle type."""
    use_utc(spark)
    journeys = read_table(spark, folder, JOURNEYS)
    cat = checked_broadcast(read_table(spark, folder, VEHICLE_SPECS).select("spec_id", "fuel_type"), 100_000)
    j = journeys.join(cat, "spec_id", "left")
    return j.groupBy("fuel_type", F.coalesce(F.col("vehicle_type"), F.lit("private")).alias("vehicle_type")).agg(
        F.count(F.lit(1)).alias("journeys"), F.count_distinct("device_id").alias("devices")
    )


FLEET_MIX_BY_FUEL_SQL = """
SELECT s.fuel_type, COALESCE(j.vehicle_type, 'private') AS vehicle_type,
       COUNT(*) AS journeys, COUNT(DISTINCT j.device_id) AS devices
FROM journeys j LEFT JOIN vehicle_specs s ON s.spec_id = j.spec_id
GROUP BY 1, 2
"""


def last_known_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic at every distinct fix: observed, or else what the same camera
    saw last, with the reading's age."""
    use_utc(spark)
    ticks = distinct_ticks(read_table(spark, folder, POSITIONS)).select("tick_id", "camera_id", "ts")
    found = with_last_known_traffic(ticks, read_table(spark, folder, TRAFFIC_RESPONSES))
    age = F.when(F.col("source") == OBSERVED, F.lit(0)).otherwise(F.unix_micros("ts") - F.unix_micros("reading.ts"))
    return found.select(
        "tick_id", "source", F.col("reading.tick_id").alias("source_tick_id"), age.cast("long").alias("age_us"), "reading.current_speed",
        "reading.free_flow_speed", congestion_level("reading.current_speed", "reading.free_flow_speed").alias("traffic_level"),
    )
