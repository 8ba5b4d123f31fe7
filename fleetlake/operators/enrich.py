"""Attaching lookups and the vehicle catalogue to GPS fixes.

Each fix keeps exactly one row. When no valid observation exists the fix is
marked ``fallback`` and every measure is null: observed and fallback values
are never mixed column by column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.rules import congestion_level, round_half_up
from fleetlake.operators.lookups import best_traffic, best_weather
from fleetlake.session import checked_broadcast

OBSERVED, LAST_KNOWN, FALLBACK = "observed", "last_known", "fallback"

# Catalogue tables above this many rows are joined with a shuffle.
CATALOGUE_BROADCAST_ROWS = 100_000


def with_weather(ticks: DataFrame, responses: DataFrame, source_col: str = "source") -> DataFrame:
    """Ticks (with ``tick_id``) joined to their winning weather reply.

    Adds ``source`` and the weather measures; temperature and wind speed are
    rounded to one decimal as published.
    """
    w = best_weather(responses).withColumn("_hit", F.lit(True))
    j = ticks.join(w, ticks["tick_id"] == w["id"], "left").drop("id")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return j.withColumns(
        {
            source_col: F.when(hit, F.lit(OBSERVED)).otherwise(F.lit(FALLBACK)),
            "temperature": round_half_up("temperature", 1),
            "wind_speed": round_half_up("wind_speed", 1),
            "precipitation": F.lit(None).cast("double"),
            "air_quality_index": F.lit(None).cast("double"),
        }
    ).drop("_hit")


def with_traffic(ticks: DataFrame, responses: DataFrame, source_col: str = "source") -> DataFrame:
    """Ticks joined to their winning traffic reply, graded by congestion."""
    t = best_traffic(responses).withColumn("_hit", F.lit(True))
    j = ticks.join(t, ticks["tick_id"] == t["id"], "left").drop("id")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return j.withColumns(
        {
            source_col: F.when(hit, F.lit(OBSERVED)).otherwise(F.lit(FALLBACK)),
            "traffic_level": congestion_level("current_speed", "free_flow_speed"),
        }
    ).drop("_hit")


def with_last_known_traffic(ticks: DataFrame, responses: DataFrame) -> DataFrame:
    """``ticks`` (``tick_id``, ``camera_id``, ``ts``) with their own traffic
    reading, or else the latest strictly earlier one of the same camera.

    ``reading`` holds the reading's ``ts``, ``tick_id`` and speeds; it is null
    where there is none, or where the tick lacks a camera or a time. Readings
    at one instant are told apart by the greatest ``tick_id``.

    The search goes through an hour of a camera at a time, and starts from the
    last reading of the hours before, so a busy camera spreads over tasks.
    """
    own = best_traffic(responses).select(F.col("id").alias("tick_id"), "current_speed", "free_flow_speed")
    reading = F.when(F.col("current_speed").isNotNull(), F.struct("ts", "tick_id", "current_speed", "free_flow_speed"))
    read = ticks.join(own, "tick_id", "left").withColumn("own", reading).drop("current_speed", "free_flow_speed")
    usable = F.when(F.col("ts").isNotNull(), F.col("own"))
    hourly = read.withColumn("hour", F.date_trunc("hour", "ts"))
    before = Window.partitionBy("camera_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = hourly.where("hour is not null").groupBy("camera_id", "hour").agg(F.max(usable).alias("last")).select("camera_id", "hour", F.max("last").over(before).alias("carried"))
    within = Window.partitionBy("camera_id", "hour").orderBy(F.unix_micros("ts")).rangeBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col("camera_id").isNotNull() & F.col("ts").isNotNull(), F.coalesce("recent", "carried"))
    found = hourly.withColumn("recent", F.max(usable).over(within)).join(earlier, ["camera_id", "hour"], "left")
    source = F.when(F.col("own").isNotNull(), OBSERVED).when(known.isNotNull(), LAST_KNOWN).otherwise(FALLBACK)
    return found.select(*ticks.columns, source.alias("source"), F.coalesce("own", known).alias("reading"))


def with_vehicle_specs(ticks: DataFrame, journeys: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Ticks joined through their journey (``spec_id``, ``vehicle_type``) to
    the catalogue row of its ``spec_id``; unknown journeys or specs give
    nulls, never lost ticks.

    The catalogue is broadcast after a row-count check; journeys join on
    ``journey_id`` and let adaptive execution choose the strategy.
    """
    jr = journeys.select("journey_id", "spec_id", "vehicle_type")
    cat = catalogue.select("spec_id", "make", "model", "year", F.col("fuel_type"))
    cat = checked_broadcast(cat, CATALOGUE_BROADCAST_ROWS)
    with_spec = ticks.join(jr, "journey_id", "left")
    return with_spec.join(cat, "spec_id", "left")
