"""Jobs over incident reports: events and their effect on traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.closeness import Closeness, close_components, means_around
from fleetlake.operators.lookups import best_traffic
from fleetlake.session import materialize, run_folder, use_utc
from fleetlake.sources.tables import POSITIONS, TRAFFIC_RESPONSES, distinct_ticks, read_table

# Reports this close describe the same event.
SAME_EVENT = Closeness(radius_m=5_000, seconds=600)
# Traffic readings this close may show an incident's effect.
AFFECTED = Closeness(radius_m=5_000, seconds=1_800)


def _located(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return distinct_ticks(read_table(spark, folder, POSITIONS).where("ts is not null and lat is not null and lon is not null"))


def incident_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each incident report with its event: reports of one type that are
    linked by closeness in place and time, over any number of others."""
    reports = _located(spark, folder).where("has_incident").select("tick_id", "incident_type", "lat", "lon", "ts")
    events = close_components(reports, "tick_id", "incident_type", SAME_EVENT)
    return events.select("tick_id", F.col("root").alias("event_id"), F.col("size").alias("reports"))


def incident_traffic_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Observed traffic speed near each incident in the half hour before and
    after it."""
    fixes = materialize(_located(spark, folder).select("tick_id", "has_incident", "lat", "lon", "ts"), run_folder(spark, "located-fixes"))
    speeds = best_traffic(read_table(spark, folder, TRAFFIC_RESPONSES)).select(F.col("id").alias("tick_id"), "current_speed")
    around = means_around(fixes.where("has_incident"), fixes.join(speeds, "tick_id"), "tick_id", "current_speed", AFFECTED)
    return around.select(
        "tick_id", F.col("n_before").alias("readings_before"), F.col("mean_before").alias("speed_before"),
        F.col("n_after").alias("readings_after"), F.col("mean_after").alias("speed_after"),
    )
