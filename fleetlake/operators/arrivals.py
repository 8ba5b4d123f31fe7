"""Forecasting when a vehicle arrives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import haversine_m
from fleetlake.functions.rules import ARRIVAL_LAT_TOLERANCE, DESTINATION, arrived_or_false

# Metres of a journey after which its own pace counts as much as that of others.
PRIOR_M = 2_000.0


def metres_to_go(lat: Column | str, lon: Column | str) -> Column:
    """Distance to the nearest position that counts as arrived."""
    lat, lon = (F.col(c) if isinstance(c, str) else c for c in (lat, lon))
    return haversine_m(lat, lon, F.greatest(lat, F.lit(DESTINATION[0] - ARRIVAL_LAT_TOLERANCE)), F.least(lon, F.lit(DESTINATION[1])))


def forecast_arrivals(fixes: DataFrame, learn_until: str) -> DataFrame:
    """``remaining_s``, the seconds that are left until arrival, for every fix
    before arrival of journeys that start at ``learn_until`` or later.

    Journeys that start earlier and arrive teach the usual pace, in seconds a
    metre. A journey's own pace since its first fix counts the more, the
    further it has come; later fixes play no part. ``fixes`` has ``tick_id``,
    ``journey_id``, ``ts``, ``lat`` and ``lon`` without nulls. Without fixes
    to learn from, ``remaining_s`` is null.
    """
    journeys = fixes.groupBy("journey_id").agg(
        F.min(F.struct("ts", "tick_id", "lat", "lon")).alias("first"), F.min(F.when(arrived_or_false("lat", "lon"), F.col("ts"))).alias("arrival")
    )
    under_way = fixes.join(journeys, "journey_id").where("arrival is null or ts < arrival")
    early = F.col("first.ts") < F.lit(learn_until).cast("timestamp")
    to_go, left_s = metres_to_go("lat", "lon"), _seconds(F.col("ts"), F.col("arrival"))
    # The line through zero with the least squared error.
    learnt = under_way.where(early & F.col("arrival").isNotNull()).agg(F.try_divide(F.sum(to_go * left_s), F.sum(to_go * to_go))).first()[0]
    progress = F.greatest(metres_to_go("first.lat", "first.lon") - to_go, F.lit(0.0))
    pace = (PRIOR_M * F.lit(learnt).cast("double") + _seconds(F.col("first.ts"), F.col("ts"))) / (PRIOR_M + progress)
    return under_way.where(~early).select("tick_id", "journey_id", (to_go * pace).alias("remaining_s"))


def _seconds(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
