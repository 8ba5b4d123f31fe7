"""Jobs that rebuild trips from GPS fixes and odometry steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.rules import speed_zone
from fleetlake.operators.arrivals import forecast_arrivals
from fleetlake.operators.trips import daily_distances, simultaneous_journeys, until_arrival
from fleetlake.operators.trips import planned_arrivals as planned
from fleetlake.operators.trips import step_track as track
from fleetlake.operators.trips import trip_durations as durations
from fleetlake.operators.trips import trip_summaries as summaries
from fleetlake.session import materialize, run_folder, use_utc
from fleetlake.sources.tables import JOURNEY_STEPS, JOURNEYS, POSITIONS, distinct_ticks, read_table

# Accuracy of the percentile sketch: rank error at most 1 / accuracy.
PERCENTILE_ACCURACY = 100_000
# Journeys from here on are forecast from those before.
FORECAST_FROM = "2025-03-24 00:00:00"


def _fixes(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return distinct_ticks(read_table(spark, folder, POSITIONS))


def cut_at_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Fixes strictly before their journey's first arrival."""
    return until_arrival(_fixes(spark, folder), read_table(spark, folder, POSITIONS)).select("tick_id", "journey_id", "ts", "lat", "lon")


_ARRIVED = "COALESCE(lat >= 52.4862 - 0.1 AND lon <= -1.8904, FALSE)"

CUT_AT_ARRIVAL_SQL = f"""
WITH p AS (SELECT DISTINCT tick_id, journey_id, ts, lat, lon FROM positions WHERE ts IS NOT NULL),
a AS (SELECT journey_id, MIN(CASE WHEN {_ARRIVED} THEN ts END) AS arrival_ts FROM p GROUP BY journey_id)
SELECT p.tick_id, p.journey_id, p.ts, p.lat, p.lon
FROM p JOIN a ON p.journey_id = a.journey_id
WHERE a.arrival_ts IS NULL OR p.ts < a.arrival_ts
"""


def trip_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Per journey: event time from the first fix to the first arrival."""
    return durations(read_table(spark, folder, POSITIONS))


TRIP_DURATIONS_SQL = f"""
WITH p AS (SELECT DISTINCT tick_id, journey_id, ts, lat, lon FROM positions WHERE ts IS NOT NULL)
SELECT journey_id, MIN(ts) AS start_ts, MIN(CASE WHEN {_ARRIVED} THEN ts END) AS arrival_ts,
       MIN(CASE WHEN {_ARRIVED} THEN ts END) IS NOT NULL AS arrived,
       epoch_us(MIN(CASE WHEN {_ARRIVED} THEN ts END)) - epoch_us(MIN(ts)) AS duration_us
FROM p GROUP BY journey_id
"""


def trip_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Per journey up to arrival: fixes, span, distance, mean speed, duration."""
    fixes = _fixes(spark, folder)
    return summaries(fixes, read_table(spark, folder, JOURNEYS))


_HAVERSINE_LEG = """2 * 6371008.8 * asin(sqrt(least(1.0,
    pow(sin((radians(lat) - radians(plat)) / 2), 2)
  + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(plon)) / 2), 2))))"""

TRIP_SUMMARIES_SQL = f"""
WITH p AS (SELECT DISTINCT tick_id, journey_id, ts, lat, lon, speed FROM positions WHERE ts IS NOT NULL),
a AS (SELECT journey_id, MIN(ts) AS start_ts, MIN(CASE WHEN {_ARRIVED} THEN ts END) AS arrival_ts
      FROM p GROUP BY journey_id),
k AS (SELECT p.* FROM p JOIN a ON p.journey_id = a.journey_id WHERE a.arrival_ts IS NULL OR p.ts < a.arrival_ts),
l AS (SELECT journey_id, lat, lon, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
      FROM k WHERE lat IS NOT NULL AND lon IS NOT NULL
      WINDOW w AS (PARTITION BY journey_id ORDER BY ts, tick_id)),
d AS (SELECT journey_id, SUM({_HAVERSINE_LEG}) AS distance_m FROM l WHERE plat IS NOT NULL GROUP BY journey_id),
s AS (SELECT journey_id, COUNT(*) AS fixes, MIN(ts) AS first_ts, MAX(ts) AS last_ts, AVG(speed) AS avg_speed
      FROM k GROUP BY journey_id)
SELECT a.journey_id, j.device_id, COALESCE(s.fixes, 0) AS fixes, s.first_ts, s.last_ts,
       COALESCE(d.distance_m, 0.0) AS distance_m, s.avg_speed, a.arrival_ts IS NOT NULL AS arrived,
       epoch_us(a.arrival_ts) - epoch_us(a.start_ts) AS duration_us
FROM a LEFT JOIN s ON s.journey_id = a.journey_id LEFT JOIN d ON d.journey_id = a.journey_id
LEFT JOIN journeys j ON j.journey_id = a.journey_id
"""


def running_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per odometry step: journey start plus the running sum of gaps."""
    use_utc(spark)
    t = track(read_table(spark, folder, JOURNEY_STEPS), read_table(spark, folder, JOURNEYS))
    return t.select("journey_id", "step", "event_time")


_TRACK = """
WITH s AS (
  SELECT s.journey_id, s.step, j.start_ts,
         SUM(s.gap_s) OVER w AS gap_sum,
         j.origin_lat + CAST(SUM(s.d_lat_micro) OVER w AS DOUBLE) / 1000000.0 AS lat,
         j.origin_lon + CAST(SUM(s.d_lon_micro) OVER w AS DOUBLE) / 1000000.0 AS lon
  FROM journey_steps s JOIN journeys j ON j.journey_id = s.journey_id
  WINDOW w AS (PARTITION BY s.journey_id ORDER BY s.step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""

RUNNING_EVENT_TIME_SQL = _TRACK + """
SELECT journey_id, step, start_ts + to_seconds(CAST(gap_sum AS BIGINT)) AS event_time FROM s
"""


def dead_reckoning(spark: SparkSession, folder: str) -> DataFrame:
    """Per odometry step: origin plus the running sum of displacements."""
    use_utc(spark)
    t = track(read_table(spark, folder, JOURNEY_STEPS), read_table(spark, folder, JOURNEYS))
    return t.select("journey_id", "step", "lat", "lon")


DEAD_RECKONING_SQL = _TRACK + "SELECT journey_id, step, lat, lon FROM s"


def step_track(spark: SparkSession, folder: str) -> DataFrame:
    """Per odometry step: event time, dead-reckoned position and arrival."""
    use_utc(spark)
    t = track(read_table(spark, folder, JOURNEY_STEPS), read_table(spark, folder, JOURNEYS))
    return t.select("journey_id", "step", "event_time", "lat", "lon", "arrived")


STEP_TRACK_SQL = _TRACK + f"""
SELECT journey_id, step, start_ts + to_seconds(CAST(gap_sum AS BIGINT)) AS event_time, lat, lon,
       {_ARRIVED} AS arrived
FROM s
"""


def planned_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per journey: the first odometry step that counts as arrived."""
    use_utc(spark)
    return planned(read_table(spark, folder, JOURNEY_STEPS), read_table(spark, folder, JOURNEYS))


PLANNED_ARRIVALS_SQL = _TRACK + f"""
SELECT journey_id, COUNT(*) AS steps,
       MIN(CASE WHEN {_ARRIVED} THEN step END) AS arrival_step,
       arg_min(start_ts + to_seconds(CAST(gap_sum AS BIGINT)), CASE WHEN {_ARRIVED} THEN step END) AS arrival_time,
       arg_min(CAST(gap_sum AS BIGINT), CASE WHEN {_ARRIVED} THEN step END) AS elapsed_s
FROM s GROUP BY journey_id
"""


def speed_percentiles_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile speed per zone (sketch-based,
    pre-aggregated per partition)."""
    fixes = _fixes(spark, folder).where(F.col("lat").isNotNull() & F.col("speed").isNotNull())
    q = F.percentile_approx("speed", [0.5, 0.9], PERCENTILE_ACCURACY)
    agg = fixes.groupBy(speed_zone("lat").alias("zone")).agg(F.count(F.lit(1)).alias("ticks"), q.alias("q"))
    return agg.select("zone", "ticks", F.col("q")[0].alias("p50_speed"), F.col("q")[1].alias("p90_speed"))


def device_daily_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and UTC day: fixes, distance travelled and driving time,
    to see how well the fleet is used."""
    use_utc(spark)
    fixes = distinct_ticks(read_table(spark, folder, POSITIONS)).where("ts is not null and lat is not null and lon is not null")
    return daily_distances(fixes)


DEVICE_DAILY_DISTANCE_SQL = """
WITH f AS (SELECT DISTINCT tick_id, device_id, journey_id, ts, lat, lon FROM positions
           WHERE ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL),
l AS (SELECT *, lead(ts) OVER w AS ts2, lead(lat) OVER w AS lat2, lead(lon) OVER w AS lon2
      FROM f WINDOW w AS (PARTITION BY device_id, journey_id ORDER BY ts, tick_id))
SELECT device_id, CAST(ts AS DATE) AS day, COUNT(*) AS fixes,
       COALESCE(SUM(2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(lat2 - lat) / 2), 2)
         + cos(radians(lat)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon) / 2), 2)))))
         FILTER (WHERE ts2 IS NOT NULL), 0) AS distance_m,  -- least() would skip the null of a missing leg
       CAST(COALESCE(SUM(epoch_us(ts2) - epoch_us(ts)), 0) AS BIGINT) AS driving_us
FROM l GROUP BY 1, 2
"""


def shared_device_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per device id: the most journeys under way at once, to find ids that
    several vehicles report under."""
    use_utc(spark)
    return simultaneous_journeys(read_table(spark, folder, POSITIONS).where("ts is not null"))


SHARED_DEVICE_IDS_SQL = """
WITH j AS (SELECT device_id, journey_id, MIN(ts) AS s, MAX(ts) AS e FROM positions WHERE ts IS NOT NULL GROUP BY 1, 2),
n AS (SELECT x.device_id, x.s, COUNT(*) AS n FROM (SELECT DISTINCT device_id, s FROM j) x
      JOIN j ON j.device_id = x.device_id AND x.s BETWEEN j.s AND j.e GROUP BY 1, 2)
SELECT device_id, (SELECT COUNT(*) FROM j WHERE j.device_id = n.device_id) AS journeys,
       MAX(n) AS peak_journeys, arg_min(s, (-n, s)) AS peak_start
FROM n GROUP BY device_id
"""


def arrival_time_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """How long the vehicles of later journeys still need at each fix, learnt
    from journeys that started before ``FORECAST_FROM``."""
    use_utc(spark)
    located = read_table(spark, folder, POSITIONS).where("ts is not null and lat is not null and lon is not null")
    fixes = materialize(distinct_ticks(located).select("tick_id", "journey_id", "ts", "lat", "lon"), run_folder(spark, "located-fixes"))
    return forecast_arrivals(fixes, FORECAST_FROM)
