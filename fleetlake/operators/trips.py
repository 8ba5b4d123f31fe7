"""Trips rebuilt from GPS fixes and from odometry steps.

GPS fixes: a journey ends at its first arrival (the quadrant test of
``rules.has_arrived``); the producer publishes nothing from then on.
Odometry: event time and position are running sums of step increments.

Per-journey values are computed with aggregates and joined back, which
Spark pre-aggregates map-side. Ordered work (running sums, consecutive
distances) runs in bounded pieces — blocks of steps, hours of fixes — that
are stitched together by small per-piece totals, so one very long journey
never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.geo import haversine_m
from fleetlake.functions.rules import arrived_or_false, has_arrived
from fleetlake.session import materialize, run_folder

MICRO = 1_000_000
# Rows per block of a running sum; a window never holds more than one block.
RUNNING_SUM_BLOCK = 4096
# Time bucket that bounds the fixes one window orders when chaining legs.
LEG_BUCKET = "hour"


def running_sums(df: DataFrame, key: str, order: str, cols: dict[str, str], block: int = RUNNING_SUM_BLOCK) -> DataFrame:
    """``df`` with running sums (current row included) of ``cols`` (source
    column -> output name) per ``key`` in ``order``, which must be an
    integer unique within a key.

    Rows are cut into blocks of ``block`` consecutive order values: block
    totals are pre-aggregated, prefix-summed over blocks, and added to
    running sums within each block. No window ever holds more than one
    block, so a key with a huge share of rows still spreads over many tasks.
    """
    b = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)))
    totals = b.groupBy(key, "_blk").agg(*[F.sum(F.col(c).cast("long")).alias(f"_t_{c}") for c in cols])
    before = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_blk", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                           for c in cols])
    inside = Window.partitionBy(key, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = b.select("*", *[F.sum(F.col(c).cast("long")).over(inside).alias(f"_r_{c}") for c in cols])
    j = run.join(offsets, [key, "_blk"], "inner")
    return j.select(*df.columns, *[(F.col(f"_o_{c}") + F.col(f"_r_{c}")).alias(out) for c, out in cols.items()])


def leg_distances(located: DataFrame, key: str = "journey_id", bucket: str = LEG_BUCKET) -> DataFrame:
    """Per ``key``: the summed haversine length of the legs between
    consecutive fixes (ordered by ts, then tick_id). Legs are chained within
    time buckets and then across bucket boundaries, so no window orders
    more than one bucket of one journey."""
    b = located.withColumn("_bucket", F.date_trunc(bucket, "ts"))
    w = Window.partitionBy(key, "_bucket").orderBy("ts", "tick_id")
    inner = b.select(
        key, haversine_m(F.lag("lat").over(w), F.lag("lon").over(w), F.col("lat"), F.col("lon")).alias("leg_m")
    ).groupBy(key).agg(F.sum("leg_m").alias("inner_m"))
    ends = b.groupBy(key, "_bucket").agg(
        F.min(F.struct("ts", "tick_id", "lat", "lon")).alias("first"),
        F.max(F.struct("ts", "tick_id", "lat", "lon")).alias("last"),
    )
    wb = Window.partitionBy(key).orderBy("_bucket")
    prev = F.lag("last").over(wb)
    cross = ends.select(
        key, haversine_m(prev.getField("lat"), prev.getField("lon"), F.col("first.lat"), F.col("first.lon")).alias("leg_m")
    ).groupBy(key).agg(F.sum("leg_m").alias("cross_m"))
    return inner.join(cross, key, "full").select(
        key, (F.coalesce(F.col("inner_m"), F.lit(0.0)) + F.coalesce(F.col("cross_m"), F.lit(0.0))).alias("distance_m")
    )


def first_arrivals(fixes: DataFrame) -> DataFrame:
    """Per journey: first fix time and first arrival time (null if none)."""
    arrived = arrived_or_false("lat", "lon")
    return fixes.groupBy("journey_id").agg(
        F.min("ts").alias("start_ts"),
        F.min(F.when(arrived, F.col("ts"))).alias("arrival_ts"),
    )


def until_arrival(fixes: DataFrame, resent: DataFrame | None = None) -> DataFrame:
    """Fixes strictly before their journey's first arrival; all fixes of a
    journey that never arrives. Fixes need a non-null ``ts``. The arrivals
    can be taken from ``resent``, the fixes before copies were removed:
    copies change no minimum, and removing them takes a shuffle."""
    timed = fixes.where(F.col("ts").isNotNull())
    firsts = first_arrivals((fixes if resent is None else resent).where(F.col("ts").isNotNull())).select("journey_id", "arrival_ts")
    j = timed.join(firsts, "journey_id", "left")
    return j.where(F.col("arrival_ts").isNull() | (F.col("ts") < F.col("arrival_ts"))).drop("arrival_ts")


def trip_durations(fixes: DataFrame) -> DataFrame:
    """Per journey: start, first arrival, whether it arrived and the
    duration in microseconds (null when it never arrives)."""
    firsts = first_arrivals(fixes.where(F.col("ts").isNotNull()))
    return firsts.select(
        "journey_id",
        "start_ts",
        "arrival_ts",
        F.col("arrival_ts").isNotNull().alias("arrived"),
        (F.unix_micros("arrival_ts") - F.unix_micros("start_ts")).alias("duration_us"),
    )


def trip_summaries(fixes: DataFrame, journeys: DataFrame) -> DataFrame:
    """Per journey up to arrival: kept fixes, time span, distance along
    consecutive fixes with coordinates (ordered by ts, then tick_id), mean
    speed, whether it arrived and the trip duration."""
    cols = ["tick_id", "journey_id", "ts", "lat", "lon", "speed"]
    timed = fixes.where(F.col("ts").isNotNull()).select(*cols)
    # Four aggregations read the fixes; write them once so the upstream
    # dedupe and scan are not repeated for each.
    timed = materialize(timed, f"{run_folder(fixes.sparkSession, 'trip-fixes')}/fixes")
    firsts = first_arrivals(timed)
    j = timed.join(firsts, "journey_id", "left")
    kept = j.where(F.col("arrival_ts").isNull() | (F.col("ts") < F.col("arrival_ts")))
    located = kept.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    legs = leg_distances(located.select("journey_id", "tick_id", "ts", "lat", "lon"))
    stats = kept.groupBy("journey_id").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.avg("speed").alias("avg_speed"),
    )
    out = (
        firsts.join(stats, "journey_id", "left")
        .join(legs, "journey_id", "left")
        .join(journeys.select("journey_id", "device_id"), "journey_id", "left")
    )
    return out.select(
        "journey_id",
        "device_id",
        F.coalesce(F.col("fixes"), F.lit(0)).cast("long").alias("fixes"),
        "first_ts",
        "last_ts",
        F.coalesce(F.col("distance_m"), F.lit(0.0)).alias("distance_m"),
        "avg_speed",
        F.col("arrival_ts").isNotNull().alias("arrived"),
        (F.unix_micros("arrival_ts") - F.unix_micros("start_ts")).alias("duration_us"),
    )


def step_track(steps: DataFrame, journeys: DataFrame) -> DataFrame:
    """Odometry track: per journey step, event time (start plus the running
    sum of gaps, current step included), dead-reckoned position (origin plus
    the running integer sums of micro-degree displacements) and arrival.

    Steps of unknown journeys give no row; input row order plays no part.
    """
    cols = {"gap_s": "gap_sum_s", "d_lat_micro": "d_lat_sum", "d_lon_micro": "d_lon_sum"}
    run = running_sums(steps.select("journey_id", "step", *cols), "journey_id", "step", cols).drop(*cols)
    jr = journeys.select("journey_id", "start_ts", "origin_lat", "origin_lon")
    j = run.join(jr, "journey_id", "inner")
    lat = F.col("origin_lat") + F.col("d_lat_sum").cast("double") / F.lit(float(MICRO))
    lon = F.col("origin_lon") + F.col("d_lon_sum").cast("double") / F.lit(float(MICRO))
    out = j.select(
        "journey_id",
        "step",
        "start_ts",
        "gap_sum_s",
        F.timestamp_micros(F.unix_micros("start_ts") + F.col("gap_sum_s") * F.lit(MICRO)).alias("event_time"),
        lat.alias("lat"),
        lon.alias("lon"),
    )
    return out.withColumn("arrived", F.coalesce(has_arrived("lat", "lon"), F.lit(False)))


def planned_arrivals(steps: DataFrame, journeys: DataFrame) -> DataFrame:
    """Per journey with steps: the step count and the first arrived step
    with its event time and the seconds elapsed since the start."""
    track = step_track(steps, journeys)
    first = F.min(F.when(F.col("arrived"), F.struct("step", "event_time", "gap_sum_s"))).alias("a")
    agg = track.groupBy("journey_id").agg(F.count(F.lit(1)).alias("steps"), first)
    return agg.select(
        "journey_id",
        "steps",
        F.col("a.step").alias("arrival_step"),
        F.col("a.event_time").alias("arrival_time"),
        F.col("a.gap_sum_s").alias("elapsed_s"),
    )


def daily_distances(fixes: DataFrame) -> DataFrame:
    """Per device and UTC day: fixes, metres travelled and microseconds
    driven. ``fixes`` are distinct and have ``ts``, ``lat`` and ``lon``.

    A leg joins consecutive fixes (by ts, then tick_id) of one device on one
    journey and belongs to the day of its earlier fix. Legs are chained within
    an hour first and then from hour to hour, as in ``leg_distances``."""
    trip = ["device_id", "journey_id"]
    fix = F.struct("ts", "tick_id", "lat", "lon")

    def leg(start: Column, end: Column) -> list[Column]:
        metres = haversine_m(start["lat"], start["lon"], end["lat"], end["lon"])
        return [metres, F.unix_micros(end["ts"]) - F.unix_micros(start["ts"])]

    hourly = fixes.select(*trip, F.date_trunc(LEG_BUCKET, "ts").alias("hour"), fix.alias("fix"))
    after = F.lead("fix").over(Window.partitionBy(*trip, "hour").orderBy("fix"))
    metres, micros = leg(F.col("fix"), F.col("after"))
    hours = hourly.withColumn("after", after).groupBy(*trip, "hour").agg(
        F.count("*").alias("fixes"), F.sum(metres).alias("m"), F.sum(micros).alias("us"), F.min("fix").alias("first"), F.max("fix").alias("last")
    )
    metres, micros = leg(F.col("last"), F.col("next"))
    hours = hours.withColumn("next", F.lead("first").over(Window.partitionBy(*trip).orderBy("hour")))
    hours = hours.withColumns({"to_next_m": metres, "to_next_us": micros})
    total = lambda *parts: F.sum(sum(F.coalesce(F.col(c), F.lit(0)) for c in parts))
    return hours.groupBy("device_id", F.to_date("hour").alias("day")).agg(
        F.sum("fixes").alias("fixes"), total("m", "to_next_m").alias("distance_m"), total("us", "to_next_us").alias("driving_us")
    )


def simultaneous_journeys(fixes: DataFrame) -> DataFrame:
    """Per device: its journeys, the most of them under way at one instant
    and the first such instant. A journey is under way from its first to its
    last fix, both included; ``fixes`` may hold copies but no null ``ts``.

    Journeys are counted up and down within a day and then from day to day,
    so a device id that very many vehicles share is not one task's work."""
    journeys = fixes.groupBy("device_id", "journey_id").agg(F.min("ts").alias("start"), F.max("ts").alias("end"))
    change = lambda at, begun, ended: F.struct(F.col(at).alias("at"), F.lit(begun).alias("begun"), F.lit(ended).alias("ended"))
    changes = journeys.select("device_id", F.inline(F.array(change("start", 1, 0), change("end", 0, 1))))
    changes = changes.groupBy("device_id", F.to_date("at").alias("day"), "at").agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended"))
    so_far = Window.partitionBy("device_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Journeys that end at an instant are still under way then.
    changes = changes.withColumn("more", F.sum(F.col("begun") - F.col("ended")).over(so_far) + F.col("ended"))
    days = changes.groupBy("device_id", "day").agg(
        F.sum("begun").alias("begun"), F.sum(F.col("begun") - F.col("ended")).alias("left"), F.min(F.struct((-F.col("more")).alias("less"), "at")).alias("peak")
    )
    before = Window.partitionBy("device_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("less", F.col("peak.less") - F.coalesce(F.sum("left").over(before), F.lit(0)))
    peaks = days.groupBy("device_id").agg(F.sum("begun").alias("journeys"), F.min(F.struct("less", "peak.at")).alias("peak"))
    return peaks.select("device_id", "journeys", (-F.col("peak.less")).alias("peak_journeys"), F.col("peak.at").alias("peak_start"))
