"""Geofencing: which fixes lie in which zones, and each vehicle's stays there.

A zone is a polygon with any number of holes: ``zone_id`` and ``rings``, an
array of rings, each an array of corners with ``lat`` and ``lon``. Straight
lines in the plane of both join the corners, and the last one to the first.
A position is inside if a line from it to the east crosses an odd number of
edges. Only edges at its own latitude count, so zones are cut into strips of
latitude and each strip into cells: a fix meets the zones of its cell, with
the few edges of its strip, however large or detailed a zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.session import materialize, run_folder

# Height and width of a cell, in degrees.
CELL = 0.05
# Fixes of one journey whose order one window looks at.
BLOCK = 4096


def _cell(degrees: Column | str) -> Column:
    return F.floor((F.col(degrees) if isinstance(degrees, str) else degrees) / CELL)


def zone_cells(zones: DataFrame) -> DataFrame:
    """The cells that a zone reaches into: ``row``, ``column``, ``zone_id``
    and ``edges``, all edges of the zone that reach into that row of cells."""
    rings = zones.select("zone_id", F.explode("rings").alias("ring")).where(F.size("ring") > 2)
    ends = F.arrays_zip(F.col("ring").alias("a"), F.concat(F.slice("ring", 2, F.size("ring") - 1), F.slice("ring", 1, 1)).alias("b"))
    edges = rings.select("zone_id", F.explode(ends).alias("edge"))
    lats, lons = ((F.least(f"edge.a.{c}", f"edge.b.{c}"), F.greatest(f"edge.a.{c}", f"edge.b.{c}")) for c in ("lat", "lon"))
    strips = edges.select("zone_id", "edge", lons[0].alias("west"), lons[1].alias("east"), F.explode(F.sequence(*map(_cell, lats))).alias("row"))
    strips = strips.groupBy("zone_id", "row").agg(F.collect_list("edge").alias("edges"), F.min("west").alias("west"), F.max("east").alias("east"))
    return strips.select("row", F.explode(F.sequence(_cell("west"), _cell("east"))).alias("column"), "zone_id", "edges")


def in_zones(points: DataFrame, zones: DataFrame) -> DataFrame:
    """``points`` once for each zone that they lie in, with its ``zone_id``.

    A position on an edge counts for one of the two sides of it, so that zones
    side by side share no position and leave none out. Null positions lie in
    no zone.
    """
    # Stored, so that Spark knows its size when it chooses the join.
    cells = materialize(zone_cells(zones), f"{run_folder(points.sparkSession, 'zones')}/cells")
    placed = points.withColumns({"row": _cell("lat"), "column": _cell("lon")}).join(cells, ["row", "column"])

    def crossed(edge: Column) -> Column:
        a, b = edge["a"], edge["b"]
        spans = (a["lat"] <= F.col("lat")) != (b["lat"] <= F.col("lat"))
        return spans & (F.col("lon") < a["lon"] + (F.col("lat") - a["lat"]) / F.nullif(b["lat"] - a["lat"], F.lit(0.0)) * (b["lon"] - a["lon"]))

    return placed.where(F.size(F.filter("edges", crossed)) % 2 == 1).select(*points.columns, "zone_id")


def _numbered(fixes: DataFrame) -> DataFrame:
    """``fixes`` with their number ``n`` in the journey, by ts, then tick_id.
    They are counted within an hour, and whole hours before it are added."""
    hourly = fixes.withColumn("hour", F.date_trunc("hour", "ts"))
    earlier = Window.partitionBy("journey_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hourly.groupBy("journey_id", "hour").count().select("journey_id", "hour", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("journey_id", "hour").orderBy("ts", "tick_id"))
    return hourly.withColumn("n", within).join(before, ["journey_id", "hour"]).select(*fixes.columns, (F.col("n") + F.col("before")).alias("n"))


def stays(fixes: DataFrame, zones: DataFrame) -> DataFrame:
    """When each vehicle entered and left each zone.

    ``fixes`` are distinct, with ``tick_id``, ``journey_id``, ``ts``, ``lat``
    and ``lon``, none of them null. A stay is a longest run of consecutive
    fixes of a journey in one zone: ``first_tick_id``, ``entered_at`` and
    ``left_at`` (times of its first and last fix) and ``fixes``, their number.
    Runs are found in blocks of a journey and then joined, so a very long
    journey is spread over tasks.
    """
    inside = in_zones(_numbered(fixes.select("tick_id", "journey_id", "ts", "lat", "lon")), zones)
    inside = inside.withColumn("block", F.floor(F.col("n") / BLOCK))
    place = F.row_number().over(Window.partitionBy("zone_id", "journey_id", "block").orderBy("n"))
    # Numbers and places grow alike as long as no fix in between is outside.
    runs = inside.withColumn("run", F.col("n") - place).groupBy("zone_id", "journey_id", "block", "run").agg(
        F.min(F.struct("n", "tick_id", "ts")).alias("first"), F.max(F.struct("n", "ts")).alias("last"), F.count("*").alias("fixes"))
    in_order = Window.partitionBy("zone_id", "journey_id").orderBy("first.n")
    begins = F.coalesce(F.col("first.n") != F.lag("last.n").over(in_order) + 1, F.lit(True)).cast("int")
    runs = runs.withColumn("begins", begins).withColumn("stay", F.sum("begins").over(in_order))
    joined = runs.groupBy("zone_id", "journey_id", "stay").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("fixes").alias("fixes"))
    return joined.select("zone_id", F.col("first.tick_id").alias("first_tick_id"), "journey_id", F.col("first.ts").alias("entered_at"), F.col("last.ts").alias("left_at"), "fixes")
