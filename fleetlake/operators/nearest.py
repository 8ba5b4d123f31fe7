"""The nearest place to each point, at any distance.

The earth lies in a cube that is cut into cells, each cell into 64 smaller
ones, and so on. The search goes down these levels with pairs of cells that
hold points and places. A pair is dropped as soon as another cell of places is
sure to be closer to all points of the cell. So only the distinct cells are
compared, a remote point costs no more than a close one, and no point meets
places that cannot be its nearest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.geo import cell_size, haversine_m, unit_vector
from fleetlake.session import materialize, run_folder

# Side of the smallest cells. LEVELS times four of them in a row span the earth.
SMALLEST_CELL_M = 5_000.0
LEVELS = 6


def _cell(lat: str, lon: str) -> Column:
    """The smallest cell that holds a position, counted from a corner of the cube."""
    size = cell_size(SMALLEST_CELL_M)
    return F.struct(*(F.floor((v + 1) / size).cast("int").alias(axis) for v, axis in zip(unit_vector(lat, lon), "xyz", strict=True)))


def _above(cell: str, levels: int) -> Column:
    """The cell that holds ``cell`` so many levels further up."""
    return F.struct(*(F.shiftright(f"{cell}.{axis}", 2 * levels).alias(axis) for axis in "xyz"))


def _squared(gap: int) -> Column:
    """Squared distance of two cells in cell sides: the least that points in
    them can have for ``gap`` -1, the most for 1."""
    sides = [F.greatest(F.abs(F.col(f"cell.{axis}") - F.col(f"other.{axis}")).cast("long") + gap, F.lit(0)) for axis in "xyz"]
    return reduce(Column.__add__, (s * s for s in sides))


def closest_cells(cells: DataFrame, others: DataFrame) -> DataFrame:
    """For each ``cell`` of ``cells`` every ``other``, a ``cell`` of ``others``,
    that may hold the position nearest to some position in it."""
    pairs = None
    for level in reversed(range(LEVELS)):
        asked, held = (side.select(_above("cell", level).alias(name)).distinct().withColumn(f"{name}_in", _above(name, 1))
                       for side, name in ((cells, "cell"), (others, "other")))
        if pairs is None:
            # All cells of the top level lie in the one that holds the earth.
            pairs = asked.join(held, F.col("cell_in") == F.col("other_in"))
        else:
            pairs = pairs.withColumnsRenamed({"cell": "cell_in", "other": "other_in"}).join(asked, "cell_in").join(held, "other_in")
        sure = F.min(_squared(1)).over(Window.partitionBy("cell"))
        pairs = pairs.withColumn("sure", sure).where(_squared(-1) <= F.col("sure")).select("cell", "other")
    return pairs


def nearest_place(points: DataFrame, places: DataFrame, point_key: str = "tick_id", place_key: str = "node_id") -> DataFrame:
    """The nearest place to every point with coordinates: ``point_key``,
    ``place_key`` and ``distance_m``.

    Ties go to the smallest ``place_key``. Repeated point rows are harmless:
    the answer is one row per ``point_key``. Without places there is no row.
    """
    folder = run_folder(points.sparkSession, "nearest")
    located = "lat is not null and lon is not null"
    points = points.where(located).select(point_key, "lat", "lon", _cell("lat", "lon").alias("cell"))
    places = places.where(located).select(place_key, F.col("lat").alias("place_lat"), F.col("lon").alias("place_lon"), _cell("lat", "lon").alias("other"))
    cells = materialize(points.select("cell").distinct(), f"{folder}/cells")
    others = materialize(places.select(F.col("other").alias("cell")).distinct(), f"{folder}/others")
    # Stored, so that Spark knows its size when it chooses the join with the points.
    near = materialize(closest_cells(cells, others).join(places, "other").drop("other"), f"{folder}/near")
    best = F.min(F.struct(haversine_m("lat", "lon", "place_lat", "place_lon").alias("distance_m"), place_key))
    return points.join(near, "cell").groupBy(point_key).agg(best.alias("best")).select(point_key, f"best.{place_key}", "best.distance_m")
