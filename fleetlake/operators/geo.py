"""Emergency facilities and radius search around GPS fixes.

A bare distance condition plans as a nested-loop join. Instead both sides
are keyed by cube cells on the unit sphere whose side is the chord of the
radius: two positions within the radius lie in the same or adjacent cells.
Facilities are copied to their 27 surrounding cells, fixes keep their own
cell, the sides equi-join on the cell and a haversine filter keeps pairs
within the radius. A fix lies in exactly one cell, so no pair repeats, and
the poles and the antimeridian need no special case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import EARTH_RADIUS_M, cell_of, cell_size, haversine_m
from fleetlake.session import checked_broadcast

# Default search radius around a fix, in metres.
DEFAULT_RADIUS_M = 10_000.0
# Amenity tag values (substrings) and emergency tag value that mark a facility.
FACILITY_AMENITIES = ("hospital", "police", "fire_station")
EMERGENCY_POINT = "yes"
UNKNOWN_AMENITY = "unknown"
# Replicated facility cells above this many rows are joined with a shuffle.
FACILITY_BROADCAST_ROWS = 2_000_000


def emergency_facilities(nodes: DataFrame) -> DataFrame:
    """Map nodes that are emergency facilities: an amenity containing
    hospital, police or fire_station, or an emergency tag containing yes.

    Matching is case-sensitive and unanchored; null or empty tags never
    match; a node matching both tests is kept once. ``amenity`` is the tag
    as stored, or ``unknown`` when absent.
    """
    amenity = F.col("tags").getItem("amenity")
    emergency = F.col("tags").getItem("emergency")
    by_amenity = None
    for a in FACILITY_AMENITIES:
        test = amenity.contains(a)
        by_amenity = test if by_amenity is None else (by_amenity | test)
    keep = F.coalesce(by_amenity, F.lit(False)) | F.coalesce(emergency.contains(EMERGENCY_POINT), F.lit(False))
    return nodes.where(keep).select(
        "node_id", "lat", "lon", F.coalesce(amenity, F.lit(UNKNOWN_AMENITY)).alias("amenity")
    )


def radius_join(
    points: DataFrame,
    places: DataFrame,
    radius_m: float = DEFAULT_RADIUS_M,
    point_key: str = "tick_id",
    place_key: str = "node_id",
    place_cols: tuple[str, ...] = (),
    broadcast_rows: int = FACILITY_BROADCAST_ROWS,
    broadcast: bool | None = None,
) -> DataFrame:
    """Every (point, place) pair within ``radius_m`` great-circle metres.

    ``points`` has ``point_key``, ``lat``, ``lon``; ``places`` has
    ``place_key``, ``lat``, ``lon`` and ``place_cols``. Rows with a null
    coordinate never pair. Returns ``point_key``, ``place_key``,
    ``distance_m`` and ``place_cols``.

    The replicated places are broadcast when they have at most
    ``broadcast_rows`` rows (counted, unless ``broadcast`` says so already);
    otherwise both sides shuffle on the cell and adaptive execution splits
    a skewed cell.
    """
    size = cell_size(radius_m)
    pts = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    px, py, pz = cell_of("lat", "lon", size)
    pts = pts.select(
        F.col(point_key), F.col("lat").alias("_plat"), F.col("lon").alias("_plon"),
        px.alias("_cx"), py.alias("_cy"), pz.alias("_cz"),
    )
    pl = places.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    qx, qy, qz = cell_of("lat", "lon", size)
    steps = F.array(F.lit(-1), F.lit(0), F.lit(1))
    pl = pl.select(
        F.col(place_key), F.col("lat").alias("_qlat"), F.col("lon").alias("_qlon"), *place_cols,
        qx.alias("_qx"), qy.alias("_qy"), qz.alias("_qz"),
    )
    copies = (
        pl.withColumn("_dx", F.explode(steps))
        .withColumn("_dy", F.explode(steps))
        .withColumn("_dz", F.explode(steps))
        .select(
            F.col(place_key), "_qlat", "_qlon", *place_cols,
            (F.col("_qx") + F.col("_dx")).alias("_cx"),
            (F.col("_qy") + F.col("_dy")).alias("_cy"),
            (F.col("_qz") + F.col("_dz")).alias("_cz"),
        )
    )
    if broadcast is None:
        copies = checked_broadcast(copies, broadcast_rows)
    elif broadcast:
        copies = F.broadcast(copies)
    pairs = pts.join(copies, ["_cx", "_cy", "_cz"], "inner")
    dist = haversine_m("_plat", "_plon", "_qlat", "_qlon", EARTH_RADIUS_M)
    return (
        pairs.select(F.col(point_key), F.col(place_key), dist.alias("distance_m"), *place_cols)
        .where(F.col("distance_m") <= F.lit(radius_m))
    )


def nearby_services(points: DataFrame, facilities: DataFrame, radius_m: float = DEFAULT_RADIUS_M,
                    point_key: str = "tick_id", broadcast_rows: int = FACILITY_BROADCAST_ROWS) -> DataFrame:
    """Per point with at least one facility in the radius: the count of such
    facilities and the sorted distinct set of their amenities, grouped from
    the radius pairs (the join and distance test run in generated code;
    ``nearby_services_per_row`` is the aggregation-free form for streams).
    """
    pairs = radius_join(points, facilities, radius_m, point_key=point_key, place_cols=("amenity",),
                        broadcast_rows=broadcast_rows)
    return pairs.groupBy(point_key).agg(
        F.count(F.lit(1)).alias("nearby_services"),
        F.array_sort(F.collect_set("amenity")).alias("service_types"),
    )


def facility_cells(facilities: DataFrame, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Facilities gathered into one candidate array per cube cell: each
    facility is listed in the 27 cells around its own."""
    size = cell_size(radius_m)
    qx, qy, qz = cell_of("lat", "lon", size)
    steps = F.array(F.lit(-1), F.lit(0), F.lit(1))
    fac = facilities.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        F.struct(F.col("lat").alias("lat"), F.col("lon").alias("lon"), "amenity").alias("f"),
        qx.alias("_qx"), qy.alias("_qy"), qz.alias("_qz"),
    )
    return (
        fac.withColumn("_dx", F.explode(steps)).withColumn("_dy", F.explode(steps)).withColumn("_dz", F.explode(steps))
        .groupBy((F.col("_qx") + F.col("_dx")).alias("_cx"), (F.col("_qy") + F.col("_dy")).alias("_cy"),
                 (F.col("_qz") + F.col("_dz")).alias("_cz"))
        .agg(F.collect_list("f").alias("_cands"))
    )


def nearby_services_per_row(points: DataFrame, facilities: DataFrame, radius_m: float = DEFAULT_RADIUS_M,
                            broadcast_rows: int = FACILITY_BROADCAST_ROWS, cells: DataFrame | None = None,
                            only_when=None) -> DataFrame:
    """``points`` with ``nearby_services`` and ``service_types`` computed row
    by row, without an aggregation, so it also runs on a stream.

    The static facilities are gathered into one array per cube cell (each
    facility copied to its 27 neighbouring cells); every point left-joins
    its own cell's array, keeps the facilities within the radius with
    ``filter`` and counts them with ``size``. Points without any keep null.
    Cell arrays are bounded by the facilities near one cell; the table of
    arrays is broadcast only after a row-count check (or as given in
    ``cells``). ``only_when`` limits the search to rows where it is true.
    """
    size = cell_size(radius_m)
    px, py, pz = cell_of("lat", "lon", size)
    pts = points.withColumns({"_cx": px, "_cy": py, "_cz": pz})
    if cells is None:
        cells = checked_broadcast(facility_cells(facilities, radius_m), broadcast_rows)
    j = pts.join(cells, ["_cx", "_cy", "_cz"], "left")
    if only_when is not None:
        j = j.withColumn("_cands", F.when(only_when, F.col("_cands")))
    near = F.filter(
        F.col("_cands"),
        lambda f: haversine_m(F.col("lat"), F.col("lon"), f.getField("lat"), f.getField("lon")) <= F.lit(radius_m),
    )
    # Evaluate the candidate filter once per row: a one-row generator keeps
    # later filters and projections from repeating it.
    j = j.select(*points.columns, F.inline(F.array(F.struct(near.alias("_near")))))
    n = F.size("_near")
    kinds = F.array_sort(F.array_distinct(F.transform("_near", lambda f: f.getField("amenity"))))
    has = F.col("_near").isNotNull() & (n > 0)
    return j.select(
        *points.columns,
        F.when(has, n.cast("long")).alias("nearby_services"),
        F.when(has, kinds).alias("service_types"),
    )


def coverage_gaps(points: DataFrame, facilities: DataFrame, radius_m: float = DEFAULT_RADIUS_M,
                  point_key: str = "tick_id", broadcast_rows: int = FACILITY_BROADCAST_ROWS) -> DataFrame:
    """Points with coordinates that have no facility within the radius."""
    located = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    covered = radius_join(points, facilities, radius_m, point_key=point_key,
                          broadcast_rows=broadcast_rows).select(point_key).distinct()
    return located.join(covered, point_key, "left_anti")
