"""Business rules as Column expressions.

All rules are built-in expressions, so they stay inside whole-stage code
generation and work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions.codec import iso_text

# Route end points (latitude, longitude) of the London to Birmingham corridor.
ORIGIN = (51.5074, -0.1278)
DESTINATION = (52.4862, -1.8904)
# Arrival: latitude tolerance applied below the destination latitude.
ARRIVAL_LAT_TOLERANCE = 0.1
# Latitude that separates the urban south from the rural north.
URBAN_BOUNDARY_LAT = 51.8
# Speed bands in km/h: urban 5-30, rural 40-70.
URBAN_SPEED_BAND = (5.0, 30.0)
RURAL_SPEED_BAND = (40.0, 70.0)
# Congestion grades and the free-flow fractions that separate them.
HEAVY, MODERATE, LIGHT = "HEAVY", "MODERATE", "LIGHT"
HEAVY_BELOW, MODERATE_BELOW = 0.5, 0.8


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def congestion_level(current: Column | str, free_flow: Column | str) -> Column:
    """HEAVY below half the free-flow speed, MODERATE below four fifths,
    LIGHT otherwise; null when either speed is null.

    Comparisons are strict and multiply rather than divide, so a free-flow
    speed of 0 grades LIGHT instead of raising a division error.
    """
    cur, free = _c(current), _c(free_flow)
    return (
        F.when(cur.isNull() | free.isNull(), F.lit(None).cast("string"))
        .when(cur < F.lit(HEAVY_BELOW) * free, F.lit(HEAVY))
        .when(cur < F.lit(MODERATE_BELOW) * free, F.lit(MODERATE))
        .otherwise(F.lit(LIGHT))
    )


def speed_zone(lat: Column | str, boundary: float = URBAN_BOUNDARY_LAT) -> Column:
    """``urban`` south of the boundary latitude, ``rural`` on or north of it."""
    la = _c(lat)
    return F.when(la.isNull(), F.lit(None).cast("string")).when(la < F.lit(boundary), "urban").otherwise("rural")


def speed_band(zone: Column | str) -> tuple[Column, Column]:
    """(min, max) speed of a zone in km/h; null for a null zone."""
    z = _c(zone)
    lo = F.when(z == "urban", F.lit(URBAN_SPEED_BAND[0])).when(z == "rural", F.lit(RURAL_SPEED_BAND[0]))
    hi = F.when(z == "urban", F.lit(URBAN_SPEED_BAND[1])).when(z == "rural", F.lit(RURAL_SPEED_BAND[1]))
    return lo, hi


def has_arrived(
    lat: Column | str,
    lon: Column | str,
    destination: tuple[float, float] = DESTINATION,
    lat_tolerance: float = ARRIVAL_LAT_TOLERANCE,
) -> Column:
    """Quadrant arrival test: at or above the destination latitude minus the
    tolerance, and at or west of the destination longitude. Null when a
    coordinate is null."""
    min_lat = destination[0] - lat_tolerance
    return (_c(lat) >= F.lit(min_lat)) & (_c(lon) <= F.lit(destination[1]))


def arrived_or_false(lat: Column | str, lon: Column | str, **kw) -> Column:
    """``has_arrived`` with unknown positions counting as not arrived."""
    return F.coalesce(has_arrived(lat, lon, **kw), F.lit(False))


def position_text(lat: Column | str, lon: Column | str, style: str = "location") -> Column:
    """Six-decimal position text: ``(lat, lon)`` for ``location`` and
    ``lat,lon`` for ``coordinates``; null when either part is null.

    Rounding is half up on the shortest decimal text of each double.
    """
    la, lo = _c(lat), _c(lon)
    if style == "location":
        text = F.format_string("(%.6f, %.6f)", la, lo)
    elif style == "coordinates":
        text = F.format_string("%.6f,%.6f", la, lo)
    else:
        raise ValueError(f"unknown position style {style!r}")
    return F.when(la.isNull() | lo.isNull(), F.lit(None).cast("string")).otherwise(text)


def snapshot_key(camera: Column | str, ts: Column | str) -> Column:
    """``camera_<camera>_<ISO time>``; null when either part is null."""
    return F.concat(F.lit("camera_"), _c(camera), F.lit("_"), iso_text(_c(ts)))


def round_half_up(x: Column | str, scale: int) -> Column:
    """Round half up on the shortest decimal text of a double (1.005 gives
    1.01, 0.35 gives 0.4), as Spark's ``round`` does."""
    return F.round(_c(x), scale)


def round_measures(df, scales: dict[str, int]):
    """Round the named columns to the given number of decimals."""
    return df.withColumns({c: round_half_up(c, s) for c, s in scales.items()})
