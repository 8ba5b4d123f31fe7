"""Great-circle geometry on a spherical earth, as Column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in metres.
EARTH_RADIUS_M = 6_371_008.8


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def haversine_m(lat1, lon1, lat2, lon2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between two positions in degrees; null
    when any coordinate is null."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dp = p2 - p1
    dl = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    # Clamp rounding excess above 1 without turning a null into 1 (least would).
    a = F.when(a > F.lit(1.0), F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(a))


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """Position on the unit sphere (x, y, z)."""
    p, l = F.radians(_c(lat)), F.radians(_c(lon))
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)


def cell_size(radius_m: float, earth_radius_m: float = EARTH_RADIUS_M) -> float:
    """Side of a cube cell on the unit sphere that any two positions within
    ``radius_m`` of each other lie in the same or adjacent cells of.

    It is the chord of the radius, widened slightly against rounding, and
    capped at the sphere's diameter.
    """
    angle = min(radius_m / earth_radius_m, math.pi)
    chord = 2.0 * math.sin(angle / 2.0)
    return max(chord, 1e-12) * (1.0 + 1e-9)


def cell_of(lat, lon, size: float) -> tuple[Column, Column, Column]:
    """Integer cube-cell coordinates of a position for a cell ``size``."""
    x, y, z = unit_vector(lat, lon)
    return tuple(F.floor(v / F.lit(size)).cast("int") for v in (x, y, z))
