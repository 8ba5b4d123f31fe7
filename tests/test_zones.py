"""Stays in polygon zones against a plain walk along each journey."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from fleetlake.operators import zones as z

ZONES = "zone_id long, rings array<array<struct<lat: double, lon: double>>>"
SQUARE = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0)]
HOLE = [(0.25, 0.25), (0.75, 0.25), (0.75, 0.75), (0.25, 0.75)]
STAR = [(0.6, 0.5), (0.2, 0.7), (0.0, 1.4), (-0.2, 0.7), (-0.6, 0.5), (-0.2, 0.3), (0.0, -0.4), (0.2, 0.3)]
MADE = [(1, [SQUARE, HOLE]), (2, [STAR]), (3, [[(1.0, 0.0), (1.0, 1.0), (2.0, 1.0), (2.0, 0.0)]]), (4, []), (5, [[(0.0, 0.0), (1.0, 1.0)]]), (6, None)]


def inside(lat, lon, rings):
    """Whether an odd number of edges pass the position in the east, judged by the side of each edge that it is on."""
    odd = False
    for ring in rings or []:
        for (a, b), (c, d) in zip(ring, ring[1:] + ring[:1], strict=True):
            side = (c - a) * (lon - b) - (d - b) * (lat - a)
            if len(ring) > 2 and (a <= lat < c and side < 0 or c <= lat < a and side > 0):
                odd = not odd
    return odd


def test_positions_in_zones_with_holes_and_edges(spark):
    rng = random.Random(8)
    points = [(i, rng.uniform(-0.8, 2.2), rng.uniform(-0.6, 1.6)) for i in range(2_000)] + [(2_000, None, 0.5), (2_001, 0.5, None)]
    got = {tuple(r) for r in z.in_zones(spark.createDataFrame(points, "id long, lat double, lon double"), spark.createDataFrame(MADE, ZONES)).select("id", "zone_id").collect()}
    assert got == {(i, zone) for i, lat, lon in points[:2_000] for zone, rings in MADE if inside(lat, lon, rings)}
    assert {zone for _, zone in got} == {1, 2, 3}
    # On the edge that squares 1 and 3 share, each position is in one of them.
    edge = spark.createDataFrame([(i, 1.0, i / 20) for i in range(20)], "id long, lat double, lon double")
    squares = spark.createDataFrame([m for m in MADE if m[0] in (1, 3)], ZONES)
    assert sorted(r["id"] for r in z.in_zones(edge, squares).collect()) == list(range(20))


@pytest.mark.parametrize("block", [3, 4096])
def test_stays_are_the_longest_runs(spark, monkeypatch, block):
    monkeypatch.setattr(z, "BLOCK", block)
    rng, fixes = random.Random(9), []
    for journey in range(12):
        lat, lon, at = rng.uniform(0, 1), rng.uniform(0, 1), datetime(2025, 3, 3, 8)
        for i in range(120):
            lat, lon, at = lat + rng.uniform(-0.15, 0.15), lon + rng.uniform(-0.15, 0.15), at + timedelta(seconds=rng.choice([0, 60, 90]))
            fixes.append((f"{journey}-{rng.random()}", journey, at, lat, lon))
    rng.shuffle(fixes)
    frame = spark.createDataFrame(fixes, "tick_id string, journey_id long, ts timestamp, lat double, lon double")
    got = sorted(tuple(r) for r in z.stays(frame, spark.createDataFrame(MADE, ZONES)).collect())
    want = []
    for journey, run in groupby(sorted(fixes, key=lambda f: (f[1], f[2], f[0])), key=lambda f: f[1]):
        run = list(run)
        for zone, rings in MADE:
            for there, stay in groupby(run, key=lambda f: inside(f[3], f[4], rings)):
                stay = list(stay)
                if there:
                    want.append((zone, stay[0][0], journey, stay[0][2], stay[-1][2], len(stay)))
    assert got == sorted(want) and len(want) > 50


def test_no_zones_give_no_stays(spark):
    fixes = spark.createDataFrame([("a", 1, datetime(2025, 3, 3), 0.1, 0.1)], "tick_id string, journey_id long, ts timestamp, lat double, lon double")
    assert z.stays(fixes, spark.createDataFrame([], ZONES)).isEmpty()
    assert z.stays(fixes.limit(0), spark.createDataFrame(MADE, ZONES)).isEmpty()
