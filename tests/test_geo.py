"""Radius search against brute force on points the test builds, including
the poles, the antimeridian and points on the radius."""

import random

import pytest
from pyspark.sql import functions as F

from fleetlake.operators.geo import coverage_gaps, emergency_facilities, nearby_services, radius_join
from fleetlake.operators.nearest import closest_cells, nearest_place
from tests.brute_force import haversine


def _points(seed, n, centres):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        lat0, lon0 = centres[i % len(centres)]
        lat = max(-90.0, min(90.0, lat0 + rnd.uniform(-0.3, 0.3)))
        lon = lon0 + rnd.uniform(-0.6, 0.6)
        lon = (lon + 180.0) % 360.0 - 180.0
        out.append((lat, lon))
    return out


CENTRES = [(51.5, -0.12), (89.95, 10.0), (-89.9, -170.0), (0.0, 179.99), (0.0, -179.99), (52.4, -1.9)]


def _frames(spark):
    pts = [(f"t{i}", la, lo) for i, (la, lo) in enumerate(_points(1, 600, CENTRES))]
    pts.append(("t-null", None, 1.0))
    places = [(i, la, lo, "hospital" if i % 2 else "police") for i, (la, lo) in enumerate(_points(2, 150, CENTRES))]
    p = spark.createDataFrame(pts, "tick_id string, lat double, lon double")
    q = spark.createDataFrame(places, "node_id long, lat double, lon double, amenity string")
    return pts, places, p, q


def _brute(pts, places, radius):
    return {(t, n): haversine(la, lo, qa, qo) for t, la, lo in pts if la is not None
            for n, qa, qo, _ in places if haversine(la, lo, qa, qo) <= radius}


def test_radius_join_equals_brute_force(spark):
    pts, places, p, q = _frames(spark)
    for radius in (5_000.0, 20_000.0):
        want = _brute(pts, places, radius)
        got = {(r.tick_id, r.node_id): r.distance_m for r in radius_join(p, q, radius).collect()}
        assert set(got) == set(want)
        assert all(abs(got[k] - want[k]) < 1e-6 for k in got)


def test_radius_join_shuffles_when_places_are_large(spark):
    pts, places, p, q = _frames(spark)
    want = set(_brute(pts, places, 20_000.0))
    got = {(r.tick_id, r.node_id) for r in radius_join(p, q, 20_000.0, broadcast_rows=10).collect()}
    assert got == want


def test_radius_join_plans_an_equi_join(spark):
    _, _, p, q = _frames(spark)
    plan = radius_join(p, q, 10_000.0)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("broadcast_rows", [2_000_000, 1])
def test_nearby_services_and_gaps(spark, broadcast_rows):
    pts, places, p, q = _frames(spark)
    near = _brute(pts, places, 20_000.0)
    kinds = {n: a for n, _, _, a in places}
    want = {}
    for (t, n) in near:
        c, s = want.get(t, (0, set()))
        want[t] = (c + 1, s | {kinds[n]})
    got = {r.tick_id: (r.nearby_services, tuple(r.service_types))
           for r in nearby_services(p, q, 20_000.0, broadcast_rows=broadcast_rows).collect()}
    assert got == {t: (c, tuple(sorted(s))) for t, (c, s) in want.items()}
    gaps = {r.tick_id for r in coverage_gaps(p, q, 20_000.0, broadcast_rows=broadcast_rows).collect()}
    assert gaps == {t for t, la, _ in pts if la is not None} - set(want)


def test_nearest_place_any_distance(spark):
    pts, places, p, q = _frames(spark)
    q_far = q.where(F.col("lat") < 60)
    far_places = [x for x in places if x[1] < 60]
    got = {r.tick_id: (r.node_id, r.distance_m) for r in nearest_place(p, q_far).collect()}
    for t, la, lo in pts:
        if la is None:
            assert t not in got
            continue
        d, n = min((haversine(la, lo, qa, qo), n) for n, qa, qo, _ in far_places)
        assert got[t][0] == n and abs(got[t][1] - d) < 1e-6


def test_remote_cells_are_compared_with_few_others(spark):
    # Places fill a square of 40 by 40 cells; one point is near, others are up to half the earth away.
    held = [(1_000 + x, 1_000 + y, 1_000) for x in range(40) for y in range(40)]
    asked = [(1_020, 1_020, 1_000), (0, 900, 1_100), (2_500, 1_300, 1_270), (1_300, 2_540, 10), (1_030, 1_100, 1_000)]
    frame = lambda cells: spark.createDataFrame([(c,) for c in cells], "cell struct<x int, y int, z int>")
    got = {}
    for r in closest_cells(frame(asked), frame(held)).collect():
        got.setdefault(tuple(r["cell"]), set()).add(tuple(r["other"]))
    squared = lambda a, b, gap: sum(max(abs(p - q) + gap, 0) ** 2 for p, q in zip(a, b, strict=True))
    for a in asked:
        sure = min(squared(a, b, 1) for b in held)
        assert got[a] == {b for b in held if squared(a, b, -1) <= sure}
        assert len(got[a]) < 100


def test_facility_filter(spark):
    nodes = [
        (1, 0.0, 0.0, {"amenity": "animal_hospital"}),
        (2, 0.0, 0.0, {"amenity": "Hospital"}),
        (3, 0.0, 0.0, {"amenity": "hospital;clinic", "emergency": "yes"}),
        (4, 0.0, 0.0, {"emergency": "yes"}),
        (5, 0.0, 0.0, {"emergency": "YES"}),
        (6, 0.0, 0.0, {"emergency": "designated"}),
        (7, 0.0, 0.0, None),
        (8, 0.0, 0.0, {}),
        (9, 0.0, 0.0, {"amenity": "fire_station"}),
    ]
    df = spark.createDataFrame(nodes, "node_id long, lat double, lon double, tags map<string,string>")
    got = sorted((r.node_id, r.amenity) for r in emergency_facilities(df).collect())
    assert got == [(1, "animal_hospital"), (3, "hospital;clinic"), (4, "unknown"), (9, "fire_station")]


def test_nearby_services_per_row_equals_grouped(spark):
    _, _, p, q = _frames(spark)
    grouped = {r.tick_id: (r.nearby_services, tuple(r.service_types)) for r in nearby_services(p, q, 20_000.0).collect()}
    from fleetlake.operators.geo import nearby_services_per_row

    rows = nearby_services_per_row(p, q, 20_000.0).collect()
    assert len(rows) == p.count()
    per_row = {r.tick_id: (r.nearby_services, tuple(r.service_types)) for r in rows if r.nearby_services is not None}
    assert per_row == grouped


def test_nearby_services_per_row_on_a_stream(spark, scratch):
    import os

    from fleetlake.operators.geo import nearby_services_per_row

    pts, _, p, q = _frames(spark)
    p.write.parquet(os.path.join(scratch, "points"))
    stream = spark.readStream.schema(p.schema).parquet(os.path.join(scratch, "points"))
    query = (nearby_services_per_row(stream, q, 20_000.0).writeStream.format("memory").queryName("near_rows")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    got = {r.tick_id: r.nearby_services for r in spark.table("near_rows").collect() if r.nearby_services}
    want = {r.tick_id: r.nearby_services for r in nearby_services(p, q, 20_000.0).collect()}
    assert got == want
