"""Blocked running sums and bucketed legs equal their plain definitions on
rows the test builds."""

import datetime as dt
import random

from fleetlake.operators.trips import leg_distances, running_sums
from tests.brute_force import haversine


def test_running_sums_across_blocks(spark):
    rnd = random.Random(3)
    rows = [(j, s, rnd.randint(-50, 50)) for j in (1, 2) for s in rnd.sample(range(1, 40), 25)]
    df = spark.createDataFrame(rows, "k long, step int, v int")
    got = {(r.k, r.step): r.run for r in running_sums(df, "k", "step", {"v": "run"}, block=4).collect()}
    for k, s, _ in rows:
        assert got[(k, s)] == sum(v for k2, s2, v in rows if k2 == k and s2 <= s)


def test_leg_distances_across_buckets(spark):
    t0 = dt.datetime(2025, 3, 4, 10, 50)
    rows = [(1, f"t{i}", t0 + dt.timedelta(minutes=7 * i), 51.5 + 0.01 * i, -0.1 - 0.02 * i) for i in range(20)]
    rows.append((1, "t-same-time", t0 + dt.timedelta(minutes=7), 51.6, -0.2))
    df = spark.createDataFrame(rows, "journey_id long, tick_id string, ts timestamp, lat double, lon double")
    got = leg_distances(df).first().distance_m
    ordered = sorted(rows, key=lambda r: (r[2], r[1]))
    want = sum(haversine(a[3], a[4], b[3], b[4]) for a, b in zip(ordered, ordered[1:]))
    assert abs(got - want) < 1e-6
