"""Incident events and traffic around incidents against all pairs, over the
landed tables and over crowds and chains made up for the tests."""

import datetime as dt
import os
import random
import re

import numpy as np
import pytest

from fleetlake.operators import closeness
from fleetlake.operators.closeness import Closeness, close_components, means_around
from fleetlake.plans import incidents
from tests import brute_force as ref
from tests.test_plans import plan_text

START = dt.datetime(2025, 3, 4, tzinfo=dt.timezone.utc)


def metres(rows, others):
    """Great-circle distances of all pairs."""
    (lat, lon), (lat2, lon2) = (np.radians([[r["lat"] for r in side], [r["lon"] for r in side]]).reshape(2, -1) for side in (rows, others))
    h = np.sin((lat[:, None] - lat2) / 2) ** 2 + np.cos(lat)[:, None] * np.cos(lat2) * np.sin((lon[:, None] - lon2) / 2) ** 2
    return 2 * 6371008.8 * np.arcsin(np.sqrt(np.minimum(h, 1)))


def seconds(rows, others):
    t, t2 = (np.array([(ref.utc(r["ts"]) - START.replace(tzinfo=ref.utc(r["ts"]).tzinfo)).total_seconds() for r in side]) for side in (rows, others))
    return t2 - t[:, None]


def components(rows, kind):
    linked = (metres(rows, rows) <= 5_000) & (np.abs(seconds(rows, rows)) <= 600)
    kinds = np.array([str(r[kind]) for r in rows])
    linked &= kinds[:, None] == kinds
    order = np.argsort([r["tick_id"].encode() for r in rows])
    label = np.argsort(order)
    while not np.array_equal(smaller := np.where(linked, label, len(rows)).min(axis=1), label):
        label = smaller
    return {(r["tick_id"], rows[order[n]]["tick_id"], int((label == n).sum())) for r, n in zip(rows, label, strict=True)}


def around(events, readings, radius=5_000, span=1_800):
    far, after = metres(events, readings), seconds(events, readings)
    speeds = np.array([r["speed"] for r in readings])
    for event, d, s in zip(events, far, after, strict=True):
        sides = [speeds[(d <= radius) & (s >= -span) & (s < 0)], speeds[(d <= radius) & (s <= span) & (s > 0)]]
        yield event["tick_id"], *(v for x in sides for v in (len(x), round(float(x.mean()), 6) if len(x) else None))


def made_up():
    """Dense crowds at one spot, a long chain, far and polar reports, and the date line."""
    rng = random.Random(6)
    places = [(52.0 + rng.gauss(0, 0.01), -1.0 + rng.gauss(0, 0.01), rng.uniform(0, 900)) for _ in range(400)]
    places += [(52.0, -1.05 - 0.001 * i, 300.0) for i in range(20)] + [(52.0, -1.0, 300.0)] * 60
    places += [(50.0 + 0.04 * i, 1.0, 500.0 * i) for i in range(120)]
    places += [(rng.uniform(89.9, 90), rng.uniform(-180, 180), rng.uniform(0, 3_000)) for _ in range(60)]
    places += [(0.0, rng.choice([-1, 1]) * rng.uniform(179.9, 180), rng.uniform(0, 3_000)) for _ in range(60)]
    return [{"tick_id": f"{rng.getrandbits(40):x}", "kind": rng.choice(["a", "a", "a", None]) if i < 400 else "a", "lat": a, "lon": b, "ts": START + dt.timedelta(seconds=round(s)), "speed": float(i % 90)} for i, (a, b, s) in enumerate(places)]


SCHEMA = "tick_id string, kind string, lat double, lon double, ts timestamp, speed double"


def frame(spark, rows):
    return spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMA).repartition(3)


def test_crowds_and_chains_make_components(spark):
    rows = made_up()
    got = close_components(frame(spark, rows), "tick_id", "kind", Closeness(5_000, 600))
    assert {tuple(r) for r in got.select("tick_id", "root", "size").collect()} == components(rows, "kind")
    assert close_components(frame(spark, []), "tick_id", "kind", Closeness(5_000, 600)).count() == 0


def test_means_around_crowds(spark):
    rows = made_up()
    got = means_around(frame(spark, rows[::7]), frame(spark, rows), "tick_id", "speed", Closeness(5_000, 1_800))
    assert {(r[0], r[1], r[2] and round(r[2], 6), r[3], r[4] and round(r[4], 6)) for r in got.collect()} == set(around(rows[::7], rows))
    assert means_around(frame(spark, rows[:1]), frame(spark, []), "tick_id", "speed", Closeness(5_000, 1_800)).collect()[0][1:] == (0, None, 0, None)


@pytest.fixture()
def pair_plans(monkeypatch):
    """The plans by which pairs of close boxes are found and stored."""
    plans = []

    def stored(df, folder, store=closeness.materialize):
        if "/judged-" in folder:
            plans.append(plan_text(df))
        return store(df, folder)

    monkeypatch.setattr(closeness, "materialize", stored)
    return plans


def test_linking_broadcasts_no_pairs(spark, pair_plans):
    close_components(frame(spark, made_up()[:40]), "tick_id", "kind", Closeness(5_000, 600))
    assert len(pair_plans) > 1 and not any(re.search("BroadcastHashJoin .* Inner", plan) for plan in pair_plans)


def test_means_broadcast_no_pairs(spark, pair_plans):
    rows = made_up()[:40]
    means_around(frame(spark, rows[::7]), frame(spark, rows), "tick_id", "speed", Closeness(5_000, 1_800))
    assert len(pair_plans) > 1 and not any("BroadcastHashJoin" in plan for plan in pair_plans)


@pytest.fixture(params=["sf0.1", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_landed_incidents(spark, folder):
    fixes = [p for p in ref.ticks(folder) if p["ts"] is not None and p["lat"] is not None and p["lon"] is not None]
    reports = [p for p in fixes if p["has_incident"]]
    assert {tuple(r) for r in incidents.incident_events(spark, folder).collect()} == components(reports, "incident_type")
    speeds = {t: cur for t, _, source, cur, *_ in ref.traffic_enrich(folder) if source == "observed"}
    readings = [p | {"speed": speeds[p["tick_id"]]} for p in fixes if p["tick_id"] in speeds]
    got = {(r[0], r[1], None if r[2] is None else round(r[2], 6), r[3], None if r[4] is None else round(r[4], 6)) for r in incidents.incident_traffic_impact(spark, folder).collect()}
    assert got == set(around(reports, readings))
