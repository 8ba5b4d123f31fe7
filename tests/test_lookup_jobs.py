"""Lookup, enrichment and record jobs against brute-force Python."""

import datetime as dt
import os
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetlake.plans import geo, lookups, publish
from tests import brute_force as ref
from tests.compare import diff, rows, spark_rows


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def same(sdf, expected):
    got = spark_rows(sdf)
    want = rows(pd.DataFrame(expected, columns=sdf.columns))
    assert got == want, diff(got, want)


def test_weather_extract(spark, folder):
    exp = [(r["id"], ref.utc(r["fetched_at"]), *m) for r in ref.table(folder, "weather_responses")
           if (m := ref.weather_measures(r)) is not None]
    exp = [(i, f, t, c, h, p, w, v) for i, f, t, c, h, p, w, v in exp]
    same(lookups.weather_extract(spark, folder), exp)


def test_traffic_extract(spark, folder):
    exp = [(r["id"], ref.utc(r["fetched_at"]), *m) for r in ref.table(folder, "traffic_responses")
           if (m := ref.traffic_measures(r)) is not None]
    same(lookups.traffic_extract(spark, folder), exp)


def test_weather_enrich(spark, folder):
    same(lookups.weather_enrich(spark, folder), ref.weather_enrich(folder))


def test_traffic_enrich(spark, folder):
    same(lookups.traffic_enrich(spark, folder), ref.traffic_enrich(folder))


def test_camera_traffic_profile(spark, folder):
    g = defaultdict(lambda: [0, 0, 0, 0, 0])
    for tick, cam, src, cur, free, conf, closed, level in ref.traffic_enrich(folder):
        if src != "observed":
            continue
        a = g[cam]
        a[0] += 1
        a[{"HEAVY": 1, "MODERATE": 2, "LIGHT": 3}[level]] += 1
        a[4] += bool(closed)
    same(lookups.camera_traffic_profile(spark, folder), [(c, *a) for c, a in g.items()])


def test_lookup_fallback_rates(spark, folder):
    w = {r["id"] for r in ref.table(folder, "weather_responses") if ref.weather_measures(r)}
    t = {r["id"] for r in ref.table(folder, "traffic_responses") if ref.traffic_measures(r)}
    g = defaultdict(lambda: [0, 0, 0])
    for p in ref.ticks(folder):
        if p["ts"] is None:
            continue
        a = g[ref.utc(p["ts"]).date()]
        a[0] += 1
        a[1] += p["tick_id"] in w
        a[2] += p["tick_id"] in t
    same(lookups.lookup_fallback_rates(spark, folder), [(d, a[0], a[1], a[2], a[0] - a[1]) for d, a in g.items()])


def test_build_weather_records(spark, folder):
    e = {r[0]: r for r in ref.weather_enrich(folder)}
    exp = []
    for p in ref.ticks(folder):
        _, src, t, c, h, ws, pr, v, _, _ = e[p["tick_id"]]
        exp.append((p["tick_id"], p["device_id"], ref.utc(p["ts"]), ref.location(p["lat"], p["lon"]), src, t, c,
                    None, ws, h, None, pr, v))
    same(publish.build_weather_records(spark, folder), exp)


def test_build_traffic_records(spark, folder):
    e = {r[0]: r for r in ref.traffic_enrich(folder)}
    exp = []
    for p in ref.ticks(folder):
        _, cam, src, cur, free, conf, closed, level = e[p["tick_id"]]
        snap = None if cam is None or p["ts"] is None else f"camera_{cam}_{ref.iso(p['ts'])}"
        exp.append((p["tick_id"], p["device_id"], cam, ref.location(p["lat"], p["lon"]), ref.utc(p["ts"]), snap, src,
                    level, cur, free, conf, closed))
    same(publish.build_traffic_records(spark, folder), exp)


def test_build_vehicle_records(spark, folder):
    journeys = {j["journey_id"]: j for j in ref.table(folder, "journeys")}
    specs = {s["spec_id"]: s for s in ref.table(folder, "vehicle_specs")}
    exp = []
    for p in ref.ticks(folder):
        j = journeys.get(p["journey_id"])
        s = specs.get(j["spec_id"]) if j and j["spec_id"] is not None else None
        s = s or {}
        exp.append((p["tick_id"], p["device_id"], ref.utc(p["ts"]), ref.location(p["lat"], p["lon"]),
                    ref.round_half_up(p["speed"], 2), p["heading"], s.get("make"), s.get("model"), s.get("year"),
                    s.get("fuel_type"), ref.round_half_up(p["fuel_level"], 1), p["engine_status"], p["odometer"]))
    same(publish.build_vehicle_records(spark, folder), exp)


def test_encode_gps_messages_round_trip(spark, folder):
    import json

    journeys = {j["journey_id"]: j for j in ref.table(folder, "journeys")}
    want = {}
    for p in ref.ticks(folder):
        j = journeys.get(p["journey_id"])
        rec = {
            "id": p["tick_id"], "deviceId": p["device_id"], "timestamp": ref.iso(p["ts"]),
            "speed": ref.round_half_up(p["speed"], 2), "direction": p["heading"],
            "vehicleType": (j["vehicle_type"] if j else None) or "private",
            "coordinates": None if p["lat"] is None or p["lon"] is None
            else f"{ref.six(p['lat'])},{ref.six(p['lon'])}",
        }
        want[p["tick_id"]] = {k: v for k, v in rec.items() if v is not None}
    got = publish.encode_gps_messages(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        assert r["topic"] == "gps_data"
        key = bytes(r["key"]).decode("utf-8")
        assert json.loads(bytes(r["value"]).decode("utf-8")) == want[key]


def test_incident_records(spark, folder):
    df = geo.incident_records_of_fixes(spark, folder)
    ids = df.select("id", "incidentId").collect()
    masked = df.withColumn("incidentId", F.when(F.col("incidentId").isNotNull(), F.lit("set")))
    same(masked, ref.incident_records(folder))
    issued = [r["incidentId"] for r in ids if r["incidentId"] is not None]
    assert len(issued) == len(set(issued))


def test_camera_hourly_congestion(spark, folder):
    ts = {p["tick_id"]: p["ts"] for p in ref.ticks(folder)}
    g = defaultdict(lambda: [0, 0, 0, 0])
    for tick, cam, src, cur, free, conf, closed, level in ref.traffic_enrich(folder):
        if src != "observed" or ts[tick] is None:
            continue
        a = g[(cam, ref.utc(ts[tick]).replace(minute=0, second=0, microsecond=0))]
        a[0] += 1
        a[{"HEAVY": 1, "MODERATE": 2, "LIGHT": 3}[level]] += 1
    same(lookups.camera_hourly_congestion(spark, folder), [(c, h, *a) for (c, h), a in g.items()])


def test_journey_lookup_coverage(spark, folder):
    w = {r["id"] for r in ref.table(folder, "weather_responses") if ref.weather_measures(r)}
    t = {r["id"] for r in ref.table(folder, "traffic_responses") if ref.traffic_measures(r)}
    g = defaultdict(lambda: [0, 0, 0])
    for p in ref.ticks(folder):
        a = g[p["journey_id"]]
        a[0] += 1
        a[1] += p["tick_id"] in w
        a[2] += p["tick_id"] in t
    exp = [(j, a[0], a[1], a[2], a[1] / a[0], a[2] / a[0]) for j, a in g.items()]
    same(lookups.journey_lookup_coverage(spark, folder), exp)


def test_congestion_by_weather(spark, folder):
    weather = {w[0]: w for w in ref.weather_enrich(folder) if w[1] == "observed"}
    g = defaultdict(lambda: [0, 0, 0, 0, []])
    for tick, cam, src, cur, free, conf, closed, level in ref.traffic_enrich(folder):
        if src == "observed" and tick in weather:
            a = g[weather[tick][3]]
            a[0] += 1
            a[{"HEAVY": 1, "MODERATE": 2, "LIGHT": 3}[level]] += 1
            a[4].append(cur)
    same(lookups.congestion_by_weather(spark, folder), [(c, *a[:4], sum(a[4]) / a[0]) for c, a in g.items()])


def test_last_known_traffic(spark, folder):
    fixes = {p["tick_id"]: p for p in ref.ticks(folder)}
    own = {t: (cur, free, level) for t, _, source, cur, free, _, _, level in ref.traffic_enrich(folder) if source == "observed"}
    by_camera = defaultdict(list)
    for t in own:
        if fixes[t]["ts"] is not None:
            by_camera[fixes[t]["camera_id"]].append((fixes[t]["ts"], t))
    exp = []
    for t, p in fixes.items():
        earlier = [] if t in own or p["ts"] is None or p["camera_id"] is None else [x for x in by_camera[p["camera_id"]] if x[0] < p["ts"]]
        if t in own:
            exp.append((t, "observed", t, 0, *own[t]))
        elif earlier:
            ts, source = max(earlier)
            exp.append((t, "last_known", source, (p["ts"] - ts) // dt.timedelta(microseconds=1), *own[source]))
        else:
            exp.append((t, "fallback", *[None] * 5))
    same(lookups.last_known_traffic(spark, folder), exp)
