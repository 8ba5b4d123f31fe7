"""Plain-Python statements of the feed rules, used as brute-force checks.

Each function reads the landed tables with pyarrow and computes a result
row by row, the slow and obvious way, for comparison with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict

import pyarrow.parquet as pq

UTC = dt.timezone.utc
TOPICS = ["vehicle_data", "gps_data", "traffic_data", "weather_data", "emergency_data"]


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def utc(ts):
    if ts is None:
        return None
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


def parse_object(value):
    """The JSON object of a message value, or None."""
    if value is None or len(value) == 0:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None
    return obj if isinstance(obj, dict) else None


def as_text(x):
    if x is None:
        return None
    if isinstance(x, str):
        return x
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, (int, float)):
        return str(x)
    return json.dumps(x, separators=(",", ":"))


def as_double(x):
    return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None


def as_int(x):
    if isinstance(x, int) and not isinstance(x, bool) and -(2**31) <= x < 2**31:
        return x
    return None


def as_bool(x):
    return x if isinstance(x, bool) else None


def as_time(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=x)
    if isinstance(x, str):
        try:
            t = dt.datetime.fromisoformat(x)
        except ValueError:
            return None
        return utc(t) if t.tzinfo else t
    return None


def as_text_list(x):
    return [as_text(e) for e in x] if isinstance(x, list) else None


KINDS = {"s": as_text, "d": as_double, "i": as_int, "b": as_bool, "t": as_time, "a": as_text_list}

FIELDS = {
    "vehicle_data": ("id:s deviceId:s timestamp:t location:s speed:d direction:s make:s model:s year:i fuelType:s",
                     "fuelLevel:d engineStatus:s odometer:i"),
    "gps_data": ("id:s deviceId:s timestamp:t speed:d direction:s vehicleType:s", "coordinates:s"),
    "traffic_data": ("id:s deviceId:s cameraId:s location:s timestamp:t snapshot:s",
                     "trafficLevel:s currentSpeed:d freeFlowSpeed:d confidence:d roadClosure:b"),
    "weather_data": ("id:s deviceId:s timestamp:t location:s temperature:d weatherCondition:s precipitation:d "
                     "windSpeed:d humidity:i airQualityIndex:d", "pressure:i visibility:i"),
    "emergency_data": ("id:s deviceId:s incidentId:s type:s timestamp:t location:s status:s description:s",
                       "hasIncident:b nearbyServices:i serviceTypes:a severity:s responseTime:i"),
}


def fields(topic: str, profile: str = "stored") -> list[tuple[str, str]]:
    stored, extra = FIELDS[topic]
    spec = stored + (" " + extra if profile == "full" else "")
    return [tuple(f.split(":")) for f in spec.split()]


def decode(value, spec: list[tuple[str, str]]) -> tuple:
    obj = parse_object(value)
    if obj is None:
        return tuple(None for _ in spec)
    return tuple(KINDS[k](obj.get(n)) for n, k in spec)


def ingest(folder: str, topic: str, profile: str = "stored") -> list[tuple]:
    spec = fields(topic, profile)
    return [decode(m["value"], spec) for m in table(folder, "feed_messages") if m["topic"] == topic]


COMMON = [("id", "s"), ("deviceId", "s"), ("timestamp", "t")]


def all_feeds(folder: str) -> list[tuple]:
    return [(m["topic"],) + decode(m["value"], COMMON) for m in table(folder, "feed_messages") if m["topic"] in TOPICS]


def grade(cur, free):
    if cur is None or free is None:
        return None
    if cur < 0.5 * free:
        return "HEAVY"
    if cur < 0.8 * free:
        return "MODERATE"
    return "LIGHT"


def congestion_counts(folder: str) -> list[tuple]:
    n = defaultdict(int)
    for cur, free in ((r[7], r[8]) for r in ingest(folder, "traffic_data", "full")):
        n[grade(cur, free)] += 1
    return list(n.items())


def distinct_messages(folder: str) -> list[dict]:
    seen = {}
    for m in table(folder, "feed_messages"):
        seen.setdefault((m["topic"], m["partition"], m["offset"]), m)
    return list(seen.values())


def late_messages(folder: str) -> list[tuple]:
    out = []
    for m in distinct_messages(folder):
        if m["topic"] not in TOPICS:
            continue
        ev = decode(m["value"], [("timestamp", "t")])[0]
        if ev is None:
            continue
        broker = utc(m["timestamp"])
        delay = (broker - ev) // dt.timedelta(microseconds=1)
        if delay > 120_000_000:
            out.append((m["topic"], m["partition"], m["offset"], ev, broker, delay))
    return out


def volume_per_hour(folder: str) -> list[tuple]:
    g = defaultdict(lambda: [0, set(), 0])
    for m in table(folder, "feed_messages"):
        hour = utc(m["timestamp"]).replace(minute=0, second=0, microsecond=0)
        a = g[(m["topic"], hour)]
        a[0] += 1
        a[1].add(m["key"])
        a[2] += parse_object(m["value"]) is None
    return [(t, h, a[0], len(a[1]), a[2]) for (t, h), a in g.items()]


def quarantine(folder: str) -> list[tuple]:
    out = []
    for m in distinct_messages(folder):
        if m["topic"] not in TOPICS:
            continue
        v = m["value"]
        if v is None or len(v) == 0:
            reason = "empty_value"
        elif parse_object(v) is None:
            reason = "not_json_object"
        elif any(x is None for x in decode(v, COMMON)):
            reason = "missing_required"
        else:
            continue
        out.append((m["topic"], m["partition"], m["offset"], reason))
    return out


def tick_reassembly(folder: str) -> list[tuple]:
    g = defaultdict(lambda: {t: None for t in TOPICS})
    for feed, rid, dev, ts in all_feeds(folder):
        if dev is None or ts is None:
            continue
        cur = g[(dev, ts)]
        if rid is not None and (cur[feed] is None or rid < cur[feed]):
            cur[feed] = rid
    out = []
    for (dev, ts), ids in g.items():
        vals = [ids[t] for t in TOPICS]
        out.append((dev, ts, *vals, sum(v is not None for v in vals)))
    return out


def exact_devices_per_hour(folder: str) -> dict:
    g = defaultdict(set)
    for _, _, dev, ts in all_feeds(folder):
        if dev is not None and ts is not None:
            g[ts.replace(minute=0, second=0, microsecond=0)].add(dev)
    return {h: len(s) for h, s in g.items()}


def incident_summary(folder: str) -> list[tuple]:
    spec = [("incidentId", "s"), ("type", "s"), ("status", "s"), ("responseTime", "i")]
    g = defaultdict(lambda: [0, {}])
    for m in table(folder, "feed_messages"):
        if m["topic"] != "emergency_data":
            continue
        iid, typ, st, rt = decode(m["value"], spec)
        if iid is None:
            continue
        a = g[(typ, st)]
        a[0] += 1
        prev = a[1].get(iid, "absent")
        if prev == "absent":
            a[1][iid] = rt
        elif rt is not None and (prev is None or rt < prev):
            a[1][iid] = rt
    out = []
    for (typ, st), (n, inc) in g.items():
        rts = [v for v in inc.values() if v is not None]
        out.append((typ, st, n, len(inc), sum(rts) / len(rts) if rts else None))
    return out


def latest_device_state(folder: str) -> list[tuple]:
    spec = fields("vehicle_data")
    best = {}
    for m in table(folder, "feed_messages"):
        if m["topic"] != "vehicle_data":
            continue
        r = dict(zip([n for n, _ in spec], decode(m["value"], spec)))
        if r["deviceId"] is None or r["timestamp"] is None:
            continue
        k = (r["timestamp"], utc(m["timestamp"]), r["id"] or "")
        cur = best.get(r["deviceId"])
        if cur is None or k > cur[0]:
            best[r["deviceId"]] = (k, r)
    return [(d, r["timestamp"], r["id"], r["location"], r["speed"], r["make"], r["model"], r["fuelType"])
            for d, (_, r) in best.items()]


def window_start(ts: dt.datetime, seconds: int) -> dt.datetime:
    epoch = dt.datetime(1970, 1, 1)
    s = (ts - epoch) // dt.timedelta(microseconds=1)
    step = seconds * 1_000_000
    return epoch + dt.timedelta(microseconds=s - s % step)


def congestion_windows(folder: str) -> list[tuple]:
    n = defaultdict(int)
    for r in ingest(folder, "traffic_data", "full"):
        ts = r[4]
        if ts is None:
            continue
        w = window_start(ts, 300)
        n[(w, w + dt.timedelta(minutes=5), grade(r[7], r[8]))] += 1
    return [k + (v,) for k, v in n.items()]


def weather_windows(folder: str) -> list[tuple]:
    g = defaultdict(lambda: [0, [], []])
    for r in ingest(folder, "weather_data"):
        ts = r[2]
        if ts is None:
            continue
        a = g[(window_start(ts, 3600), r[5])]
        a[0] += 1
        if r[4] is not None:
            a[1].append(r[4])
        if r[7] is not None:
            a[2].append(r[7])
    return [(w, c, a[0], sum(a[1]) / len(a[1]) if a[1] else None, max(a[2]) if a[2] else None)
            for (w, c), a in g.items()]


def speed_windows(folder: str) -> list[tuple]:
    g = defaultdict(lambda: [0, []])
    for r in ingest(folder, "gps_data"):
        dev, ts, speed = r[1], r[2], r[3]
        if dev is None or ts is None:
            continue
        last = window_start(ts, 300)
        for start in (last - dt.timedelta(minutes=5), last):
            a = g[(dev, start)]
            a[0] += 1
            if speed is not None:
                a[1].append(speed)
    return [(d, s, s + dt.timedelta(minutes=10), a[0], sum(a[1]) / len(a[1]) if a[1] else None,
             max(a[1]) if a[1] else None) for (d, s), a in g.items()]


def sessions(folder: str, gap=dt.timedelta(minutes=10)) -> list[tuple]:
    by_dev = defaultdict(list)
    for r in ingest(folder, "vehicle_data"):
        if r[1] is not None and r[2] is not None:
            by_dev[r[1]].append(r[2])
    out = []
    for dev, times in by_dev.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > gap:
                out.append((dev, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((dev, start, prev, n))
    return out


def haversine(lat1, lon1, lat2, lon2, r=6371008.8):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(1.0, a)))


# Lookups and fixes ----------------------------------------------------------


def body_object(body):
    if body is None:
        return None
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _intv(x):
    return isinstance(x, int) and not isinstance(x, bool)


def weather_measures(r):
    """(temperature, condition, humidity, pressure, wind, visibility) of a
    valid weather reply, else None."""
    if r["status"] != 200:
        return None
    b = body_object(r["body"])
    if b is None:
        return None
    main, wind, weather = b.get("main"), b.get("wind"), b.get("weather")
    if not isinstance(main, dict) or not isinstance(wind, dict) or not isinstance(weather, list) or not weather:
        return None
    first = weather[0]
    cond = first.get("main") if isinstance(first, dict) else None
    temp, hum, pres, ws = main.get("temp"), main.get("humidity"), main.get("pressure"), wind.get("speed")
    if not (_num(temp) and _intv(hum) and _intv(pres) and _num(ws)) or cond is None or not isinstance(cond, str):
        return None
    vis = b.get("visibility")
    return (float(temp), cond, hum, pres, float(ws), vis if _intv(vis) else 10000)


def traffic_measures(r):
    """(current, free flow, confidence, closure) of a valid traffic reply."""
    if r["status"] != 200:
        return None
    b = body_object(r["body"])
    f = b.get("flowSegmentData") if b else None
    if not isinstance(f, dict):
        return None
    cur, free, conf = f.get("currentSpeed"), f.get("freeFlowSpeed"), f.get("confidence")
    if not (_num(cur) and _num(free) and _num(conf)):
        return None
    rc = f.get("roadClosure")
    return (float(cur), float(free), float(conf), rc if isinstance(rc, bool) else False)


def flow_of_reply(r):
    """(current, free flow) of a status-200 reply holding a flow object."""
    if r["status"] != 200:
        return None
    b = body_object(r["body"])
    f = b.get("flowSegmentData") if b else None
    if not isinstance(f, dict):
        return None
    cur, free = f.get("currentSpeed"), f.get("freeFlowSpeed")
    return (float(cur) if _num(cur) else None, float(free) if _num(free) else None)


def winning(replies, measure):
    """id -> measures of the valid reply with the latest fetched_at, then
    the greatest body."""
    best = {}
    for r in replies:
        m = measure(r)
        if m is None:
            continue
        k = (r["fetched_at"], r["body"])
        cur = best.get(r["id"])
        if cur is None or k > cur[0]:
            best[r["id"]] = (k, m)
    return {i: m for i, (_, m) in best.items()}


def round_half_up(x, n):
    if x is None:
        return None
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-n), rounding=ROUND_HALF_UP))


def six(x):
    from decimal import ROUND_HALF_UP, Decimal

    return str(Decimal(repr(x)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP))


def location(lat, lon):
    return None if lat is None or lon is None else f"({six(lat)}, {six(lon)})"


def iso(ts):
    return None if ts is None else utc(ts).isoformat()


def ticks(folder):
    seen = {}
    for p in table(folder, "positions"):
        seen.setdefault(p["tick_id"], p)
    return list(seen.values())


def weather_enrich(folder):
    w = winning(table(folder, "weather_responses"), weather_measures)
    out = []
    for p in ticks(folder):
        m = w.get(p["tick_id"])
        if m is None:
            out.append((p["tick_id"], "fallback") + (None,) * 8)
        else:
            t, c, h, pr, ws, v = m
            out.append((p["tick_id"], "observed", round_half_up(t, 1), c, h, round_half_up(ws, 1), pr, v, None, None))
    return out


def traffic_enrich(folder):
    t = winning(table(folder, "traffic_responses"), traffic_measures)
    out = []
    for p in ticks(folder):
        m = t.get(p["tick_id"])
        if m is None:
            out.append((p["tick_id"], p["camera_id"], "fallback") + (None,) * 5)
        else:
            out.append((p["tick_id"], p["camera_id"], "observed", *m, grade(m[0], m[1])))
    return out


def incident_records(folder, radius=10_000.0):
    fac = []
    for n in table(folder, "facility_nodes"):
        tags = dict(n["tags"]) if n["tags"] else {}
        am, em = tags.get("amenity"), tags.get("emergency")
        if (am and any(a in am for a in ("hospital", "police", "fire_station"))) or (em and "yes" in em):
            fac.append((n["lat"], n["lon"], am if am is not None else "unknown"))
    out = []
    for p in ticks(folder):
        loc = location(p["lat"], p["lon"])
        if not p["has_incident"]:
            out.append((p["tick_id"], p["device_id"], utc(p["ts"]), loc, p["has_incident"], None, "None", "None",
                        "No incidents reported", None, None, None, None))
            continue
        near = []
        if p["lat"] is not None and p["lon"] is not None:
            near = [a for la, lo, a in fac if haversine(p["lat"], p["lon"], la, lo) <= radius]
        desc = None if loc is None or p["incident_type"] is None else f"{p['incident_type']} incident reported near {loc}"
        if near:
            extra = (len(near), tuple(sorted(set(near))), None, None)
        else:
            extra = (None, None, p["severity"], p["response_min"])
        out.append((p["tick_id"], p["device_id"], utc(p["ts"]), loc, True, "set", p["incident_type"],
                    p["incident_status"], desc, *extra))
    return out


def arrived(p):
    return p["lat"] is not None and p["lon"] is not None and p["lat"] >= 52.4862 - 0.1 and p["lon"] <= -1.8904


def trip_summaries(folder):
    journeys = {j["journey_id"]: j for j in table(folder, "journeys")}
    by_j = defaultdict(list)
    for p in ticks(folder):
        if p["ts"] is not None:
            by_j[p["journey_id"]].append(p)
    out = []
    for jid, fixes in by_j.items():
        start = min(utc(p["ts"]) for p in fixes)
        arr = [utc(p["ts"]) for p in fixes if arrived(p)]
        first_arr = min(arr) if arr else None
        kept = [p for p in fixes if first_arr is None or utc(p["ts"]) < first_arr]
        located = sorted((p for p in kept if p["lat"] is not None and p["lon"] is not None),
                         key=lambda p: (utc(p["ts"]), p["tick_id"]))
        dist = sum(haversine(a["lat"], a["lon"], b["lat"], b["lon"]) for a, b in zip(located, located[1:]))
        speeds = [p["speed"] for p in kept if p["speed"] is not None]
        j = journeys.get(jid)
        out.append((jid, j["device_id"] if j else None, len(kept),
                    min((utc(p["ts"]) for p in kept), default=None), max((utc(p["ts"]) for p in kept), default=None),
                    dist, sum(speeds) / len(speeds) if speeds else None, first_arr is not None,
                    None if first_arr is None else (first_arr - start) // dt.timedelta(microseconds=1)))
    return out


def exact_quantile(values, q):
    values = sorted(values)
    k = math.ceil(q * len(values))
    return values[max(k, 1) - 1]


def feed_gaps(folder: str, gap=dt.timedelta(minutes=10)) -> list[tuple]:
    by = defaultdict(list)
    for feed, _, dev, ts in all_feeds(folder):
        if dev is not None and ts is not None:
            by[(dev, feed)].append(ts)
    out = []
    for (dev, feed), times in by.items():
        times.sort()
        for a, b in zip(times, times[1:]):
            if b - a > gap:
                out.append((dev, feed, a, b, (b - a) // dt.timedelta(microseconds=1)))
    return out
