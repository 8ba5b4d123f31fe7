"""Arrival forecasts against the median of what past journeys needed."""

import os
from statistics import fmean, median

from fleetlake.functions.rules import ARRIVAL_LAT_TOLERANCE, DESTINATION
from fleetlake.operators.arrivals import forecast_arrivals
from fleetlake.plans import trips
from tests import brute_force as ref

SCHEMA = "tick_id string, journey_id long, ts timestamp, lat double, lon double"


def test_error_is_below_two_thirds_of_the_median_forecast(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    journeys = {}
    for p in ref.ticks(folder):
        if None not in (p["ts"], p["lat"], p["lon"]):
            journeys.setdefault(p["journey_id"], []).append(p)
    got = {r["tick_id"]: r["remaining_s"] for r in trips.arrival_time_forecast(spark, folder).collect()}
    past, later, expected = [], {}, set()
    for fixes in journeys.values():
        arrived = [p["ts"] for p in fixes if p["lat"] >= DESTINATION[0] - ARRIVAL_LAT_TOLERANCE and p["lon"] <= DESTINATION[1]]
        under_way = [p for p in fixes if not arrived or p["ts"] < min(arrived)]
        left = {p["tick_id"]: (min(arrived) - p["ts"]).total_seconds() for p in under_way if arrived}
        if str(min(p["ts"] for p in fixes)) < trips.FORECAST_FROM:
            past += left.values()
        else:
            later |= left
            expected |= {p["tick_id"] for p in under_way}
    assert got.keys() == expected
    assert min(got.values()) >= 0
    error = fmean(abs(got[t] - s) for t, s in later.items())
    assert error < 2 / 3 * fmean(abs(median(past) - s) for s in later.values())


def test_later_fixes_change_nothing_and_the_past_is_needed(spark):
    # A made-up vehicle that drives north-west, one that did so before, and one without a past.
    def drive(journey, day, steps):
        return [(f"{journey}-{i}", journey, f"{day} 10:{i:02}:00", 51.9 + 0.05 * i, -1.5 - 0.05 * i) for i in range(steps)]

    def forecast(rows):
        df = spark.createDataFrame(rows, "tick_id string, journey_id long, ts string, lat double, lon double").selectExpr("tick_id", "journey_id", "cast(ts as timestamp) ts", "lat", "lon")
        return {r["tick_id"]: r["remaining_s"] for r in forecast_arrivals(df, "2025-03-24").collect()}

    past, own = drive(1, "2025-03-10", 12), drive(2, "2025-03-25", 12)
    whole, part = forecast(past + own), forecast(past + own[:4])
    assert part == {t: whole[t] for t in part} and len(part) == 4
    assert abs(whole["2-2"] - 60 * 7) < 60 * 2
    assert set(forecast(own).values()) == {None}
    assert spark.createDataFrame([], SCHEMA).transform(forecast_arrivals, "2025-03-24").count() == 0
