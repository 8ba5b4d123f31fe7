"""Trip jobs against brute-force Python, and the approximate percentiles
against exact ones."""

import os
from collections import defaultdict

import pandas as pd
import pytest

from fleetlake.plans import trips
from tests import brute_force as ref
from tests.compare import diff, rows, spark_rows


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_trip_summaries(spark, folder):
    sdf = trips.trip_summaries(spark, folder)
    got = spark_rows(sdf, digits=3)
    want = rows(pd.DataFrame(ref.trip_summaries(folder), columns=sdf.columns), digits=3)
    assert got == want, diff(got, want)


def test_speed_percentiles_within_five_percent(spark, folder):
    zones = defaultdict(list)
    for p in ref.ticks(folder):
        if p["lat"] is not None and p["speed"] is not None:
            zones["urban" if p["lat"] < 51.8 else "rural"].append(p["speed"])
    got = {r.zone: r for r in trips.speed_percentiles_by_zone(spark, folder).collect()}
    assert set(got) == set(zones)
    for z, speeds in zones.items():
        assert got[z].ticks == len(speeds)
        for q, col in ((0.5, "p50_speed"), (0.9, "p90_speed")):
            exact = ref.exact_quantile(speeds, q)
            assert abs(got[z][col] - exact) <= 0.05 * abs(exact)
