"""Feed jobs against brute-force Python over the same landed messages."""

import os

import pandas as pd
import pytest

from fleetlake.functions.codec import FEED_TOPICS, FULL, STORED
from fleetlake.plans import ingest, windows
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


@pytest.mark.parametrize("topic", FEED_TOPICS)
@pytest.mark.parametrize("profile", [STORED, FULL])
def test_ingest_feed_decodes_every_message(spark, folder, topic, profile):
    same(ingest.ingest_feed(spark, folder, topic, profile), ref.ingest(folder, topic, profile))


def test_ingest_all_feeds(spark, folder):
    same(ingest.ingest_all_feeds(spark, folder), ref.all_feeds(folder))


def test_traffic_congestion_counts(spark, folder):
    same(ingest.traffic_congestion_counts(spark, folder), ref.congestion_counts(folder))


def test_lake_partition_by_event_date(spark, folder):
    df = ingest.lake_partition_by_event_date(spark, folder)
    exp = [(r[0], r[1], r[2], r[4], r[2].date() if r[2] else None) for r in ref.ingest(folder, "vehicle_data")]
    same(df, exp)


def test_latest_device_state(spark, folder):
    same(windows.latest_device_state(spark, folder), ref.latest_device_state(folder))


def test_congestion_tumbling_windows(spark, folder):
    same(windows.congestion_tumbling_windows(spark, folder), ref.congestion_windows(folder))


def test_weather_condition_windows(spark, folder):
    same(windows.weather_condition_windows(spark, folder), ref.weather_windows(folder))


def test_device_speed_sliding_windows(spark, folder):
    same(windows.device_speed_sliding_windows(spark, folder), ref.speed_windows(folder))


def test_device_activity_sessions(spark, folder):
    same(windows.device_activity_sessions(spark, folder), ref.sessions(folder))
