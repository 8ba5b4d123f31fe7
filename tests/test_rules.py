"""Rule boundaries on small rows built by the tests."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlake.functions.rules import (
    congestion_level,
    has_arrived,
    position_text,
    round_half_up,
    snapshot_key,
    speed_band,
    speed_zone,
)


def test_congestion_grade_boundaries(spark):
    rows = [(49.0, 100.0), (50.0, 100.0), (79.0, 100.0), (80.0, 100.0), (10.0, 0.0), (None, 100.0), (50.0, None)]
    df = spark.createDataFrame(rows, "cur double, free double")
    got = [r[0] for r in df.select(congestion_level("cur", "free")).collect()]
    assert got == ["HEAVY", "MODERATE", "MODERATE", "LIGHT", "LIGHT", None, None]


def test_speed_zone_boundary_is_rural(spark):
    df = spark.createDataFrame([(51.79999,), (51.8,), (52.5,), (None,)], "lat double")
    z = df.select(speed_zone("lat").alias("z"))
    lo, hi = speed_band("z")
    got = [tuple(r) for r in z.select("z", lo, hi).collect()]
    assert got == [("urban", 5.0, 30.0), ("rural", 40.0, 70.0), ("rural", 40.0, 70.0), (None, None, None)]


def test_arrival_quadrant(spark):
    rows = [(52.39, -1.8904), (52.4862, -1.8903), (52.3862, -1.9), (60.0, -5.0), (None, -2.0)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    got = [r[0] for r in df.select(has_arrived("lat", "lon")).collect()]
    assert got == [True, False, 52.3862 >= 52.4862 - 0.1, True, None]


def test_position_text_rounds_half_up_on_shortest_text(spark):
    df = spark.createDataFrame([(51.5000005, -0.1278), (None, 1.0)], "lat double, lon double")
    got = [tuple(r) for r in df.select(position_text("lat", "lon", "location"),
                                       position_text("lat", "lon", "coordinates")).collect()]
    assert got == [("(51.500001, -0.127800)", "51.500001,-0.127800"), (None, None)]


def test_round_half_up(spark):
    df = spark.createDataFrame([(1.005, 0.35), (None, 2.25)], "a double, b double")
    got = [tuple(r) for r in df.select(round_half_up("a", 2), round_half_up("b", 1)).collect()]
    assert got == [(1.01, 0.4), (None, 2.3)]


def test_snapshot_key_drops_zero_microseconds(spark):
    rows = [("CAM-1", dt.datetime(2025, 3, 4, 10, 0, 0)), ("CAM-1", dt.datetime(2025, 3, 4, 10, 0, 0, 120)),
            (None, dt.datetime(2025, 3, 4, 10, 0, 0))]
    df = spark.createDataFrame(rows, "cam string, ts timestamp")
    got = [r[0] for r in df.select(snapshot_key("cam", "ts")).collect()]
    assert got == ["camera_CAM-1_2025-03-04T10:00:00", "camera_CAM-1_2025-03-04T10:00:00.000120", None]


def test_rules_stay_in_code_generation(spark):
    df = spark.range(3).select(F.col("id").cast("double").alias("x"))
    plan = df.select(congestion_level("x", F.lit(10.0)), position_text("x", "x"))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
