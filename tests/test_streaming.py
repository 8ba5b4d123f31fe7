"""Streaming ingestion: restarts, late rows, refusal and failures, on
message files the tests write (made-up records)."""

import datetime as dt
import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetlake.functions.codec import MESSAGE_SCHEMA
from fleetlake.sources.lake import Lake, s3a_options
from fleetlake.sources.messages import FileSource, KafkaSource
from fleetlake.streaming.ingest import await_all, ingest, lake_rows, run_ingestion
from fleetlake.streaming.quarantine import ingest_validated
from fleetlake.streaming.sink import KafkaTarget
from tests.compare import rows


def _msg(topic, offset, rid, ts, broker):
    value = None if rid is None else json.dumps({"id": rid, "deviceId": "TRK-1", "timestamp": ts}).encode()
    return (topic, 0, offset, (rid or "x").encode(), value, broker)


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"portion={name}"))


T0 = dt.datetime(2025, 3, 4, 12, 0, 0)


def test_restart_adds_no_duplicates_and_keeps_late_rows(spark, scratch):
    landing = os.path.join(scratch, "landing")
    lake = Lake(os.path.join(scratch, "lake"))
    source = FileSource(landing, max_per_trigger=1)
    _land(spark, landing, 1, [
        _msg("gps_data", 0, "a", "2025-03-04T12:00:00", T0),
        _msg("gps_data", 1, "late", "2025-03-04T09:00:00", T0),   # three hours late
        _msg("gps_data", 2, "b", None, T0),                        # no event time
        _msg("gps_data", 3, None, None, T0),                       # null value
        _msg("vehicle_data", 0, "v", "2025-03-04T12:00:00", T0),
    ])
    run_ingestion(spark, source, lake, ["gps_data", "vehicle_data"])
    assert lake_rows(spark, lake, ["gps_data"]).count() == 4
    run_ingestion(spark, source, lake, ["gps_data", "vehicle_data"])
    assert lake_rows(spark, lake, ["gps_data"]).count() == 4
    _land(spark, landing, 2, [_msg("gps_data", 4, "c", "2025-03-04T12:05:00", T0)])
    run_ingestion(spark, source, lake, ["gps_data", "vehicle_data"])
    ids = sorted((r.id or "") for r in lake_rows(spark, lake, ["gps_data"]).collect())
    assert ids == ["", "a", "b", "c", "late"]
    assert lake_rows(spark, lake, ["vehicle_data"]).count() == 1


def test_refuses_lake_table_without_checkpoint(spark, scratch):
    lake = Lake(os.path.join(scratch, "lake"))
    spark.range(1).write.parquet(lake.data("gps_data"))
    with pytest.raises(RuntimeError, match="without its checkpoint"):
        ingest(spark, FileSource(os.path.join(scratch, "none")), lake, ["gps_data"], available_now=True)


def test_failure_of_one_feed_is_raised(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(spark, landing, 1, [_msg("gps_data", 0, "a", "2025-03-04T12:00:00", T0)])
    lake = Lake(os.path.join(scratch, "lake"))

    def explode_gps(topic, df):
        if topic != "gps_data":
            return df
        return df.withColumn("boom", F.raise_error(F.lit("broken feed")))

    with pytest.raises(Exception, match="broken feed"):
        run_ingestion(spark, FileSource(landing), lake, ["gps_data", "vehicle_data"], transform=explode_gps)


def test_validated_records_are_stored_once(spark, scratch):
    landing, lake = os.path.join(scratch, "landing"), Lake(os.path.join(scratch, "lake"))
    source = FileSource(landing, max_per_trigger=1)

    def ingested():
        await_all(spark, ingest_validated(spark, source, lake, ["gps_data"], available_now=True))
        return sorted(r.id for r in lake_rows(spark, lake, ["gps_data"]).collect()), spark.read.parquet(lake.data("quarantine")).count()

    good = _msg("gps_data", 0, "a", "2025-03-04T12:00:00", T0)
    _land(spark, landing, 1, [good, _msg("gps_data", 1, "a", "2025-03-04T12:00:00", T0), _msg("gps_data", 2, "no time", None, T0)])
    assert ingested() == (["a"], 1)
    assert ingested() == (["a"], 1)
    # A resent copy in a later batch, a record days late and an empty value.
    _land(spark, landing, 2, [_msg("gps_data", 3, "b", "2025-03-09T12:00:00", T0), _msg("gps_data", 4, "a", "2025-03-04T12:00:00", T0)])
    assert ingested() == (["a", "b"], 1)
    _land(spark, landing, 3, [_msg("gps_data", 5, "late", "2025-03-01T12:00:00", T0), _msg("gps_data", 6, None, None, T0)])
    assert ingested() == (["a", "b", "late"], 2)


def test_connector_options():
    source = KafkaSource("broker:9092", topics={"gps_data": "fleet_gps"})
    options = source.reader_options("fleet_gps")
    assert options["subscribe"] == "fleet_gps" and options["startingOffsets"] == "earliest"
    assert options["maxOffsetsPerTrigger"] == "100" and options["failOnDataLoss"] == "false"
    assert KafkaTarget("broker:9092", {"linger.ms": "5"}).writer_options()["kafka.linger.ms"] == "5"
    assert s3a_options("http://store")["fs.s3a.committer.name"] == "magic"
