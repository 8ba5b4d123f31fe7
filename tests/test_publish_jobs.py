"""Publishing: topic routing round trips, and the published records of the
producer plan decode back to the shaped records."""

import os

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.codec import FEED_TOPICS, FULL, decode_feed
from fleetlake.functions.rules import position_text
from fleetlake.plans import publish
from fleetlake.plans.trips import cut_at_arrival
from fleetlake.sources.tables import read_messages_table, read_table
from tests.compare import spark_rows


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_topic_sink_round_trip(spark, folder):
    got = spark_rows(publish.topic_sink(spark, folder))
    want = spark_rows(read_messages_table(spark, folder).select("topic", "key", "value"))
    assert got == want


def test_published_records_decode_back(spark, folder):
    published = publish.publish_tick_feeds(spark, folder).cache()
    per_topic = {r.topic: r["count"] for r in published.groupBy("topic").count().collect()}
    assert set(per_topic) == set(FEED_TOPICS)
    assert len(set(per_topic.values())) == 1
    keys = published.select("topic", "key").distinct().count()
    assert keys == published.count()
    vehicles = decode_feed(published.where(F.col("topic") == "vehicle_data"), "vehicle_data", FULL)
    shaped = publish.build_vehicle_records(spark, folder).join(vehicles.select("id"), "id", "left_semi")
    assert spark_rows(vehicles) == spark_rows(shaped)
    published.unpersist()


def test_split_feeds_five_records_per_fix(spark, folder):
    df = publish.split_feeds(spark, folder)
    per_fix = df.groupBy("id").agg(F.count("*").alias("n"), F.count_distinct("topic").alias("t"))
    assert per_fix.where((F.col("n") != 5) | (F.col("t") != 5)).count() == 0
    same = df.groupBy("id").agg(F.count_distinct("deviceId").alias("d"), F.count_distinct("timestamp").alias("s"))
    assert same.where((F.col("d") > 1) | (F.col("s") > 1)).count() == 0


def test_published_topics_ingest_back(spark, folder, scratch):
    from fleetlake.sources.lake import Lake
    from fleetlake.sources.messages import FileSource
    from fleetlake.streaming.ingest import lake_rows, run_ingestion
    from fleetlake.streaming.sink import FolderTarget, write_messages

    target = FolderTarget(os.path.join(scratch, "topics"))
    write_messages(read_messages_table(spark, folder), target)
    lake = Lake(os.path.join(scratch, "lake"))
    run_ingestion(spark, FileSource(target.root, by_topic=True), lake, FEED_TOPICS)
    from fleetlake.plans import ingest

    assert spark_rows(lake_rows(spark, lake, FEED_TOPICS)) == spark_rows(ingest.ingest_all_feeds(spark, folder))


def test_journeys_reach_the_lake_by_renamed_topics(spark, folder):
    stored = publish.journeys_to_lake(spark, folder)
    fixes = cut_at_arrival(spark, folder).select("tick_id").join(read_table(spark, folder, "positions").dropDuplicates(["tick_id"]), "tick_id")
    located = fixes.select("device_id", "ts", position_text("lat", "lon").alias("location"))
    for feed in FEED_TOPICS:
        want = located.withColumn("location", F.lit(None)) if feed == "gps_data" else located
        assert spark_rows(stored.where(F.col("topic") == f"fleet_{feed}").drop("topic")) == spark_rows(want)


def test_feeds_without_messages_give_empty_tables(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    for name in ("positions", "journeys", "vehicle_specs", "weather_responses", "traffic_responses", "facility_nodes"):
        rows = read_table(spark, folder, name)
        (rows.limit(0) if name == "positions" else rows).write.parquet(f"{scratch}/{name}.parquet")
    assert publish.journeys_to_lake(spark, scratch).count() == 0
