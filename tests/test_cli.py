"""The command line ingests landed messages into a lake and publishes the
records of every fix to one folder per topic."""

import os

from fleetlake.__main__ import main
from fleetlake.functions.codec import FEED_TOPICS
from fleetlake.sources.lake import Lake
from fleetlake.sources.tables import read_messages_table
from fleetlake.streaming.ingest import lake_rows


def test_ingest_and_publish(spark, sf0001, scratch):
    lake_root = os.path.join(scratch, "lake")
    main(["ingest", "--files", sf0001, "--glob", "feed_messages.parquet", "--lake", lake_root, "--once"])
    stored = lake_rows(spark, Lake(lake_root), FEED_TOPICS).count()
    assert stored == read_messages_table(spark, sf0001).where("topic in ('vehicle_data', 'gps_data', "
                                                               "'traffic_data', 'weather_data', 'emergency_data')").count()
    topics = os.path.join(scratch, "topics")
    main(["publish", "--tables", sf0001, "--folder", topics])
    assert sorted(d for d in os.listdir(topics) if d.startswith("topic=")) == sorted(f"topic={t}" for t in FEED_TOPICS)
