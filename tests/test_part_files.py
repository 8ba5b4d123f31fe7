"""Streaming jobs read a table alike as one file and as a folder of parts."""

import os

import pytest

from fleetlake.plans import ingest
from fleetlake.sources.lake import Lake
from fleetlake.sources.tables import FEED_MESSAGES, read_table, table_path
from fleetlake.streaming.quarantine import QUARANTINE, start_quarantine
from fleetlake.streaming.upsert import start_device_state
from fleetlake.streaming.windows import start_partials


@pytest.fixture(scope="module")
def in_parts(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("parts"))
    read_table(spark, sf0001, FEED_MESSAGES).repartition(4).write.parquet(table_path(folder, FEED_MESSAGES))
    return folder


def test_new_checkpoint_over_existing_results_is_refused(spark, scratch):
    results, checkpoint = os.path.join(scratch, "results"), os.path.join(scratch, "checkpoint")
    lake = Lake(os.path.join(scratch, "lake"))
    for path in (results, lake.data(QUARANTINE)):
        spark.range(1).write.parquet(path)
    stream = spark.readStream.format("rate").load()
    for start in (
        lambda: start_quarantine(stream, lake),
        lambda: start_device_state(stream, results, checkpoint),
        lambda: start_partials(stream, lambda batch: batch, results, checkpoint),
    ):
        with pytest.raises(RuntimeError, match="without its checkpoint"):
            start()
