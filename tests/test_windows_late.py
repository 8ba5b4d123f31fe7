"""Windowed monitors count rows that arrive after the watermark has passed
their window; results do not depend on the number of shuffle partitions.
The messages are made up for the test."""

import datetime as dt
import json
import os

from fleetlake.functions.codec import FULL, MESSAGE_SCHEMA
from fleetlake.sources.messages import FileSource
from fleetlake.streaming import windows as win
from fleetlake.streaming.ingest import await_all, feed_stream


def _traffic(offset, ts, cur, free):
    value = json.dumps({"id": f"r{offset}", "deviceId": "TRK-1", "timestamp": ts,
                        "currentSpeed": cur, "freeFlowSpeed": free}).encode()
    return ("traffic_data", 0, offset, f"r{offset}".encode(), value, dt.datetime(2025, 3, 4, 14, 0))


def test_late_rows_count_in_their_own_window(spark, scratch):
    landing = os.path.join(scratch, "landing")
    first = [_traffic(0, "2025-03-04T13:00:00", 10.0, 100.0), _traffic(1, "2025-03-04T13:01:00", 90.0, 100.0)]
    late = [_traffic(2, "2025-03-04T10:02:00", 10.0, 100.0)]
    spark.createDataFrame(first, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, "portion=1"))
    source = FileSource(landing, max_per_trigger=1)
    store, ckpt = os.path.join(scratch, "partials"), os.path.join(scratch, "ckpt")

    def run():
        stream = feed_stream(spark, source, "traffic_data", FULL)
        await_all(spark, [win.start_partials(stream, win.congestion_partial("5 minutes"), store, ckpt,
                                             available_now=True)])

    run()
    spark.createDataFrame(late, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, "portion=2"))
    run()
    got = sorted((r.window_start, r.traffic_level, r.readings)
                 for r in win.merge_congestion(win.read_partials(spark, store, win.CONGESTION_PARTIAL)).collect())
    assert got == [
        (dt.datetime(2025, 3, 4, 10, 0), "HEAVY", 1),
        (dt.datetime(2025, 3, 4, 13, 0), "HEAVY", 1),
        (dt.datetime(2025, 3, 4, 13, 0), "LIGHT", 1),
    ]
