"""Command line: run the ingestion or the producer plan.

    python -m fleetlake ingest --kafka broker:29092 --lake s3a://bucket/fleet
    python -m fleetlake ingest --files /landing --lake /data/fleet --once
    python -m fleetlake publish --tables /data/landed --kafka broker:29092
    python -m fleetlake publish --tables /data/landed --folder /data/topics
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.codec import FEED_TOPICS, FULL, STORED, encode_messages
from fleetlake.plans.publish import tick_feed_records
from fleetlake.sources.lake import Lake
from fleetlake.sources.messages import DEFAULT_MAX_PER_TRIGGER, FileSource, KafkaSource
from fleetlake.streaming.ingest import await_all, ingest
from fleetlake.streaming.sink import FolderTarget, KafkaTarget, topic_name, write_messages


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="fleetlake")
    sub = p.add_subparsers(dest="command", required=True)

    i = sub.add_parser("ingest", help="stream the five feeds into the lake")
    src = i.add_mutually_exclusive_group(required=True)
    src.add_argument("--kafka", help="Kafka bootstrap servers")
    src.add_argument("--files", help="folder of landed message files")
    i.add_argument("--lake", required=True, help="lake root (any Hadoop URI)")
    i.add_argument("--by-topic", action="store_true", help="the files folder holds one sub-folder per topic")
    i.add_argument("--glob", default="*.parquet", help="file name pattern of landed message files")
    i.add_argument("--profile", choices=[STORED, FULL], default=STORED)
    i.add_argument("--feeds", nargs="*", default=list(FEED_TOPICS))
    i.add_argument("--max-per-trigger", type=int, default=DEFAULT_MAX_PER_TRIGGER)
    i.add_argument("--trigger", default=None, help="processing-time trigger, e.g. '30 seconds'")
    i.add_argument("--once", action="store_true", help="ingest what is available now, then stop")

    o = sub.add_parser("publish", help="shape and publish the five records of every fix")
    o.add_argument("--tables", required=True, help="folder of landed tables")
    dst = o.add_mutually_exclusive_group(required=True)
    dst.add_argument("--kafka", help="Kafka bootstrap servers")
    dst.add_argument("--folder", help="output folder, one sub-folder per topic")

    for command in (i, o):
        command.add_argument("--topic", action="append", default=[], metavar="FEED=NAME", help="another topic name for a feed; may be repeated")

    args = p.parse_args(argv)
    topics = dict(t.split("=", 1) for t in args.topic)
    spark = SparkSession.builder.appName(f"fleetlake-{args.command}").getOrCreate()

    if args.command == "ingest":
        source = (KafkaSource(args.kafka, max_per_trigger=args.max_per_trigger, topics=topics) if args.kafka
                  else FileSource(args.files, glob=args.glob, max_per_trigger=args.max_per_trigger,
                             by_topic=args.by_topic, topics=topics))
        queries = ingest(spark, source, Lake(args.lake), args.feeds, args.profile,
                         available_now=args.once, processing_time=args.trigger)
        await_all(spark, queries)
    else:
        target = KafkaTarget(args.kafka) if args.kafka else FolderTarget(args.folder)
        write_messages(encode_messages(tick_feed_records(spark, args.tables), topic_name(F.col("topic"), topics)), target)


if __name__ == "__main__":
    main()
