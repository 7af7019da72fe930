"""The long-running ingest: from a broker's topic to a log folder.

    spark-submit --packages <Spark's Kafka connector> --py-files logloom.zip logloom/topic_ingest.py \
        --servers broker:9092 --out hdfs:///applog/streaming --checkpoint hdfs:///applog/checkpoint

Started again with the same checkpoint, it continues where it stopped, so a
scheduler can also run it now and then without ``--every``. Each stored row has
the number of the run that stored it. Records that land as files are read with
``--landed`` in place of ``--servers``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from logloom.operators.storage import begin_run
from logloom.schema import LOG_TOPIC
from logloom.sources.topics import read_envelope_file_stream, read_topic_stream
from logloom.streaming.ingest import start_ingest


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Store a topic's log messages as Parquet.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="broker addresses, comma-separated")
    source.add_argument("--landed", help="folder in which topic records land as Parquet files")
    parser.add_argument("--topic", default=LOG_TOPIC)
    parser.add_argument("--start", help="where a first run begins: latest (the default), earliest or offsets as JSON")
    parser.add_argument("--out", required=True, help="log folder that rows are appended to")
    parser.add_argument("--checkpoint", required=True, help="folder that keeps the ingest's progress")
    parser.add_argument("--every", help="time between micro-batches, as '30 seconds'; without it, stop when all is read")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("logloom-topic-ingest").getOrCreate()
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    if args.landed:
        records = read_envelope_file_stream(spark, args.landed)
    else:
        first = {"starting_offsets": args.start} if args.start else {}
        records = read_topic_stream(spark, args.servers, args.topic, **first)
    run_no = begin_run(spark, f"{args.out}/_runs")
    start_ingest(records, args.out, args.checkpoint, topic=args.topic, trigger=trigger, run_no=run_no).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
