"""Jobs that are stopped and run again in the same work folder continue where they were."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logloom.plans import ingest, progress
from logloom.schema import LOG_SCHEMA
from logloom.sources.topics import read_envelope_file_stream, read_envelope_files
from tests.helpers import bag


@pytest.fixture(scope="module")
def landed(spark, sf, tmp_path_factory):
    """Two landed files with half of the records each."""
    folder = tmp_path_factory.mktemp("landed")
    rows = read_envelope_files(spark, os.path.join(sf, "log_envelopes.parquet"))
    for half in (0, 1):
        pq.write_table(rows.where(F.col("offset") % 2 == half).toArrow(), folder / f"half{half}")
    return folder


@pytest.mark.parametrize("job", [
    ingest.ingest_topic_stream, ingest.ingest_exactly_once])
def test_restart_gives_the_result_of_one_run(spark, landed, tmp_path, job):
    results = []
    for steps in ([[0], [1]], [[0, 1]]):
        tables, work = tmp_path / f"tables{len(steps)}", str(tmp_path / f"work{len(steps)}")
        tables.mkdir()
        for halves in steps:
            for half in halves:
                (tables / f"log_envelopes-{half}.parquet").write_bytes((landed / f"half{half}").read_bytes())
            result = job(spark, str(tables), work=work)
        results.append(bag(result.collect()))
    assert results[0] == results[1] and results[0]


def test_start_from_latest_keeps_its_start_offsets(spark, landed, tmp_path):
    start = dt.datetime(2026, 3, 25, tzinfo=dt.timezone.utc)
    folder, counts = tmp_path / "in", []
    folder.mkdir()
    for half in (0, 1):
        (folder / f"half{half}.parquet").write_bytes((landed / f"half{half}").read_bytes())
        stream = read_envelope_file_stream(spark, str(folder))
        counts.append(ingest.ingest_from_latest(spark, str(folder), stream, str(tmp_path / "work"), start).count())
    starts = {(r.topic, r.partition): r.start_after for r in spark.read.parquet(str(tmp_path / "work/start_offsets")).collect()}
    rows = read_envelope_files(spark, str(folder)).where("topic = 'app-logs'").select("topic", "partition", "offset").collect()
    assert 0 < counts[0] < counts[1] == sum(r.offset > starts.get((r.topic, r.partition), -1) for r in rows)


def test_a_record_belongs_to_all_ranges_that_hold_it(spark):
    records = spark.createDataFrame([("app-logs", 0, o) for o in range(0, 200_000, 10)], "topic string, partition int, offset long")
    commits = spark.createDataFrame(
        [("a", 0, 0, 100, 0), ("a", 1, 50, 60, 0), ("b", 0, 100, 150_000, 0), ("b", 1, 7, 7, 0), ("b", 2, None, 9, 0)],
        "checkpoint string, batch_id long, start_offset long, end_offset long, partition int",
    ).withColumn("topic", F.lit("app-logs")).withColumn("committed_at", F.current_timestamp())
    found = progress.locate_batches(records, commits, how="left")
    counts = {(r.checkpoint, r.batch_id): r["count"] for r in found.groupBy("checkpoint", "batch_id").count().collect()}
    assert counts == {("a", 0): 10, ("a", 1): 1, ("b", 0): 14_990, (None, None): 5_000}


def test_a_replayed_batch_changes_no_merged_table(spark, tmp_path):
    from logloom.streaming.merge import combine_profiles, profile_summary, store_summary

    day = dt.datetime(2026, 3, 5)
    for batch_id, hour in ((0, 1), (1, 2), (1, 2)):
        rows = [(day + dt.timedelta(hours=hour), "u", "view", "d", "l"), (None, None, "view", "d", "l")]
        store_summary(profile_summary(spark.createDataFrame(rows, LOG_SCHEMA)), str(tmp_path), batch_id)
    got = combine_profiles(spark.read.parquet(str(tmp_path))).collect()
    assert [(r.user_id, r.n_events, r.last_seen) for r in got] == [("u", 2, day + dt.timedelta(hours=2))]


def test_progress_covers_more_batches_than_spark_keeps(spark, tmp_path):
    from logloom.streaming.runner import start

    old = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "5")
    try:
        for i in range(12):
            spark.range(0, 1, numPartitions=1).write.parquet(f"{tmp_path}/in/{i}")
        stream = spark.readStream.schema("id long").option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in")
        query = start(stream.writeStream.option("checkpointLocation", f"{tmp_path}/checkpoint").foreachBatch(lambda batch, n: (batch.count(), time.sleep(0.4))))
        assert [p["batchId"] for p in ingest.gather_progress(query) if p["numInputRows"]] == list(range(12))
    finally:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", old)
