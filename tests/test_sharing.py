"""Published days and anonymised exports against plain Python."""

from __future__ import annotations

import collections
import os

import pytest
from pyspark.sql import functions as F

from logloom.plans import sharing, topic
from logloom.plans.progress import read_commits
from tests import plain_decoder
from tests.helpers import bag, spark_bag


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_complete_days(spark, tables, tmp_path):
    records = topic.log_records(spark, tables, ["timestamp", "value"]).collect()
    commits = read_commits(spark, tables).where("committed_at is not null").collect()
    ranges = collections.defaultdict(list)
    for c in commits:
        ranges[c.topic, c.partition].append((c.start_offset, c.end_offset))
    stored = lambda r: any(a <= r.offset < b for a, b in ranges[r.topic, r.partition])
    missing = collections.Counter(r.timestamp.date() for r in records if not stored(r))
    newest = max(r.timestamp.date() for r in records)
    want = [(r.timestamp.date(), r.topic, r.partition, r.offset, *plain_decoder.decode(None if r.value is None else bytes(r.value)))
            for r in records if r.timestamp.date() < newest and not missing[r.timestamp.date()]]
    for _ in range(2):
        got = sharing.publish_complete_days(spark, tables, work=str(tmp_path))
        assert spark_bag(got) == bag(want)
    held = {r.broker_date: r.n_not_stored for r in spark.read.parquet(f"{tmp_path}/held_back").collect()}
    assert held == {d: missing[d] for d in {r.timestamp.date() for r in records} if d == newest or missing[d]}


def test_a_day_completed_later_is_added_in_full(spark, sf, tmp_path):
    records = topic.log_records(spark, sf, ["timestamp", "value"]).where("partition = 0").persist()
    every = records.groupBy("topic", "partition").agg(F.min("offset").alias("start_offset"), (F.max("offset") + 1).alias("end_offset")).select(
        "*", F.lit("c").alias("checkpoint"), F.lit(0).alias("batch_id"), F.current_timestamp().alias("committed_at"))
    middle = records.where("timestamp < '2026-03-25 12:00'").agg(F.max("offset")).first()[0]
    days = lambda: {r.broker_date.day: r["count"] for r in spark.read.parquet(str(tmp_path)).groupBy("broker_date").count().collect()}
    sharing.publish_days(records, every.withColumn("end_offset", F.lit(middle)), str(tmp_path))
    first = days()
    assert max(first) == 24
    sharing.publish_days(records, every, str(tmp_path))
    assert max(days()) == records.agg(F.max("timestamp")).first()[0].day - 1 and first.items() <= days().items()


def test_anonymised_export(spark, tables):
    logs = [r.asDict() for r in spark.read.parquet(f"{tables}/log_archive.parquet").collect()]
    kept = [dict(r) for r in logs]
    for lost in (["device"], ["device", "location"]):
        users = collections.defaultdict(set)
        for r in kept:
            users[r["device"], r["location"]] |= {r["user_id"]} - {None}
        kept = [r | (dict.fromkeys(lost) if len(users[r["device"], r["location"]]) < 10 else {}) for r in kept]
    hour = lambda t: t and t.replace(minute=0, second=0, microsecond=0)
    got = sharing.share_anonymised_logs(spark, tables, secret="made up for the test").collect()
    assert bag((r.hour_start, r.action, r.device, r.location) for r in got) == bag((hour(r["event_time"]), r["action"], r["device"], r["location"]) for r in kept)
    sizes = lambda names: sorted(collections.Counter(n for n in names if n is not None).values())
    assert sizes(r.pseudonym for r in got) == sizes(r["user_id"] for r in logs)
    assert not {r.pseudonym for r in got} & {r["user_id"] for r in logs if r["user_id"] is not None}
    groups = collections.defaultdict(set)
    for r in got:
        groups[r.device, r.location] |= {r.pseudonym} - {None}
    assert all(len(users) >= 10 for key, users in groups.items() if key != (None, None))
