"""Broker reads and writes pass the intended options (checked without a broker).

Broker addresses and offsets below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from logloom import topic_ingest
from logloom.schema import ENVELOPE_SCHEMA
from logloom.sources.topics import read_envelope_file_stream, read_topic_stream, replay_topic


class Recorder:
    """Stands in for Spark's reader/writer builders and records each call."""

    def __init__(self):
        self.calls = {}

    def format(self, name):
        self.calls["format"] = name
        return self

    def option(self, key, value):
        self.calls[key] = value
        return self

    def load(self):
        return self.calls

    def start(self):
        return self.calls

    def save(self):
        self.calls["saved"] = True


class FakeConf:
    def __init__(self):
        self.values = {}

    def set(self, key, value):
        self.values[key] = value


class FakeSession:
    def __init__(self):
        self.conf = FakeConf()
        self.readStream = Recorder()
        self.read = Recorder()


def test_stream_subscription_options():
    spark = FakeSession()
    opts = read_topic_stream(spark, "bus-1:9092", "app-logs", starting_offsets="latest",
                             fail_on_data_loss=False, max_offsets_per_trigger=50000, min_partitions=64)
    assert opts == {
        "format": "kafka", "kafka.bootstrap.servers": "bus-1:9092", "subscribe": "app-logs",
        "startingOffsets": "latest", "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "50000", "minPartitions": "64",
    }
    assert spark.conf.values["spark.sql.session.timeZone"] == "UTC"


def test_replay_reads_a_bounded_range():
    spark = FakeSession()
    opts = replay_topic(spark, "bus-1:9092", "app-logs", '{"app-logs":{"0":10}}', "latest")
    assert opts["startingOffsets"] == '{"app-logs":{"0":10}}' and opts["endingOffsets"] == "latest"
    assert opts["format"] == "kafka" and opts["failOnDataLoss"] == "false"


def test_the_ingest_command_continues_from_its_checkpoint(spark, tmp_path, monkeypatch):
    asked = []

    def landed(spark, servers, topic):
        asked.append((servers, topic))
        return read_envelope_file_stream(spark, f"{tmp_path}/in")

    monkeypatch.setattr(topic_ingest, "read_topic_stream", landed)
    for n in (1, 2):
        record = (None, b'{"user_id":"u%d"}' % n, "clicks", 0, n, dt.datetime(2026, 3, 25), 0)
        spark.createDataFrame([record], ENVELOPE_SCHEMA).write.mode("append").parquet(f"{tmp_path}/in")
        assert topic_ingest.main(["--servers", "bus-1:9092", "--topic", "clicks", "--out", f"{tmp_path}/logs", "--checkpoint", f"{tmp_path}/checkpoint"]) == 0
    assert asked == [("bus-1:9092", "clicks")] * 2
    assert sorted(r.user_id for r in spark.read.parquet(f"{tmp_path}/logs").collect()) == ["u1", "u2"]
