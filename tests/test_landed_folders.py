"""Streams over a topic whose records landed as a folder of files, or not at all yet."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from logloom.plans import ingest
from logloom.schema import ENVELOPE_SCHEMA

UTC = dt.timezone.utc
START = dt.datetime(2026, 3, 24, 12, tzinfo=UTC)


def record(offset: int, action: str, minute: int, user: str = "u1"):
    """A made-up record of an event ``minute`` minutes after noon."""
    at = START + dt.timedelta(minutes=minute)
    value = json.dumps({"event_time": at.timestamp(), "user_id": user, "action": action, "device": "d", "location": "Oslo"})
    return None, value.encode(), "app-logs", 0, offset, at, 0


@pytest.fixture
def tables(spark, tmp_path):
    """Nine records in a folder of three files; the last one lands twice."""
    rows = [record(0, "view", 0), record(1, "view", 5), record(2, "purchase", 9), *(record(3 + n, "error", 10 + n, f"u{n}") for n in range(4)),
            record(7, "click", 30), record(7, "click", 30)]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).repartition(3).write.parquet(f"{tmp_path}/log_envelopes.parquet")
    return str(tmp_path)


def test_each_record_of_a_folder_is_stored_once(spark, tables):
    assert sorted(r.offset for r in ingest.ingest_exactly_once(spark, tables).collect()) == [*range(8)]


def test_nothing_is_stored_before_any_record_landed(spark, tmp_path):
    assert ingest.ingest_exactly_once(spark, str(tmp_path)).collect() == []
