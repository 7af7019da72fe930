"""Peaks, logins from two places, error drill-down and version comparison against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import json
import os
import unicodedata

import pytest

from logloom.plans import incidents, presence, topic
from tests import plain_decoder
from tests.helpers import bag, duckdb_rows, spark_bag

HOUR = dt.timedelta(hours=1)


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def clean(text):
    return None if text is None else unicodedata.normalize("NFC", text).strip().lower()


def records(spark, tables):
    """(position, payload bytes) of each distinct record of the log topic."""
    rows = topic.log_records(spark, tables, ["value"]).collect()
    return [((r.topic, r.partition, r.offset), None if r.value is None else bytes(r.value)) for r in rows]


def test_peak_concurrent_users(spark, tables):
    cols, rows = duckdb_rows(presence.PEAK_CONCURRENT_USERS_SQL, tables)
    df = presence.peak_concurrent_users(spark, tables)
    assert df.columns == cols and spark_bag(df) == bag(rows)


def test_peak_of_sessions_that_only_touch_or_cross_hours(spark):
    at = lambda h, m: dt.datetime(2026, 3, 1, h, m)
    sessions = [(at(1, 0), at(1, 30)), (at(1, 30), at(1, 30)), (at(1, 50), at(4, 10)), (at(2, 0), at(2, 0)), (at(4, 10), at(4, 20))]
    got = presence.peak_concurrency(spark.createDataFrame(sessions, "session_start timestamp, session_end timestamp")).collect()
    assert {tuple(r) for r in got} == {(at(1, 0), 2, at(1, 30)), (at(2, 0), 2, at(2, 0)), (at(3, 0), 1, at(3, 0)), (at(4, 0), 2, at(4, 10))}


def plain_logins(rows):
    logins = collections.defaultdict(set)
    for user, action, time, place in rows:
        if clean(action) == "login" and time is not None and clean(user) and clean(place):
            logins[clean(user)].add((time, clean(place)))
    out = set()
    for user, own in logins.items():
        for time, place in own:
            others = {p for t, p in own if p != place and time - HOUR <= t <= time}
            if others:
                out.add((user, time, place, len(others)))
    return out


def test_logins_from_two_places(spark, tables):
    rows = spark.read.parquet(f"{tables}/log_archive.parquet").select("user_id", "action", "event_time", "location").collect()
    got = presence.logins_from_two_places(spark, tables)
    assert got.columns == ["user_id", "event_time", "location", "n_other_locations"]
    assert {tuple(r) for r in got.collect()} == plain_logins(rows)


def test_many_logins_of_one_user(spark):
    """Logins made up for the test: every few minutes from one of four places, in several spellings."""
    start = dt.datetime(2026, 3, 1)
    places = ["Huế", " Huế", "HANOI", "Hanoi ", "Vinh", "Can Tho", "", None]
    rows = [("U1" if i % 2 else "u1 ", "LOGIN" if i % 3 else "login", start + dt.timedelta(minutes=i * i % 4001), places[i % 8]) for i in range(300)]
    got = presence.logins_in_places(spark.createDataFrame(rows, "user_id string, action string, event_time timestamp, location string"))
    assert {tuple(r) for r in got.collect()} == plain_logins(rows)


def versioned(spark, tables):
    """(hour, location, device, version, is_error) of each record with a time."""
    for _, value in records(spark, tables):
        time, _, action, device, location = plain_decoder.decode(value)
        if time is not None:
            version = plain_decoder.as_object(value).get("app_version")
            hour = time.replace(minute=0, second=0, tzinfo=None)
            yield hour, location, device, version if isinstance(version, str) else None, action == "error"


def test_error_drilldown(spark, tables):
    counts = collections.defaultdict(lambda: [0, 0])
    names = ("location", "device", "app_version")
    for hour, *traits, error in versioned(spark, tables):
        for n in range(4):
            for subset in itertools.combinations(range(3), n):
                group = counts[hour, ",".join(names[i] for i in subset), *(traits[i] if i in subset else None for i in range(3))]
                group[0] += 1
                group[1] += error
    expected = []
    for key, (n, errors) in counts.items():
        if errors:
            whole = counts[key[0], "", None, None, None]
            expected.append((*key, n, errors, errors / n, errors / n / (whole[1] / whole[0])))
    got = incidents.error_drilldown(spark, tables)
    assert got.columns == ["hour_start", "grouped_by", *names, "n_events", "n_errors", "error_share", "lift"]
    assert spark_bag(got) == bag(expected)


def test_release_error_comparison(spark, tables):
    cells = collections.defaultdict(lambda: collections.defaultdict(lambda: [0, 0]))
    for hour, location, _, version, error in versioned(spark, tables):
        if location is not None and version is not None:
            cells[hour, location][version][0] += 1
            cells[hour, location][version][1] += error
    totals = collections.defaultdict(lambda: [0, 0, 0.0])
    for versions in cells.values():
        for version, (n, errors) in versions.items():
            others = [sum(c[i] for v, c in versions.items() if v != version) for i in (0, 1)]
            if others[0]:
                for i, x in enumerate((n, errors, n * others[1] / others[0])):
                    totals[version][i] += x
    got = incidents.release_error_comparison(spark, tables)
    assert spark_bag(got) == bag((v, n, e, x, e / x if x else None) for v, (n, e, x) in totals.items())


def plain_repair(value):
    """The fields after repairs, or None if there is no time either way or already one without them."""
    if value is None or plain_decoder.decode(value)[0] is not None:
        return None
    try:
        found = json.loads(value.decode("utf-8", "replace"), object_pairs_hook=lambda pairs: ("object", pairs))
    except ValueError:
        return None
    if isinstance(found, list) and len(found) == 1:
        found = found[0]
    if not isinstance(found, tuple):
        return None
    ascii_lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    fields = {k.translate(ascii_lower): v for k, v in found[1]}
    time = fields.get("event_time")
    if isinstance(time, str):
        try:
            time = json.loads(time) if time == time.strip() else None
        except ValueError:
            time = None
    out = plain_decoder.event_time(time)
    if out is None and isinstance(time, (int, float)) and not isinstance(time, bool):
        out = plain_decoder.event_time(time / 1000)
    plain = lambda v: json.loads(json.dumps(v)) if not isinstance(v, tuple) else dict(v[1])
    return None if out is None else (out, *(plain_decoder._text(plain(fields.get(c))) for c in plain_decoder.TEXT_FIELDS))
