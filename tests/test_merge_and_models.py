"""Incrementally merged tables equal their batch definitions; model outputs keep their shape."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from logloom.plans import merge
from logloom.sources.tables import read_stored_logs
from logloom.streaming.merge import (
    combine_day_users,
    combine_profiles,
    daily_activity_view,
    day_user_summary,
    profile_summary,
    store_summary,
)
from tests import plain_decoder
from tests.helpers import bag

UTC = dt.timezone.utc


def all_rows(spark, sf):
    stored = [tuple(r) for r in read_stored_logs(spark, sf).collect()]
    env = pq.read_table(os.path.join(sf, "log_envelopes.parquet")).to_pylist()
    decoded = [plain_decoder.decode(r["value"]) for r in env if r["topic"] == "app-logs"]
    return [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v for v in r)
            for r in stored + decoded]


def brute_profiles(rows):
    prof = {}
    for t, u, a, *_ in rows:
        if u is None:
            continue
        p = prof.setdefault(u, {"first": None, "last": None, "n": 0, "acts": []})
        p["n"] += 1
        if t is not None:
            p["first"] = t if p["first"] is None else min(p["first"], t)
            p["last"] = t if p["last"] is None else max(p["last"], t)
    for t, u, a, *_ in rows:
        if u is not None and t is not None and t == prof[u]["last"] and a is not None:
            prof[u]["acts"].append(a.encode())
    return [(u, p["first"], p["last"], p["n"], max(p["acts"]).decode() if p["acts"] else None)
            for u, p in prof.items()]


def brute_daily(rows):
    agg = collections.defaultdict(lambda: [0, set()])
    for t, u, a, *_ in rows:
        g = agg[(t.date() if t else None, a)]
        g[0] += 1
        if u is not None:
            g[1].add(u)
    return [(d, a, n, len(us)) for (d, a), (n, us) in agg.items()]


def test_profile_upsert_equals_batch_definition(spark, sf):
    assert bag(merge.user_profile_upsert(spark, sf).collect()) == bag(brute_profiles(all_rows(spark, sf)))


def test_daily_merge_equals_batch_definition(spark, sf):
    assert bag(merge.daily_activity_merge(spark, sf).collect()) == bag(brute_daily(all_rows(spark, sf)))


def test_merges_do_not_depend_on_batch_boundaries(spark, sf):
    rows = read_stored_logs(spark, sf)
    want_p = bag(brute_profiles([tuple(r) for r in rows.collect()]))
    want_d = bag(brute_daily([tuple(r) for r in rows.collect()]))
    batch = itertools.count()
    for seed in (1, 2):
        p_path = tempfile.mkdtemp(prefix="prof-") + "/t"
        d_path = tempfile.mkdtemp(prefix="daily-") + "/t"
        for part in reversed(rows.randomSplit([1.0, 2.0, 0.5], seed=seed)):
            store_summary(profile_summary(part), p_path, next(batch))
            store_summary(day_user_summary(part), d_path, next(batch))
        assert bag(combine_profiles(spark.read.parquet(p_path)).collect()) == want_p
        assert bag(daily_activity_view(combine_day_users(spark.read.parquet(d_path))).collect()) == want_d


def hourly_series(spark, days, seed, spike_at=None):
    """Made-up hourly traffic: a daily curve with noise over ``days`` days."""
    import math
    import random

    rnd = random.Random(seed)
    start = dt.datetime(2026, 3, 1, tzinfo=UTC)
    rows = []
    for h in range(days * 24):
        level = 100 + 80 * math.sin(2 * math.pi * (h % 24) / 24)
        rows.append((start + dt.timedelta(hours=h), int(level * rnd.uniform(0.9, 1.1))))
    return spark.createDataFrame(rows, "hour_start timestamp, n long")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_location_history(spark, data_root, scale):
    import unicodedata

    places = {}
    for time, user, _, _, location in all_rows(spark, os.path.join(data_root, scale)):
        location = unicodedata.normalize("NFC", location).strip().lower() if location is not None else None
        if user is not None and time is not None and location:
            time = time.replace(tzinfo=None)
            own = places.setdefault(user, {})
            own[time] = min(own.get(time, location), location, key=str.encode)
    want = []
    for user, own in places.items():
        times = sorted(own)
        moves = [(t, own[t]) for i, t in enumerate(times) if i == 0 or own[times[i - 1]] != own[t]]
        want += [(user, t, after, place) for (t, place), after in zip(moves, [*(m[0] for m in moves[1:]), None])]
    got = merge.user_location_history(spark, os.path.join(data_root, scale))
    assert got.columns == ["user_id", "valid_from", "valid_to", "location"]
    assert bag(got.collect()) == bag(want)
