"""Bucketed ordered operators against brute force on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from logloom.plans.users import sessionize, transitions
from logloom.schema import LOG_SCHEMA
from tests.helpers import bag

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 1, tzinfo=UTC)


def make_rows(n=600, seed=3):
    """Made-up log rows: a hot user with most rows, a few light users, ties, nulls and repeats."""
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        user = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", None])
        t = BASE + dt.timedelta(minutes=rnd.choice([0, 0, 5, 29, 30, 31, 61, 200, 1500, 3000]) * rnd.randint(0, 3))
        t = rnd.choice([t, t, None]) if rnd.random() < 0.05 else t
        action = rnd.choice(["view", "click", "purcharse", "view", None])
        rows.append((t, user, action, "dev", "loc"))
    rows += rows[:20]
    return rows


def brute_sessions(rows):
    by_user = {}
    for t, u, *_ in rows:
        if u is not None and t is not None:
            by_user.setdefault(u, []).append(t)
    out = []
    for u, ts in by_user.items():
        ts.sort()
        start = prev = ts[0]
        n = 0
        for t in ts:
            if t - prev > dt.timedelta(minutes=30):
                out.append((u, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((u, start, prev, n))
    return out


def test_sessions_match_brute_force(spark):
    rows = make_rows()
    logs = spark.createDataFrame(rows, LOG_SCHEMA)
    journeys = logs.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    got = sessionize(journeys).select("user_id", "session_start", "session_end", "n_events").collect()
    assert bag(got) == bag(brute_sessions(rows))


def test_transitions_match_brute_force(spark):
    rows = make_rows(seed=11)
    logs = spark.createDataFrame(rows, LOG_SCHEMA)
    got = transitions(logs).collect()
    by_user = {}
    for t, u, a, *_ in rows:
        if u is not None and t is not None and a is not None:
            by_user.setdefault(u, []).append((t, a.encode()))
    counts = {}
    for seq in by_user.values():
        seq.sort()
        for (_, a), (_, b) in zip(seq, seq[1:]):
            counts[(a.decode(), b.decode())] = counts.get((a.decode(), b.decode()), 0) + 1
    assert bag(got) == bag((a, b, n) for (a, b), n in counts.items())


def test_stationary_scores_solve_the_chain(spark):
    import numpy as np

    from logloom.plans.users import stationary_scores

    names = ["click", "purcharse", "view", "error"]
    # "purcharse" has no outgoing transition, so it moves uniformly; nothing leads to "error".
    n = np.array([[0, 1, 2, 0], [0, 0, 0, 0], [5, 0, 3, 0], [0, 0, 1, 0]], float)
    counts = spark.createDataFrame(
        [(names[i], names[j], int(n[i, j])) for i, j in zip(*n.nonzero())], "from_action string, to_action string, n_transitions long")
    sums = n.sum(axis=1, keepdims=True)
    p = np.where(sums > 0, n / np.maximum(sums, 1), 1 / 4)
    for damping in (0.85, 0.5):
        want = np.linalg.solve(np.eye(4) - damping * p.T, np.full(4, (1 - damping) / 4))
        got = {r.action: r.score for r in stationary_scores(counts, damping).collect()}
        assert set(got) == set(names) and all(abs(got[a] - w) < 1e-12 for a, w in zip(names, want))
    assert stationary_scores(counts.limit(0)).count() == 0


def test_a_users_window_reads_counted_rows(spark):
    """Equal rows of a very active user are counted before their window, which sees few rows."""
    start = dt.datetime(2026, 3, 2)
    # Made-up events of one user: 5000 rows in 10 seconds.
    rows = [(start + dt.timedelta(seconds=i % 10), "u", "view" if i % 2 else "click", None, None) for i in range(5000)]
    logs = spark.createDataFrame(rows, LOG_SCHEMA)
    assert [(r.n_events, r.session_end - r.session_start) for r in sessionize(logs).collect()] == [(5000, dt.timedelta(seconds=9))]
    assert sum(r.n_transitions for r in transitions(logs).collect()) == 4999
    plan = transitions(logs)._jdf.queryExecution().executedPlan().toString().split("Window [", 1)[1]
    assert "HashAggregate" in plan and plan.count("Exchange hashpartitioning") == 2


def test_session_device_mix_matches_brute_force(spark, tmp_path):
    import random

    from logloom.plans.users import session_device_mix

    rnd = random.Random(4)
    # Made-up user agents and rows; "hot" has most of them, some devices missing.
    agents = ["Mozilla/5.0 (Windows NT 10.0) Chrome/120.0 Safari/537.36",
              "Mozilla/5.0 (iPhone; CPU iPhone OS 17_2 like Mac OS X) Version/17.1 Safari/605.1.15", None]
    rows = []
    for _ in range(400):
        user = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b"])
        t = BASE + dt.timedelta(minutes=rnd.choice([0, 10, 29, 31, 45, 90, 600]) * rnd.randint(0, 6))
        rows.append((t, user, "view", rnd.choice(agents), "loc"))
    folder = str(tmp_path / "tables")
    spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(f"{folder}/log_archive.parquet")
    got = {(r.user_id, r.session_start): (r.n_events, r.n_devices, tuple(r.browser_families),
                                          tuple(r.os_families))
           for r in session_device_mix(spark, folder).collect()}
    sessions = brute_sessions(rows)
    fams = {agents[0]: ("Chrome", "Windows"), agents[1]: ("Safari", "iOS")}
    want = {}
    for u, start, end, n in sessions:
        devs = [d for t, uu, _, d, _ in rows if uu == u and start <= t <= end]
        present = {d for d in devs if d is not None}
        want[(u, start.replace(tzinfo=None))] = (
            n, len(present), tuple(sorted({fams[d][0] for d in present})),
            tuple(sorted({fams[d][1] for d in present})))
    assert got == want
