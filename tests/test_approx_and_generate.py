"""Sketch error bounds, sampling laws and synthetic data determinism."""

from __future__ import annotations

import collections
import datetime as dt
import math
import re
import tempfile

from pyspark.sql import Row
from pyspark.sql import functions as F

from logloom.operators.sketches import heavy_hitters
from logloom.plans import approx, generate
from logloom.schema import LOG_SCHEMA
from logloom.sources.tables import read_stored_logs
from tests.helpers import bag


def test_approx_distinct_within_bound(spark, sf):
    logs = read_stored_logs(spark, sf).where(F.col("event_time").isNotNull())
    exact = {r.d: (r.n, r.u) for r in logs.groupBy(F.to_date("event_time").alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("user_id").alias("u")).collect()}
    got = approx.approx_daily_distinct_users(spark, sf).collect()
    assert len(got) == len(exact)
    for r in got:
        n, u = exact[r.event_date]
        assert r.n_events == n
        assert abs(r.approx_users - u) <= (1 if u < 20 else 0.05 * u)


def test_heavy_hitters_bounds_with_a_hot_key(spark):
    # Made-up keys: one key with a third of the rows, a few at 1-2%, a long tail.
    keys = ["hot"] * 3000 + [f"warm{i}" for i in range(5) for _ in range(120)] + [f"t{i}" for i in range(5400)]
    df = spark.createDataFrame([(k,) for k in keys], "user_id string").repartition(6)
    got = {r.user_id: r.est_events for r in heavy_hitters(df, "user_id", 0.01, 0.0025, counters=50).collect()}
    n = len(keys)
    exact = collections.Counter(keys)
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.001 * n + n / 51


def test_heavy_users_query_bounds(spark, sf):
    logs = read_stored_logs(spark, sf)
    n = logs.count()
    exact = {r.user_id: r["count"] for r in logs.where("user_id IS NOT NULL").groupBy("user_id").count().collect()}
    got = {r.user_id: r.est_events for r in approx.approx_heavy_users(spark, sf).collect()}
    for u, c in exact.items():
        if c >= 0.01 * n:
            assert u in got
        if c < 0.005 * n:
            assert u not in got
    for u, est in got.items():
        assert abs(est - exact[u]) <= 0.001 * n


def test_sample_is_reproducible_and_within_bound(spark, sf):
    a = bag(approx.sample_logs_by_action(spark, sf).collect())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        b = bag(approx.sample_logs_by_action(spark, sf).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert a == b
    other = bag(approx.sample_logs(read_stored_logs(spark, sf), seed=7).collect())
    assert other != a
    stored = read_stored_logs(spark, sf)
    full = bag(stored.collect())
    assert all(full[k] >= v for k, v in a.items())
    per_action = collections.Counter(r.action for r in stored.collect())
    kept = collections.Counter(k[2] for k in a.elements())
    for action, n in per_action.items():
        assert abs(kept.get(action, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_canonical_locations_ignore_form_case_and_spaces(spark):
    from logloom.functions.text import canonical_text

    # Made-up spellings of one city: decomposed accents, case, outer spaces.
    names = ["Huế", "Huế", " HUẾ ", "huế\t", "Other"]
    df = spark.createDataFrame([(n,) for n in names], "location string")
    keys = [r[0] for r in df.select(canonical_text("location")).collect()]
    assert len(set(keys[:4])) == 1 and keys[4] == "other"


UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def config(**kw):
    base = dict(generator_id="g", log_rate=2.5, replicas=3, enabled=True, user_pool=None,
                actions=["click", "view", "purcharse", "view"])
    base.update(kw)
    return Row(**base)


def test_synthetic_logs_follow_settings_and_are_deterministic(spark):
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    a = generate.synthetic_logs(spark, config(), 100, start, seed=9, rows_per_partition=7)
    b = generate.synthetic_logs(spark, config(), 100, start, seed=9, rows_per_partition=1000)
    rows = a.collect()
    assert len(rows) == 3 * 250
    assert bag(rows) == bag(b.collect())
    for r in rows:
        assert start <= r.event_time.replace(tzinfo=dt.timezone.utc) < start + dt.timedelta(seconds=100)
        assert UUID4.match(r.user_id) and r.action in {"click", "view", "purcharse"}
        assert r.device and r.location and r.generator_id == "g"
    assert len({r.user_id for r in rows}) == len(rows)
    pooled = generate.synthetic_logs(spark, config(user_pool=5), 100, start, seed=9).collect()
    assert len({r.user_id for r in pooled}) <= 5
    assert generate.synthetic_logs(spark, config(enabled=False), 100, start, seed=9).count() == 0
    assert generate.synthetic_logs(spark, config(log_rate=None), 100, start, seed=9).count() == 0


def test_generator_stream_drains_deterministically(spark):
    from logloom.streaming.runner import run_to_completion, write_append

    outs = []
    for _ in range(2):
        work = tempfile.mkdtemp(prefix="genstream-")
        stream = generate.synthetic_log_stream(spark, [config(user_pool=10)], seed=4, start=generate.DEFAULT_START,
                                               batch_seconds=20)
        run_to_completion(write_append(stream, f"{work}/out", f"{work}/ckpt"))
        outs.append(spark.read.parquet(f"{work}/out").collect())
    rows = outs[0]
    assert len(rows) == int(2.5 * 3 * 20)
    assert bag(rows) == bag(outs[1])
    assert all(UUID4.match(r.user_id) and r.action in {"click", "view", "purcharse"} for r in rows)
    assert len({r.user_id for r in rows}) <= 10


def test_one_stream_serves_all_generators(spark, tmp_path):
    configs = [config(generator_id="a", replicas=1), config(generator_id="b", replicas=1, log_rate=0.25), config(generator_id="c", user_pool=3)]
    spark.createDataFrame([*configs, config(generator_id="off", enabled=False), config(generator_id="none", log_rate=None)]).write.parquet(
        f"{tmp_path}/generator_configs.parquet")
    rows = generate.generate_log_stream(spark, str(tmp_path)).collect()
    assert {g: sum(r.generator_id == g for r in rows) for g in {r.generator_id for r in rows}} == {"a": 150, "b": 15, "c": 450}
    assert len({r.user_id for r in rows if r.generator_id != "c"}) == 165
    assert len({r.user_id for r in rows if r.generator_id == "c"}) == 3
    times = sorted(r.event_time for r in rows if r.generator_id == "b")
    assert all(b - a == dt.timedelta(seconds=4) for a, b in zip(times, times[1:]))


def test_location_canonical_counts_match_python(spark, sf):
    import unicodedata

    agg = {}
    for r in read_stored_logs(spark, sf).collect():
        if r.location is None:
            continue
        key = unicodedata.normalize("NFC", r.location).strip().lower()
        n, spellings, users = agg.get(key, (0, set(), set()))
        agg[key] = (n + 1, spellings | {r.location}, users | ({r.user_id} if r.user_id is not None else set()))
    want = [(k, n, len(s), len(u)) for k, (n, s, u) in agg.items()]
    assert bag(approx.location_canonical_counts(spark, sf).collect()) == bag(want)


def test_device_families(spark, tmp_path):
    """Families of invented user agents whose browser and system are known."""
    phone = "Mozilla/5.0 (iPhone; CPU iPhone OS 17_2 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko) CriOS/120.0 Mobile/15E148 Safari/604.1"
    edge = "Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0 Safari/537.36 Edg/120.0"
    rows = [(None, u, "view", d, None) for u, d in
            [("a", phone), ("a", phone), ("b", phone.replace("17_2", "16_1")), ("a", edge), (None, None), ("c", "curl/8.0"), ("c", "")]]
    spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(f"{tmp_path}/log_archive.parquet")
    assert bag(approx.device_family_breakdown(spark, str(tmp_path)).collect()) == bag(
        [("Chrome", "iOS", 3, 2), ("Edge", "Windows", 1, 1), ("Unknown", "Unknown", 1, 0), ("Other", "Other", 2, 1)])


def test_fractional_rates_by_the_clock(spark):
    """At 2.5 events a second, three rows a second are thinned to 150 a minute, evenly."""
    kept = [r.value for r in generate.keep_evenly(spark.range(3600).toDF("value").withColumn("second", F.floor(F.col("value") / 3)), 150, 180).orderBy("value").collect()]
    assert kept == list(range(3000))
    per_second = generate.keep_evenly(spark.range(3600).toDF("value").withColumn("second", F.floor(F.col("value") / 3)), 150, 180).groupBy("second").count().collect()
    assert {r["count"] for r in per_second} == {2, 3}


def test_stream_without_enabled_generators(spark, sf, tmp_path):
    spark.read.parquet(f"{sf}/generator_configs.parquet").withColumn("enabled", F.lit(False)).write.parquet(f"{tmp_path}/generator_configs.parquet")
    assert generate.generate_log_stream(spark, str(tmp_path)).count() == 0
