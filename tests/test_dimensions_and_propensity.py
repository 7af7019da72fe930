"""The modelled warehouse against plain Python, and purchase predictions on a held-out week."""

from __future__ import annotations

import datetime as dt
import math
import os
import unicodedata

import pytest
from pyspark.sql import functions as F

from logloom.plans import dimensions, propensity
from tests import plain_decoder
from tests.helpers import bag


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_warehouse(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    stored = [tuple(r) for r in spark.read.parquet(f"{tables}/log_archive.parquet").collect()]
    records = spark.read.parquet(f"{tables}/log_envelopes.parquet").where("topic = 'app-logs'").select("value").collect()
    decoded = [plain_decoder.decode(None if r.value is None else bytes(r.value)) for r in records]

    def clean(time, *texts):
        time = time.replace(tzinfo=None) if time else None
        user, action, device, location = (unicodedata.normalize("NFC", t).strip() or None if t is not None else None for t in texts)
        user, action, location = (t.lower() if t else t for t in (user, action, location))
        return time, user, "purcharse" if action == "purchase" else action, device, location

    expected = {clean(*row) for row in stored + decoded} - {(None,) * 5}
    got = dimensions.model_log_warehouse(spark, tables).collect()
    assert bag(tuple(r)[:5] for r in got) == bag(expected)
    for key, field in dimensions.KEYS.items():
        pairs = {(r[key], r[field]) for r in got}
        assert len(pairs) == len({k for k, _ in pairs}) == len({v for _, v in pairs})
        assert all((k is None) == (v is None) for k, v in pairs)


def test_held_out_week_is_predicted_better_than_by_the_base_rate(spark, data_root):
    """The last week of the stored history: the users of the topic after it are others."""
    days, end = propensity.all_days(spark, os.path.join(data_root, "sf0.1"))
    cut = end - 2 * propensity.WEEK
    before = days.where(F.col("day") < F.lit(cut))
    base = propensity.labelled(before, cut - propensity.WEEK).agg(F.avg("label")).first()[0]
    rows = propensity.score(propensity.train(before, cut), propensity.labelled(days, cut)).select("label", "purchase_probability").collect()
    loss = lambda p, y: -math.log(p if y else 1 - p)
    assert len(rows) > 1000
    assert sum(loss(r[1], r[0]) for r in rows) < 0.97 * sum(loss(base, r[0]) for r in rows)
    ranked = sorted(rows, key=lambda r: -r[1])[:len(rows) // 10]
    assert sum(r[0] for r in ranked) > 2 * sum(r[0] for r in rows) / 10


def test_features_end_before_the_week_they_predict(spark):
    day = lambda n: dt.date(2026, 3, n)
    rows = [("u", day(9), 2, 1, 0, 1), ("u", day(10), 5, 5, 0, 0), ("v", day(12), 1, 1, 0, 0), ("w", day(1), 1, 0, 0, 1), ("w", day(17), 1, 1, 0, 0)]
    days = spark.createDataFrame(rows, "user_id string, day date, events long, purchases long, carts long, views long")
    got = {r.user_id: (round(math.expm1(r.events_3)), round(math.expm1(r.purchases_14)), r.label) for r in propensity.labelled(days, day(10)).collect()}
    assert got == {"u": (2, 1, 1.0), "w": (0, 0, 0.0)}
