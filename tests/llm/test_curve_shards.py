"""Hilbert order, and shards against the laws they promise."""

from __future__ import annotations

import collections
import zlib

import numpy as np
import pytest

from logloom.llm import curve_shards, queries


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_each_cell_once_by_single_steps(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * dimensions), -1).reshape(-1, dimensions)
    places = curve_shards.hilbert_index(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1)) == {1}


def check_shards(rows, texts, shards):
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    slots = collections.defaultdict(list)
    for r in rows:
        body = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(body) + 16, zlib.crc32(body))
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(slots[i]) for i in range(shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1


def test_whole_table(spark, odd):
    texts = {r.doc_id: r.text for r in queries.read_documents(spark, odd).collect()}
    check_shards(queries.document_shards(spark, odd).collect(), texts, 40)


def test_equal_rows_nulls_and_few_rows(spark):
    texts = {i: None if i % 5 == 0 else "same é" for i in range(97)}
    docs = spark.createDataFrame([(i, t, None, "en", 1) for i, t in texts.items()], "doc_id long, text string, source string, lang string, shard int")
    check_shards(curve_shards.shard_documents(docs, 10).collect(), texts, 10)
    assert curve_shards.shard_documents(docs.limit(3), 10).count() == 3
    assert curve_shards.shard_documents(docs.limit(0), 10).count() == 0


def test_sources_with_a_long_common_prefix(spark):
    """Only the order of names counts, not where they begin to differ."""
    def shards(prefix):
        docs = spark.createDataFrame([(i, "x" * (i * 37 % 101), f"{prefix}{i % 8}", "en") for i in range(400)], "doc_id long, text string, source string, lang string")
        return sorted(map(tuple, curve_shards.shard_documents(docs, 16).collect()))

    assert shards("https://example.org/") == shards("")


def test_written_shards_hold_every_row(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"t{i}", f"s{i % 3}", "en") for i in range(30)], "doc_id long, text string, source string, lang string")
    curve_shards.write_shards(docs, 4, f"{tmp_path}/shards")
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(map(tuple, back.select(*docs.columns).collect())) == sorted(map(tuple, docs.collect()))
    assert back.select("shard").distinct().count() == 4
