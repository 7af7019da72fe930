"""Top products against all products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from logloom.llm import queries, vector_join


def plain_top(vectors: dict, asked, k: int) -> set:
    out = set()
    for q in asked:
        scores = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:k]
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    return out


@pytest.mark.parametrize("pivots", [2, 40])
def test_equal_vectors_ties_and_clusters(spark, pivots, monkeypatch):
    monkeypatch.setattr(vector_join, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(pivots)
    vectors = {i: np.array([3.0, -1, 2]) if i % 3 == 0 else np.floor(rng.normal(i % 5 * 8, 3, 3)) for i in range(400)}
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, vector array<double>")
    got = vector_join.top_products(frame, F.col("vec_id") % 7 == 0, 5, pivots)
    assert set(map(tuple, got.collect())) == plain_top(vectors, range(0, 400, 7), 5)
    few = vector_join.top_products(frame.where("vec_id < 3"), F.col("vec_id") == 0, 5, pivots)
    assert few.count() == 2
    assert vector_join.top_products(frame.limit(0), F.col("vec_id") == 0, 5, pivots).count() == 0


def test_queries_reach_only_the_cells_that_can_hold_their_best(spark, monkeypatch):
    """Made-up clusters along four axes: queries of one cluster meet no cell of the others."""
    counts, store = {}, vector_join.stored

    def watch(df, name):
        out = store(df, name)
        column = {"vector-cells": "cell", "block-pairs": "block"}.get(name)
        if column:
            counts[name] = out.select(column).distinct().count()
        return out

    monkeypatch.setattr(vector_join, "stored", watch)
    rng = np.random.default_rng(2)
    vectors = {i: np.floor(1000 * np.eye(4)[i % 4] + rng.normal(0, 5, 4)) for i in range(800)}
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, vector array<double>")
    got = vector_join.top_products(frame, F.col("vec_id") % 8 == 0, 3, pivots=40)
    assert set(map(tuple, got.collect())) == plain_top(vectors, range(0, 800, 8), 3)
    assert counts["block-pairs"] < counts["vector-cells"] / 2


def test_queries_of_regular_ids_are_dealt_evenly():
    counts = np.bincount(vector_join.deal_queries(np.arange(0, 1_600_000, 20), 20), minlength=20)
    assert counts.min() > 3500 and counts.max() < 4500


def test_whole_table(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    usable = {r.vec_id: np.floor(64 * np.array(r.embedding, float)) for r in rows if r.embedding is not None and None not in r.embedding and np.isfinite(np.array(r.embedding, float)).all()}
    got = set(map(tuple, queries.nearest_vectors(spark, odd).collect()))
    assert got == plain_top(usable, [i for i in usable if i % 20 == 0], 20)
