"""Codebooks and codes against plain Lloyd rounds over all points."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from logloom.llm import queries, vector_codes


def plain_codes(vectors: dict, parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks by comparing every part with every entry."""
    ids = sorted(vectors)
    rows = np.array([vectors[i] for i in ids], dtype=np.int64)
    codes, errors, books = [], np.zeros(len(ids), np.int64), []
    for points in np.split(rows, parts, axis=1):
        book = points[:entries].copy()
        for last in range(rounds + 1):
            squares = ((points[:, None] - book[None]) ** 2).sum(axis=2)
            code = squares.argmin(axis=1)
            if last < rounds:
                for entry in set(code.tolist()):
                    mine = points[code == entry]
                    book[entry] = mine.sum(axis=0) // len(mine)
        codes.append(code)
        errors += squares[np.arange(len(points)), code]
        books.append(book)
    return {i: (tuple(c), int(e)) for i, c, e in zip(ids, np.array(codes).T.tolist(), errors)}, np.array(books)


@pytest.mark.parametrize("spread", [1, 40])
def test_copies_ties_and_clusters(spark, spread, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(spread)
    vectors = {i * 3: [5, -7, 0, 9] if i % 3 == 0 else np.floor(rng.normal(i % 4 * 50, spread, 4)).astype(int).tolist() for i in range(500)}
    frame = spark.createDataFrame([(i, list(map(float, v))) for i, v in vectors.items()], "vec_id long, vector array<double>").repartition(5)
    got, books = vector_codes.train_codes(frame, parts=2, entries=12, rounds=3)
    expected, plain_books = plain_codes(vectors, 2, 12, 3)
    assert {r.vec_id: (tuple(r.codes), r.error) for r in got.collect()} == expected
    assert (books == plain_books).all()


def test_whole_subtrees_are_assigned_at_once():
    rng = np.random.default_rng(5)
    centres = np.array([[0.0, 0], [1000, 0], [0, 1000]])
    tree = vector_codes.build_tree(np.floor(rng.normal(centres[np.arange(900) % 3], 5)))
    ranges = list(vector_codes.assign_ranges(tree, centres))
    assert sum(len(first) for first, _, _ in ranges) <= 12
    assert sum((last - first).sum() for first, last, _ in ranges) == len(tree.points)


def test_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(4, [1.0, 2.0]), (2, [3.0])], "vec_id long, vector array<double>")
    got, books = vector_codes.train_codes(frame, parts=2, entries=8, rounds=2)
    assert {r.vec_id: (r.codes, r.error) for r in got.collect()} == {2: ([0, 0], 0), 4: ([1, 1], 0)}
    assert books.tolist() == [[[3], [1]], [[0], [2]]]
    none, books = vector_codes.train_codes(frame.limit(0), parts=2)
    assert none.count() == 0 and books.size == 0


def test_whole_table(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    usable = [r for r in rows if r.embedding is not None and None not in r.embedding and np.isfinite(np.array(r.embedding, float)).all()]
    vectors = {r.vec_id: np.floor(1024 * np.array(r.embedding, float)).astype(int).tolist() for r in usable}
    expected, books = plain_codes(vectors, 4, 256, 4)
    by_label = {}
    for r in usable:
        by_label[r.label] = by_label.get(r.label, 0) + expected[r.vec_id][1]
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel().tolist()).encode()).hexdigest()
    got = {tuple(r) for r in queries.vector_code_table(spark, odd).collect()}
    assert got == {(r.vec_id, "".join(f"{c:02x}" for c in expected[r.vec_id][0]), expected[r.vec_id][1], by_label[r.label], digest) for r in usable}
