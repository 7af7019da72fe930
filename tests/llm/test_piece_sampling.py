"""Round trips, and sampled frequencies against all segmentations."""

from __future__ import annotations

import collections
import math
import time

import numpy as np
import pyarrow as pa
import pytest

from logloom.llm import piece_sampling, queries

# Made-up texts with odd white space, symbols, other scripts and the model's own mark for a space.
TEXTS = [None, "", " ", "  a", "a b\n\n c\t", "▁x ▁▁", "é𝄞 日本語", "x" * 3000, "The quick brown fox", "<s> <0x41> </s>", "word " * 2000]


@pytest.fixture(scope="module")
def pieces():
    return piece_sampling.load_pieces(queries.piece_model())


def test_round_trip_and_reruns(spark):
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "no key", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces int").repartition(3)
    encoded = piece_sampling.encode(docs, queries.piece_model())
    assert encoded.columns == ["doc_id", "pieces"]
    back = piece_sampling.decode(encoded, queries.piece_model())
    assert {r.doc_id: r.text for r in back.collect()} == {i: t for i, t, _ in rows}
    again = piece_sampling.encode(docs.coalesce(1), queries.piece_model())
    assert sorted(encoded.collect(), key=str) == sorted(again.collect(), key=str)
    assert piece_sampling.encode(docs.limit(0), queries.piece_model()).count() == 0


def test_frequencies_follow_the_lattice(pieces):
    """Each way to cut a word comes up as often as the product of its pieces' probabilities says."""
    unit, n = b" cats", 20_000
    index = {text: i for i, text in enumerate(pieces.texts) if text and len(text) > 1}
    index |= {bytes([b]): int(pieces.single[b]) for b in unit} | {t: i for i, t in enumerate(pieces.texts) if len(t) == 1 and i not in pieces.single}

    def ways(rest):
        if not rest:
            yield ()
        for size in range(1, len(rest) + 1):
            if rest[:size] in index:
                yield from ((index[rest[:size]], *more) for more in ways(rest[size:]))

    weight = {way: math.exp(sum(float(pieces.scores[i]) for i in way)) for way in ways(unit)}
    total = sum(weight.values())
    drawn = collections.Counter(map(tuple, piece_sampling.sample_pieces(pa.array(["cats"] * n), np.arange(n), pieces).to_pylist()))
    assert set(drawn) <= set(weight)
    for way, w in weight.items():
        share = w / total
        assert abs(drawn[way] / n - share) < 5 * math.sqrt(share * (1 - share) / n) + 1e-3


def test_every_piece_is_in_the_lattice(pieces):
    """Each piece of the vocabulary is an edge over its own bytes, of several spaces and the longest ones too."""
    drawable = [i for i, text in enumerate(pieces.texts) if text and i not in pieces.single]
    data = np.frombuffer(b"".join(pieces.texts[i] for i in drawable), np.uint8)
    length = np.array([len(pieces.texts[i]) for i in drawable])
    starts = np.cumsum(length) - length
    lattice = piece_sampling._lattice(data, piece_sampling.span_hasher(data, piece_sampling._BYTES), starts, length, pieces)
    assert set(drawable) <= set(lattice.ids.tolist())
    drawn = piece_sampling.sample_pieces(pa.array(["x" + " " * 8 + "y"] * 2000), np.arange(2000), pieces)
    assert {pieces.texts.index(b" " * n) for n in (2, 4, 8)} <= set(drawn.flatten().to_pylist())


def test_single_bytes_only_for_characters_without_a_piece(pieces):
    texts = ["übermäßig größer", "niñez", "déjà été", "a" * 50, "𝄞"]
    drawn = [set(ids) & set(pieces.single.tolist()) for ids in piece_sampling.sample_pieces(pa.array(texts * 300), np.arange(1500), pieces).to_pylist()]
    assert not any(ids for i, ids in enumerate(drawn) if i % 5 < 4)
    assert all(drawn[4::5])


def test_long_texts_without_spaces(pieces):
    """They are followed byte by byte, and give the same pieces as among many others."""
    text = "中文字符没有空格" * 12_500
    began = time.monotonic()
    ids = piece_sampling.sample_pieces(pa.array([text]), np.array([1]), pieces)
    assert time.monotonic() - began < 10
    assert piece_sampling.decode_pieces(ids, pieces.texts).to_pylist() == [text]
    many = ["x" * 40 + str(i) for i in range(50)]
    together = piece_sampling.sample_pieces(pa.array(many), np.arange(50), pieces).to_pylist()
    assert together == [piece_sampling.sample_pieces(pa.array([t]), np.array([i]), pieces)[0].as_py() for i, t in enumerate(many)]


def test_whole_table(spark, odd):
    rows = queries.document_pieces(spark, odd)
    assert rows.where("not lossless").count() == 0
    assert rows.count() == queries.read_documents(spark, odd).count()
