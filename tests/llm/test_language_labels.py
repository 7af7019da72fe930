"""The word labeller against all label sequences, on switching texts and on held-out rows."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa

from logloom.llm import language_labels, queries


def test_posteriors_equal_the_sum_over_all_sequences():
    rng = np.random.default_rng(1)
    lengths = [3, 0, 5, 1]
    rows = np.concatenate([[0], np.cumsum(lengths)])
    emissions, transitions = rng.normal(size=(9, 3)), rng.normal(size=(3, 3))
    got, expected = language_labels.posteriors(emissions, rows, transitions)
    want, moves = np.zeros((9, 3)), np.zeros((3, 3))
    for first, n in zip(rows, lengths):
        paths = list(itertools.product(range(3), repeat=n))
        weight = np.array([np.exp(sum(emissions[first + i, s] for i, s in enumerate(p)) + sum(transitions[a, b] for a, b in zip(p, p[1:]))) for p in paths])
        for path, share in zip(paths, weight / weight.sum()):
            for i, s in enumerate(path):
                want[first + i, s] += share
            for a, b in zip(path, path[1:]):
                moves[a, b] += share
    np.testing.assert_allclose(got, want, atol=1e-9)
    np.testing.assert_allclose(expected(), moves, atol=1e-9)


def test_switching_text_and_texts_without_letters(spark):
    """Made-up languages that differ in their endings."""
    rng = np.random.default_rng(2)
    stems = ["".join(rng.choice(list("bdfgklmnprst"), 3)) for _ in range(500)]
    text = lambda ending, n: " ".join(rng.choice(stems) + ending for _ in range(n))
    sample = pa.table({"doc_id": range(80), "text": [text(("ung", "eau")[i % 2], 40) for i in range(80)], "lang": [("x", "y")[i % 2] for i in range(80)]})
    model = language_labels.train(sample)
    (_, _, probabilities, _), = language_labels.label_words(pa.array([text("ung", 30) + " " + text("eau", 20)]), model)
    assert (probabilities.argmax(axis=1) == [0] * 30 + [1] * 20).mean() > 0.95
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "12 3! …", 0), (4, text("eau", 5), 0),
                                  (5, "😀 — ٣٤ " * 100, 0), (6, "😀 — ٣٤ " * 100 + text("eau", 200), 0)], "doc_id long, text string, score int")
    assert {r.doc_id: r.lang_pred for r in language_labels.main_language(docs, model).collect()} == {1: "und", 2: "und", 3: "und", 4: "y", 5: "und", 6: "y"}
    assert language_labels.main_language(docs, language_labels.train(sample.slice(0, 0))).where("lang_pred = 'und'").count() == 6


def test_whole_table(spark, sf):
    langs = {r.doc_id: r.lang for r in queries.read_documents(spark, sf).collect()}
    rows = queries.document_languages(spark, sf).collect()
    assert sorted(r.doc_id for r in rows) == sorted(langs) and all(0 <= r.score <= 1 for r in rows)
    held = [r.lang_pred == langs[r.doc_id] for r in rows if r.held_out and langs[r.doc_id] and r.lang_pred != "und"]
    assert np.mean(held) > 0.97
