"""Quality measurements against a plain-Python version, and the policies over the ledger."""

from __future__ import annotations

import collections
import re

from pyspark.sql import functions as F

from logloom.llm import quality_ledger, queries

WORD = r"[^\x20\x09-\x0D]+"

# Made-up texts: empty, separators only, non-ASCII, repeats and odd white space.
TEXTS = [
    None, "", " \n\t", "one", "a b c d e a b c d e", "x\nx\n\nx \n x", "é ü $5 #tag <b>", "a\x0bb\x0cc\rd",
    "same line here\nsame line here\nother", "w " * 3000, "last word", "word last", "\n\nü\nü",
]


def plain_measures(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_plain_python(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words string").coalesce(1)
    rows = quality_ledger.with_ledger(docs).select("doc_id", "ledger.*").collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: plain_measures(t) for i, t in enumerate(TEXTS)}


def test_whole_table(spark, odd):
    texts = {r.doc_id: r.text for r in queries.read_documents(spark, odd).collect()}
    for r in queries.document_quality(spark, odd).collect():
        assert tuple(r)[1:6] == plain_measures(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_verdicts_agree_with_quality_labels(spark, sf):
    labels = spark.read.parquet(f"{sf}/labels.parquet")
    judged = queries.document_quality(spark, sf).where(~F.col("base_failed")).join(labels, "doc_id")
    by = {(r.quality, r.kept): r["count"] for r in judged.groupBy("quality", "kept").count().collect()}
    assert by.get((1, False), 0) <= 0.01 * by[1, True]
    assert by.get((0, True), 0) <= 0.2 * by[0, False]


def test_ablation_counts_sole_rejections(spark):
    few, repeated = 1, 2
    ledger = spark.createDataFrame([(0,), (few,), (few,), (few | repeated,), (1 << 5,)], "failures long")
    got = {r.rule: (r.n_failed, r.n_failed_alone) for r in quality_ledger.ablation(ledger, "base").collect()}
    assert got == {"few_words": (3, 2), "repeated_passages": (1, 0)}


def test_filter_keeps_columns_and_clashing_names(spark):
    good = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(1, good, 7), (2, "too short", 8), (None, None, None)], "doc_id long, text string, ledger int")
    kept = quality_ledger.keep_good(docs)
    assert kept.columns == docs.columns
    assert [tuple(r) for r in kept.collect()] == [(1, good, 7)]
    assert quality_ledger.keep_good(docs.limit(0)).count() == 0
