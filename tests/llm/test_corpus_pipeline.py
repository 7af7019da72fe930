"""The stages one after another, on a small table with a case for each."""

from __future__ import annotations

import random

import corpus_pipeline
from logloom.llm import piece_sampling, queries


def test_each_stage_takes_effect(spark, tmp_path):
    """Texts and credentials are made up for the test."""
    rng = random.Random(4)
    prose = lambda: " ".join("".join(rng.choice("aeioulmnstr") for _ in range(rng.randrange(2, 9))) for _ in range(80))
    rows = [(i, prose(), "en", f"s{i % 3}", 0) for i in range(30)]
    rows += [(100, rows[4][1], "en", "s1", 0), (101, rows[5][1] + " end", "en", "s1", 0), (102, "short", "en", "s0", 0), (103, None, None, None, None)]
    rows[7] = (7, prose() + " password=Zt55kQ0x9LmN21 " + prose(), "en", "s1", 0)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    docs = queries.read_documents(spark, str(tmp_path))
    kept = [docs]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept.append(stage(spark, kept[-1], str(tmp_path)).cache())
        assert kept[-1].columns == docs.columns
    ids = [sorted(r.doc_id for r in frame.collect()) for frame in kept]
    assert ids[1] == [*range(30), 100, 101] and ids[2] == ids[3] == list(range(30))
    assert "[secret]" in kept[3].where("doc_id = 7").first().text
    last = piece_sampling.decode(corpus_pipeline.run(spark, str(tmp_path)), queries.piece_model())
    assert sorted((r.doc_id, r.text) for r in last.collect()) == sorted((r.doc_id, r.text) for r in kept[4].collect())
