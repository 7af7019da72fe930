"""Raw documents to training data: filter, drop near copies, mask secrets, mix, tokenise.

Each stage takes the documents that its predecessor kept, and returns documents
with the same columns. The last replaces the text by piece ids. ``run`` writes
every stage's result to the shared checkpoint folder, so a lost executor costs
no more than the stage at hand.

    spark-submit --py-files logloom.zip corpus_pipeline.py TABLES_DIR OUT_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from logloom.llm import piece_sampling, quality_ledger, queries, secret_scan, shingle_join, source_mix
from logloom.llm.storage import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_ledger.keep_good(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id of each group of near duplicates."""
    groups = shingle_join.near_duplicates(docs)
    copies = stored(groups.where("doc_id <> component_id").select("doc_id"), "near-copies")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mask_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked that few owners have in few places."""
    return secret_scan.mask_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that their sources reach their targets."""
    return source_mix.mix_sources(docs)


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with sampled piece ids instead of text."""
    return piece_sampling.encode(docs, queries.piece_model())


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_near_copies),
    ("secret scan", mask_live_secrets),
    ("source mix", mix_to_weights),
    ("piece encoding", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
