"""Jobs over a folder of tables, each as ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import (
    curve_shards, host_reputation, language_labels, piece_sampling, quality_ledger,
    secret_scan, shingle_join, source_mix, toxicity, vector_codes, vector_join,
)
from logloom.llm.storage import stored


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failure bits and verdict of every document."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    ledger = quality_ledger.with_ledger(docs).select("doc_id", "ledger.*")
    base = quality_ledger.rejects(F.col("failures"), "base")
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (~base & ~quality_ledger.rejects(F.col("failures"), "v2")).alias("kept"), "failures",
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document, by 75 % of shared five-word shingles."""
    return shingle_join.near_duplicates(read_documents(spark, tables_dir))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row count along a Hilbert curve of their metadata."""
    placed = curve_shards.shard_documents(read_documents(spark, tables_dir), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of pattern matches, a digest of their places, and all spans."""
    found = secret_scan.scan(read_documents(spark, tables_dir))
    count = lambda rank: F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(secret_scan.span_text(F.col("base")), 256).alias("base_sha256"), secret_scan.span_text(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes, repeats counted."""
    sizes = stored(source_mix.count_words(read_documents(spark, tables_dir), "doc_id", "text", "source"), "word-counts")
    plan = source_mix.plan_mix(sizes).withColumnRenamed("source", "name")
    return (sizes.join(plan, F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * source_mix.times(F.col("doc_id"))).alias("taken")))


URL_RULES = [
    host_reputation.Rule("net", "/", "block"),
    host_reputation.Rule("example.net", "/en/", "allow"),
    host_reputation.Rule("example.com", "/de/", "block"),
    host_reputation.Rule("org", "/fr/", "allow"),
]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep, by url rules and the reputation of their hosts.

    A page's outcome is the quality label of the document whose number ends the
    path of its url.
    """
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    number = F.expr(r"try_cast(regexp_extract(url, '://[^/?#]*/[^?#]*?([0-9]+)(?:\\.html|/)?(?:[?#]|$)', 1) as bigint)")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    named = pages.select("page_id", number.alias("doc_id")).where("doc_id is not null")
    outcomes = named.join(labels, "doc_id").groupBy("page_id").agg(F.max("quality").alias("good"))
    judged = host_reputation.judge_pages(pages.join(outcomes, "page_id", "left"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def whole_vectors(spark: SparkSession, tables_dir: str, scale: int) -> DataFrame:
    """The vectors without null or non-finite components, times ``scale`` and rounded down."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    scaled = vectors.select("vec_id", "label", F.transform("embedding", lambda x: x.cast("double") * scale).alias("vector"))
    usable = scaled.where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    return usable.withColumn("vector", F.transform("vector", lambda x: F.floor(x).cast("double")))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth vector, the 20 others of highest inner product."""
    return vector_join.top_products(whole_vectors(spark, tables_dir, 64), F.col("vec_id") % 20 == 0, 20)


def vector_code_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as a code of four bytes, with its error and that of all vectors of its label."""
    vectors = stored(whole_vectors(spark, tables_dir, 1024), "whole-vectors")
    codes, codebooks = vector_codes.train_codes(vectors)
    coded = stored(codes.join(vectors.select("vec_id", "label"), "vec_id"), "vector-codes")
    errors = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "name")
    text = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return coded.join(errors, F.col("label").eqNullSafe(F.col("name"))).select(
        "vec_id", text.alias("code"), "error", "label_error", F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256"))


def held_out() -> Column:
    """A quarter of all documents, by id, from which no model learns."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, by a model of the labelled ones."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    labelled = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score(docs, toxicity.train(*toxicity.draw_sample(labelled, docs)))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of each document, from labels of all its words."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text", "lang")
    model = language_labels.train(language_labels.draw_sample(docs.where(~held_out())))
    return language_labels.main_language(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as sampled piece ids, with a check that they decode to its text."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    encoded = piece_sampling.encode(docs, piece_model(), check="lossless")
    return encoded.select("doc_id", "pieces", F.size("pieces").cast("long").alias("n_pieces"), "lossless")
