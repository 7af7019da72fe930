"""Shards along a Hilbert curve through several metadata columns.

Neighbours on the curve are close in every dimension. Shards that are runs of
the curve therefore cover small ranges of each column, and readers can skip
files by the minimum and maximum of any of them.

Each dimension is quantised by its own quantiles, so a skewed column still
spreads over the curve. Nulls come first. Rows in one cell are ordered by text
and id, so a cell that holds most rows is cut like any other run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.storage import stored

BITS = 6


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of each row of ``cells`` (n, dimensions), each value below 2**bits.

    Works from the highest bit down: where a dimension's bit is set, the lower
    bits of the first dimension are inverted, else they change places with those
    of that dimension. A Gray code over all bits then gives the place.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            swap = np.where(x[i] >> bit & 1, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(x[i] >> bit & 1, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            place = place << 1 | row >> bit & 1
    return place


def place_on_curve(rows: DataFrame, dimensions: list[str], bits: int = BITS) -> DataFrame:
    """``rows`` with a long column ``curve``, from numeric columns that are cut at their quantiles."""
    steps = [i / 2**bits for i in range(1, 2**bits)]
    cuts = rows.agg(*(F.percentile_approx(F.col(d).cast("double"), steps, 2000).alias(d) for d in dimensions)).first()
    edges = [np.unique(np.array(cuts[d] or [], float)) for d in dimensions]
    at = [rows.columns.index(d) for d in dimensions]

    def run(batches):
        for batch in batches:
            cells = [np.searchsorted(edge, batch.column(i).cast(pa.float64()).fill_null(-np.inf).to_numpy(zero_copy_only=False), "right") for i, edge in zip(at, edges)]
            yield batch.append_column("curve", pa.array(hilbert_index(np.stack(cells, axis=1), bits)))

    return rows.mapInArrow(run, rows.withColumn("curve", F.lit(0).cast("long")).schema)


def number_rows(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place (from 0) in the total order of ``order``, and the number of all rows.

    Rows are dealt out by ranges and numbered in each; the ranges' sizes, one
    row each, give the numbers at which they begin.
    """
    sorted_rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("n", F.monotonically_increasing_id()), "curve-order")
    part = F.shiftright("n", 33)
    sizes = sorted_rows.groupBy(part.alias("part")).count()
    starts = sizes.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("begin"), F.sum("count").over(Window.partitionBy()).alias("total"))
    return (sorted_rows.withColumn("part", part).join(stored(starts, "range-starts"), "part")
            .withColumn("place", F.col("begin") + F.col("n").bitwiseAND(F.lit((1 << 33) - 1))).drop("part", "begin", "n"))


def rank_texts(rows: DataFrame, column: str, name: str) -> DataFrame:
    """``rows`` with the text ``column`` replaced by ``name``, its place among the distinct texts; null stays null."""
    ranks = number_rows(rows.where(F.col(column).isNotNull()).select(column).distinct(), [column])
    return rows.join(ranks.select(column, F.col("place").alias(name)), column, "left").drop(column)


def shard_documents(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text", source: str = "source", lang: str = "lang") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): equal runs of the curve through source, language and size.

    Shards' row counts differ by one at most; slots count from 0 in curve order.
    A null text has size 16 and checksum 0. With fewer rows than shards, some
    shards stay empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(body) + 16).cast("long").alias("size"), F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"),
        F.col(source).cast("string").alias("source"), F.col(lang).cast("string").alias("lang"))
    ranked = rank_texts(rank_texts(stored(rows, "document-metadata"), "source", "by_source"), "lang", "by_lang")
    placed = number_rows(place_on_curve(ranked, ["by_source", "by_lang", "size"]), ["curve", "text_crc32", "doc_id"])
    shard = F.expr(f"({shards} * (place + 1) - 1) div total")
    return (placed.withColumn("shard", shard.cast("int"))
            .select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.expr(f"(shard * total) div {shards}")).alias("slot")))


def write_shards(docs: DataFrame, shards: int, path: str, doc_id: str = "doc_id", **columns: str) -> None:
    """Write ``docs`` to ``path``, one folder a shard, each sorted along the curve. Ids must be unique."""
    placed = shard_documents(docs, shards, doc_id, **columns).select(F.col("doc_id").alias(doc_id), "shard", "slot")
    docs.join(placed, doc_id).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").drop("slot").write.partitionBy("shard").parquet(path)
