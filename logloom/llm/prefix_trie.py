"""The trie of all conversations' beginnings, built by cutting depths in half.

A node of depth d stands for one distinct sequence of d first turns. Like a van
Emde Boas tree, the trie is cut at half its depth, its upper part and the tries
hanging below it at half of theirs, and so on. Every cut is on the same depths
in all conversations, so all parts of one size are handled together.

On the way down, the turns between two cuts get one name, and a prefix is named
by the few parts that it is made of. On the way up, the parts of one turn come
first: a trie below a cut hands its totals to all nodes of its part above the
cut, which then count as that part's own. Each total passes a number of cuts that
grows with the logarithm of the depth, and no step holds a whole conversation.

Names are 128 bits of hashes, so two different beginnings share one with
negligible chance. Texts are hashed where they are read and never shuffled.
"""

from __future__ import annotations

import functools
import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.storage import stored

#: Turn numbers that are numbered together, and conversation ids that are joined into one text.
BLOCK_BITS = 10
NAME = ["name1", "name2"]


def turn_keys(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, key1, key2, chars): each turn's role and text as a key of 128 bits, and the text's code points.

    A null role or text counts as an empty one.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.xxhash64(F.length(role), role, text).alias("key1"), F.xxhash64(text, F.length(role), role).alias("key2"),
        F.length(text).cast("long").alias("chars"))


def number_turns(keys: DataFrame) -> DataFrame:
    """``keys`` with ``place``, gapless from 0 in each conversation, by turn with null first.

    Turns are numbered in blocks, so one very long conversation is shared out.
    """
    keys = keys.withColumn("block", F.coalesce(F.shiftright("turn", BLOCK_BITS), F.lit(-(1 << 62))))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = keys.groupBy("conv_id", "block").agg(F.count("*").alias("n"))
    starts = sizes.select("conv_id", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    own = F.row_number().over(Window.partitionBy("conv_id", "block").orderBy("turn", "key1", "key2")) - 1
    numbered = keys.withColumn("place", own.cast("long")).join(starts, ["conv_id", "block"])
    return numbered.withColumn("place", F.col("place") + F.col("start")).drop("block", "start")


def name_prefixes(numbered: DataFrame, longest: int) -> DataFrame:
    """(conv_id, depth, name1, name2, chars): the name of each conversation's first ``depth`` turns, for every depth.

    ``chars`` is that of the last of these turns. A part of size 2**k begins at a
    multiple of 2 * 2**k, so each prefix is made of one part for each bit of its depth.
    """
    levels = F.filter(F.sequence(F.lit(0), F.lit(longest.bit_length() - 1)), lambda k: F.expr("place").bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), k)) == 0)
    turns = numbered.select("*", F.explode(levels).alias("level"))
    size = F.expr("shiftleft(1L, level)")
    part = turns.withColumn("end", F.expr("shiftleft(shiftright(place, level) + 1, level)"))
    parts = (part.groupBy("conv_id", "level", "end")
             .agg(F.bit_xor(F.xxhash64("place", "key1", "key2")).alias("hash1"), F.bit_xor(F.xxhash64("key2", "key1", "place")).alias("hash2"),
                  F.max(F.when(F.col("place") == F.col("end") - 1, F.col("chars"))).alias("chars"), F.count("*").alias("n"))
             .where(F.col("n") == size))
    used = parts.select("*", F.explode(F.sequence("end", F.least(F.col("end") + size - 1, F.lit(longest)))).alias("depth"))
    return (used.groupBy("conv_id", "depth")
            .agg(F.bit_xor(F.xxhash64("end", "hash1", "hash2")).alias("name1"), F.bit_xor(F.xxhash64("hash2", "hash1", "end")).alias("name2"),
                 F.max(F.when(F.col("depth") == F.col("end"), F.col("chars"))).alias("chars"), F.count("*").alias("n"))
             .where(F.col("n") == F.bit_count("depth")).drop("n"))


def link_parts(nodes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """(name1, name2, level, above1, above2, is_parent): each node with all nodes above it in the part that its cut ends.

    A node whose depth is an odd multiple of 2**level is cut off from the 2**level
    nodes above it. The root has the name (0, 0).
    """
    cut = nodes.where("depth > 0").withColumn("level", F.expr("bit_count((depth & -depth) - 1)"))
    above = cut.select(*NAME, "level", "conv_id", "depth", F.explode(F.expr("sequence(depth - shiftleft(1L, level), depth - 1)")).alias("place"))
    known = prefixes.select("conv_id", F.col("depth").alias("place"), F.col("name1").alias("above1"), F.col("name2").alias("above2"))
    return above.join(known, ["conv_id", "place"], "left").select(
        *NAME, "level", F.coalesce("above1", F.lit(0)).alias("above1"), F.coalesce("above2", F.lit(0)).alias("above2"),
        (F.col("place") == F.col("depth") - 1).alias("is_parent"))


def graft_totals(amounts: DataFrame, links: DataFrame, levels: int) -> DataFrame:
    """``amounts`` (name1, name2, leaves, saved) summed over each node's subtree."""
    sums = [F.sum(c).alias(c) for c in ("leaves", "saved")]
    known = [amounts]
    for level in range(levels):
        below = functools.reduce(DataFrame.union, known)
        gained = links.where(F.col("level") == level).join(below, NAME).groupBy("above1", "above2").agg(*sums)
        known.append(stored(gained.toDF(*amounts.columns), "grafted-totals"))
    return functools.reduce(DataFrame.union, known).groupBy(*NAME).agg(*sums)


def digest_ends(ends: DataFrame) -> DataFrame:
    """(name1, name2, ends_sha256): the digest of the ids of all conversations that end at a node.

    Ids are sorted and joined in blocks first. A digest reads its text in order,
    so the blocks of a node then pass through one task, one after the other.
    """
    def run(batches):
        name, state = None, None
        for batch in batches:
            done = []
            for *here, text in zip(*(column.to_pylist() for column in (batch.column(0), batch.column(1), batch.column(3)))):
                if here == name:
                    state.update(b",")
                else:
                    if name:
                        done.append((*name, state.hexdigest()))
                    name, state = here, hashlib.sha256()
                state.update(text.encode())
            yield _digests(done)
        yield _digests([(*name, state.hexdigest())] if name else [])

    block = F.shiftright("conv_id", BLOCK_BITS).alias("block")
    texts = ends.groupBy(*NAME, block).agg(F.array_join(F.sort_array(F.collect_set("conv_id")).cast("array<string>"), ",").alias("ids"))
    return texts.repartition(*NAME).sortWithinPartitions(*NAME, "block").mapInArrow(run, "name1 long, name2 long, ends_sha256 string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], [*NAME, "ends_sha256"])


def prefix_trie(keys: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation.

    ``keys`` are turns as ``turn_keys`` gives them; ``conversations`` (conv_id)
    also names those without turns, which belong to the root only. A node has

    * depth, its number of turns, and conv_id, the smallest conversation that begins so,
    * parent_conv_id, the same of its parent (null for the root),
    * n_convs, the conversations that begin so, and n_children,
    * n_leaves, the nodes without children in its subtree, itself included,
    * saved_tokens, the code points that storing each turn of the subtree once saves,
    * ends_sha256, the digest of the ids of conversations that end here, ascending and joined by commas.

    Null ids are left out. Without conversations there is no node.
    """
    numbered = stored(number_turns(keys.where("conv_id is not null")), "numbered-turns")
    ids = numbered.select("conv_id") if conversations is None else conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").union(numbered.select("conv_id"))
    longest = (numbered.agg(F.max("place")).first()[0] or 0) + 1
    prefixes = stored(name_prefixes(numbered, longest), "prefixes")

    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", *NAME)).alias("last"))
    ends = ids.distinct().join(last, "conv_id", "left").select("conv_id", *(F.coalesce(f"last.{c}", F.lit(0)).alias(c) for c in NAME))
    ends = stored(ends, "conversation-ends")
    root = (ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
            .select(F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("name1"), F.lit(0).cast("long").alias("name2"), "conv_id", "n_convs", F.lit(0).cast("long").alias("chars")))
    inner = prefixes.groupBy("depth", *NAME).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"))
    nodes = stored(inner.union(root), "trie-nodes")

    links = stored(link_parts(nodes, prefixes), "trie-links")
    parents = links.where("is_parent")
    children = parents.groupBy(F.col("above1").alias("name1"), F.col("above2").alias("name2")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, NAME, "left").fillna(0, ["n_children"]), "counted-nodes")
    own = nodes.select(*NAME, (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    totals = graft_totals(own, links, longest.bit_length())

    above = nodes.select(F.col("name1").alias("above1"), F.col("name2").alias("above2"), F.col("conv_id").alias("parent_conv_id"))
    parent = parents.select(*NAME, "above1", "above2").join(above, ["above1", "above2"]).select(*NAME, "parent_conv_id")
    return (nodes.join(totals, NAME).join(parent, NAME, "left").join(digest_ends(ends), NAME, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
