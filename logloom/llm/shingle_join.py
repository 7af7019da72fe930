"""Near-duplicate groups by a Jaccard join over word shingles.

Candidates come from signatures of several minimum hashes each. Two sets share
one minimum hash with a chance equal to their similarity, so a signature of
six is hardly ever shared by texts that only have a passage in common. There are
so many signatures that two sets of the least accepted similarity share none
with a chance below 1e-10, which is of the order of hash collisions.

Every candidate pair is then settled on the whole texts by exact counts, unless
a sketch of both sets shows that they differ too much. Within a signature's
members the smallest one is tried first. Where this leaves members in different
components, their shingles are counted that other components hold as well. A set
needs many of these to be similar to a set outside its own component, so a
passage that very many texts have in common is no reason to compare them. The
few sets that have enough are compared with all those that share one of their
rarest such shingles, nearest sketches first, until no candidate is left. They
are dealt into blocks for that, so many of them make many tasks.

A null or empty text has no shingles and is alone. Copies share one class and
need no candidates. Other columns are not read.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.components import connected_components
from logloom.llm.storage import stored
from logloom.llm.textbytes import FOLDED_BYTE_VALUES, find_words, mix, slices, span_hashes, window_hashes

SHINGLE_WORDS = 5
SKETCH_BITS = 2048
#: The highest chance that two sets of the least accepted similarity share no signature.
MISSED = 1e-10
#: About how likely two such sets share a given signature; lower values make more signatures of more hashes.
SHARED = 0.18
#: Shingles whose minimum hashes are taken at once, about; they should fit into a processor's cache.
CHUNK_SHINGLES = 1 << 16


def shingle_sets(texts: pa.Array):
    """The sorted distinct shingle hashes of each text, A-Z taken as a-z."""
    for part in slices(texts):
        words = find_words(part)
        hashes = span_hashes(part.data, words.starts, words.ends, FOLDED_BYTE_VALUES)
        windows = window_hashes(hashes, SHINGLE_WORDS)
        for first, last in zip(words.rows[:-1], words.rows[1:]):
            if last - first >= SHINGLE_WORDS:
                yield np.unique(windows[first:last - SHINGLE_WORDS + 1])
            elif last > first:
                yield mix(window_hashes(hashes[first:last], last - first) + np.uint64(last - first))
            else:
                yield np.zeros(0, np.uint64)


def signature_shape(similarity: float) -> tuple[int, int]:
    """How many signatures a set has, and how many minimum hashes each of them covers."""
    similarity = min(similarity, 0.99)
    hashes = min(16, max(1, round(math.log(SHARED) / math.log(similarity))))
    return math.ceil(math.log(MISSED) / math.log1p(-similarity**hashes)), hashes


def min_hash_signatures(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """The signatures of each of ``sets``, none of which is empty, as rows."""
    count, hashes = signature_shape(similarity)
    factors = (mix(np.arange(1, count * hashes + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    shingles = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    hashed, signatures = np.empty_like(shingles), np.empty((count, len(sets)), np.uint64)
    for i, own in enumerate(factors.reshape(count, hashes)):
        signature = np.full(len(sets), i, np.uint64)
        for factor in own:
            signature = mix(signature + np.minimum.reduceat(np.multiply(shingles, factor, out=hashed), starts))
        signatures[i] = signature
    return signatures.T


def _chunks(sets):
    """Lists of consecutive ``sets`` with about ``CHUNK_SHINGLES`` shingles each."""
    chunk, size = [], 0
    for one in sets:
        chunk.append(one)
        size += len(one)
        if size >= CHUNK_SHINGLES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _differences(similarity: float, total):
    """The most by which two similar sets can differ, of ``total`` shingles in both."""
    return total * (1 - similarity) / (1 + similarity)


def describe_sets(docs: DataFrame, similarity: float) -> DataFrame:
    """For each document: set size, a fingerprint of the set, its signatures, and a sketch.

    The sketch holds the parity of the number of shingles that fall on each bit.
    """
    def run(batches):
        for batch in batches:
            sizes, prints, signatures, sketches = [], [], [], []
            for chunk in _chunks(shingle_sets(batch.column(1))):
                filled = [shingles for shingles in chunk if len(shingles)]
                signed = iter(min_hash_signatures(filled, similarity) if filled else ())
                for shingles in chunk:
                    mixed = mix(shingles)
                    sizes.append(len(shingles))
                    prints.append([int(x) for x in (shingles.sum(dtype=np.uint64), mixed.sum(dtype=np.uint64))])
                    signatures.append(next(signed) if len(shingles) else np.zeros(0, np.uint64))
                    parity = np.bincount((mixed >> np.uint64(53)).astype(np.int64), minlength=SKETCH_BITS) & 1
                    sketches.append(np.packbits(parity.astype(np.uint8)).view(np.int64))
            both = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(both[:, 0]), pa.array(both[:, 1]), _lists(signatures), _lists(sketches)],
                ["doc_id", "n_shingles", "print1", "print2", "signatures", "sketch"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, print1 long, print2 long, signatures array<long>, sketch array<long>")


def _lists(parts: list[np.ndarray]) -> pa.Array:
    bounds = pa.array(np.cumsum([0, *map(len, parts)]), pa.int32())
    return pa.ListArray.from_arrays(bounds, pa.array(np.concatenate([np.zeros(0, np.int64), *(p.view(np.int64) for p in parts)])))


def sign_sets(sets: DataFrame, similarity: float) -> DataFrame:
    """(node, size, signature) of ``sets``, which :func:`describe_sets` made for ``similarity``."""
    return sets.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"), F.explode("signatures").alias("signature"))


def confirm_links(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of ``pairs`` whose whole shingle sets are similar enough."""
    def run(batches):
        last_text, last_set = None, None
        for batch in batches:
            keep = []
            ends = batch.column(3)
            for i, one in enumerate(shingle_sets(batch.column(2))):
                text = ends[i].as_py()
                if text != last_text:
                    last_text, last_set = text, next(shingle_sets(pa.array([text], pa.string())))
                both = np.concatenate([one, last_set])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(shared >= similarity * (len(both) - shared) - 1e-9)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    nodes = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "paired-documents")
    if nodes.isEmpty():
        return pairs
    docs = stored(docs.where("text is not null").join(nodes, "doc_id", "left_semi"), "paired-texts")
    texts = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    others = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(texts, "a").join(others, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def allowed_distance(total, similarity: float, power, root, least):
    """The most sketch bits in which two similar sets of ``total`` shingles in both can differ.

    That is never more than the shingles in which they differ. For large sets,
    where shingles meet on the same bits, it is also less than 7 standard
    deviations above the mean. ``power``, ``root`` and ``least`` are those of
    numpy or of Spark, so that both take the same bound.
    """
    most, m = _differences(similarity, total), SKETCH_BITS
    one, two = power(1 - 2 / m, most), power(1 - 4 / m, most)
    variance = m / 4 * (1 - one * one) + m * (m - 1) / 4 * (two - one * one)
    return least(most + 1e-6, m / 2 * (1 - one) + 7 * root(variance + 1e-6))


def possible_stars(star: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """The pairs (node, hub) of ``star`` that sizes and sketches allow, as (a, b)."""
    one = sketches.select("node", F.col("n_shingles").alias("n_a"), F.col("sketch").alias("sketch_a"))
    two = sketches.select(F.col("node").alias("hub"), F.col("n_shingles").alias("n_b"), F.col("sketch").alias("sketch_b"))
    distance = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda t, x: t + x)
    most = allowed_distance(F.col("n_a") + F.col("n_b"), similarity, lambda base, x: F.pow(F.lit(base), x), F.sqrt, F.least)
    sizes = F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b")
    return star.join(one, "node").join(two, "hub").where(sizes & (distance <= most)).select(F.col("node").alias("a"), F.col("hub").alias("b"))


#: Members of a signature that one task compares with as many others, about.
BLOCK_SETS = 2048


def deal_blocks(members: DataFrame) -> DataFrame:
    """``members`` (signature, node, component) as groups (signature, block, seek_block) of bounded size.

    All members are dealt into blocks, and so are the seekers, which are those
    outside the signature's commonest component. Each block meets each block of
    seekers in one group; ``seeks`` tells the two apart.
    """
    counts = members.groupBy("signature", "component").agg(F.count("*").alias("n"))
    sizes = counts.groupBy("signature").agg(F.sum("n").alias("all"), F.max(F.struct("n", "component")).alias("most"))
    blocks = lambda n: F.ceil(n / BLOCK_SETS).cast("long")
    sizes = stored(sizes.select("signature", F.col("most.component").alias("commonest"), blocks(F.col("all")).alias("blocks"),
                                blocks(F.col("all") - F.col("most.n")).alias("seek_blocks")), "block-counts")
    sized = members.join(sizes, "signature")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n))
    held = sized.select("signature", own("blocks").alias("block"), every("seek_blocks").alias("seek_block"), F.lit(False).alias("seeks"), "node", "component")
    seekers = sized.where("component <> commonest").select(
        "signature", every("blocks").alias("block"), own("seek_blocks").alias("seek_block"), F.lit(True).alias("seeks"), "node", "component")
    return held.union(seekers)


def nearest_candidates(members: DataFrame, similarity: float, last: int | None) -> DataFrame:
    """Pairs (a, b, rank) of different components under one signature that the sketches allow.

    ``members`` are dealt blocks with n_shingles and sketch. In each block, a
    seeker's possible partners in other components are ranked by sketch distance,
    and those below rank ``last`` (all if None) are returned. A pair found more
    than once has its highest rank, so a node with partners left always shows
    a pair of rank ``last`` - 1. Nodes of a signature's commonest component need
    not look for partners: the others do.
    """
    def run(table):
        table = table.sort_by("node")
        node, component, n, seeks = (table.column(k).to_numpy() for k in ("node", "component", "n_shingles", "seeks"))
        # Unsigned, since numpy counts the bits of a negative number's absolute value.
        sketch = table.column("sketch").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(node), -1)
        seekers, held = np.flatnonzero(seeks), np.flatnonzero(~seeks)
        others, sizes, names = sketch[held], n[held], component[held]
        found = [np.zeros((3, 0), np.int64)]
        step = max(1, (1 << 22) // max(1, others.size))
        for rows in (seekers[i:i + step] for i in range(0, len(seekers), step)):
            distance = np.bitwise_count(sketch[rows, None] ^ others[None]).sum(axis=2, dtype=np.int64)
            most = allowed_distance(n[rows, None] + sizes[None], similarity, np.power, np.sqrt, np.minimum)
            possible = (distance <= most) & (component[rows, None] != names[None])
            possible &= np.minimum(n[rows, None], sizes[None]) >= similarity * np.maximum(n[rows, None], sizes[None])
            ranked = np.argsort(np.where(possible, distance, SKETCH_BITS + 1), axis=1, kind="stable")[:, :last]
            i, rank = np.nonzero(np.take_along_axis(possible, ranked, 1))
            a, b = node[rows[i]], node[held[ranked[i, rank]]]
            found.append(np.stack([np.maximum(a, b), np.minimum(a, b), rank]))
        a, b, rank = np.concatenate(found, axis=1)
        return pa.table({"a": a, "b": b, "rank": rank})

    return members.groupBy("signature", "block", "seek_block").applyInArrow(run, "a long, b long, rank long").groupBy("a", "b").agg(F.max("rank").alias("rank"))


def open_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """(node, component, size, least): the sets that share a signature with one of another component.

    ``least`` is the size of the smallest set under these signatures. Of two sets
    alone under a signature, one is the hub that the other was compared with.
    """
    labelled = label(members, components).withColumn("least", F.min("size").over(Window.partitionBy("signature")))
    return _spread(labelled, "signature").where("n > 2").groupBy("node", "component").agg(F.min("size").alias("size"), F.min("least").alias("least"))


def label(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """``nodes`` with their component, which is the node itself if ``components`` has none."""
    known = components.withColumnRenamed("component", "known")
    return nodes.join(known, "node", "left").withColumn("component", F.coalesce("known", "node")).drop("known")


def _spread(rows: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` occurs in more than one component, with the number ``n`` of all rows of that key."""
    same = Window.partitionBy(key)
    return (rows.withColumns({"n": F.count("*").over(same), "low": F.min("component").over(same), "high": F.max("component").over(same)})
            .where("low < high").drop("low", "high"))


def shingles_of(members: DataFrame, docs: DataFrame) -> DataFrame:
    """(node, shingles): the whole shingle sets of ``members``."""
    def run(batches):
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                yield pa.RecordBatch.from_arrays([part.column(0), _lists(list(shingle_sets(part.column(1))))], ["node", "shingles"])

    nodes = members.select(F.col("node").alias("doc_id"))
    return docs.where("text is not null").join(nodes, "doc_id", "left_semi").select("doc_id", "text").mapInArrow(run, "node long, shingles array<long>")


def reaching_members(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The ``members`` that can be similar to one of another component, with ``reach``, the size of the largest such set.

    Two sets of different components have only such shingles in common as
    members of more than one component hold, so fewer members mean lower reaches.
    """
    each = sets.join(members, "node").select("node", "component", F.explode("shingles").alias("shingle"))
    shared = _spread(each, "shingle").groupBy("node").agg(F.count("*").alias("shared"))
    reach = F.col("shared") * (1 + 1 / similarity) - F.col("size") + 1e-6
    return members.join(shared, "node").withColumn("reach", reach).drop("shared").where("reach >= least")


def possible_members(members: DataFrame) -> DataFrame:
    """The ``members`` (signature, node, component, size, reach) that can be similar to one of another component under their signature.

    Each must reach the smallest set of its signature. Those of the signature's
    commonest component must also reach one of the others, and be reached.
    """
    same = Window.partitionBy("signature")
    near = (members.withColumn("least", F.min("size").over(same)).where("reach >= least")
            .withColumn("n", F.count("*").over(Window.partitionBy("signature", "component")))
            .withColumn("commonest", F.max(F.struct("n", "component")).over(same)["component"]))
    other = lambda name: F.when(F.col("component") != F.col("commonest"), F.col(name))
    left = (near.withColumns({"smallest": F.min(other("size")).over(same), "furthest": F.max(other("reach")).over(same)})
            .where("component <> commonest or (size <= furthest and reach >= smallest)"))
    return _spread(left.select("signature", "node", "component"), "signature").drop("n")


def merge_same_groups(members: DataFrame) -> DataFrame:
    """(signature, node, component) of ``members``, with one signature in place of all those that have the same members."""
    same = Window.partitionBy("signature")
    group = F.xxhash64(F.count("*").over(same), F.bit_xor(F.xxhash64("node")).over(same))
    return members.select(group.alias("signature"), "node", "component").distinct()


def rarest_shared(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """(signature, node, component, size, reach): ``members`` signed anew, by the rarest shingles that they share with other components.

    A set has so many shingles in common with any similar one that the rarest of
    them is among the first few of both, in an order that is the same for all.
    This takes the place of the many signatures that similar sets have in common.
    """
    needed = F.ceil((F.col("size") + F.col("least")) * similarity / (1 + similarity) - 1e-9)
    each = sets.join(members, "node").select("node", "component", "size", "reach", needed.alias("needed"), F.explode("shingles").alias("shingle"))
    # Counted from the commonest: a similar set shares this many at least, so the rarest one has as many from it on.
    order = Window.partitionBy("node").orderBy(F.desc("n"), F.desc("shingle"))
    return (_spread(each, "shingle").withColumn("place", F.row_number().over(order)).where("place >= needed")
            .select(F.col("shingle").alias("signature"), "node", "component", "size", "reach").distinct())


#: Possible partners that each set tries before all the others.
NEAREST = 8


def near_duplicates(docs: DataFrame, similarity: float = 0.75, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Documents are linked when the Jaccard similarity of their sets of five-word
    shingles is at least ``similarity``. A component is named by its smallest
    document. Ids are longs and should be unique; a row whose id is null is
    returned with its own size and a null component.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sets = stored(describe_sets(docs, similarity), "shingle-sets")
    prints = ["print1", "print2", "n_shingles"]
    usable = sets.where("n_shingles > 0 and doc_id is not null")
    classes = stored(usable.groupBy(*prints).agg(F.min("doc_id").alias("node")), "distinct-sets")
    copies = stored(usable.select("doc_id", *prints).join(classes, prints).where("doc_id <> node").select("doc_id"), "copies")
    signed = sign_sets(usable.join(copies, "doc_id", "left_anti"), similarity)
    same = Window.partitionBy("signature")
    members = stored(signed.withColumns({"hub": F.min("node").over(same), "other": F.max("node").over(same)})
                     .where("hub < other").select("signature", "node", "size", "hub"), "signature-members")
    nodes = members.select(F.col("node").alias("doc_id")).distinct()
    sketches = stored(usable.select("doc_id", "n_shingles", "sketch").join(nodes, "doc_id", "left_semi").withColumnRenamed("doc_id", "node"), "sketches")

    star = members.where("node <> hub").select("node", "hub").distinct()
    stars = stored(possible_stars(star, sketches, similarity), "possible-stars")
    links = stored(confirm_links(stars, docs, similarity), "links")
    components = stored(connected_components(links), "components")
    tried = stars.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    open_ = stored(open_members(members, components), "open-members")
    whole = stored(shingles_of(open_, docs), "open-sets")
    for last in (NEAREST + 1, None):
        reaching = stored(reaching_members(open_, whole, similarity), "reaching-members")
        groups = stored(merge_same_groups(possible_members(rarest_shared(reaching, whole, similarity))), "candidate-groups")
        if groups.isEmpty():
            break
        pairs = stored(nearest_candidates(deal_blocks(groups).join(sketches, "node"), similarity, last), "candidate-pairs")
        more = stored(confirm_links(pairs.select("a", "b").join(tried, ["a", "b"], "left_anti"), docs, similarity), "links")
        if not more.isEmpty():
            links = links.union(more)
            components = stored(connected_components(links), "components")
        if pairs.where(F.col("rank") >= NEAREST).isEmpty():
            break
        tried = tried.union(pairs.select("a", "b"))
        open_ = label(reaching.drop("component", "reach"), components)

    named = stored(classes.join(components, "node", "left")
                   .select(*prints, F.coalesce("component", "node").alias("component")), "named-sets")
    return (sets.select("doc_id", *prints).join(named, prints, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")))
