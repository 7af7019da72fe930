"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from logloom.llm import queries, shingle_join
from logloom.llm.components import connected_components


def plain_components(texts: dict) -> dict:
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    having = collections.defaultdict(list)
    for i, own in sets.items():
        for shingle in own:
            having[shingle].append(i)
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, own in sets.items():
        for j, shared in collections.Counter(j for shingle in own for j in having[shingle] if j < i).items():
            if 100 * shared >= 75 * (len(own) + len(sets[j]) - shared):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def components_of(frame) -> dict:
    return {r.doc_id: (r.n_shingles, r.component_id) for r in frame.collect()}


def edited(words: list, n: int, rng: random.Random) -> list:
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


@pytest.mark.parametrize("passage", [0, 60])
def test_edited_copies_around_the_threshold(spark, passage):
    """Made-up texts of 3 to 3,000 words, each with copies that differ more and more."""
    rng = random.Random(passage)
    shared = [f"common{i}" for i in range(passage)]
    texts = {}
    for size in (3, 5, 6, 9, 20, 45, 90, 130, 400, 3000):
        base = [f"w{rng.randrange(5000)}" for _ in range(size)]
        for edits in (0, 0, *(max(1, size * share // 1000) for share in (5, 20, 25, 30, 35, 40, 60))):
            texts[len(texts) * 7 % 1009] = " ".join(edited(base, edits, rng) + shared)
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    assert components_of(shingle_join.near_duplicates(frame)) == plain_components(texts)


def test_families_linked_only_by_their_templates(spark):
    """Made-up texts: two similar templates, each with many closer copies that are too far from the other family."""
    rng = random.Random(3)
    one = [f"w{i}" for i in range(400)]
    two = one[:350] + [f"v{i}" for i in range(50)]
    texts = {100: " ".join(one), 101: " ".join(two)}
    for i in range(40):
        words = list((one, two)[i % 2])
        for place in rng.sample(range(0, 340, 5), 4):
            words[place] = f"new{rng.randrange(10**6)}"
        texts[i] = " ".join(words)
    want = plain_components(texts)
    assert {component for _, component in want.values()} == {0}
    assert len({component for _, component in plain_components({i: t for i, t in texts.items() if i < 100}).values()}) == 2
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert components_of(shingle_join.near_duplicates(frame)) == want


def test_texts_with_a_common_passage_hardly_share_signatures(spark):
    """Made-up texts of 60 words, a quarter of which is the same in all; two are near copies of others."""
    rng = random.Random(8)
    common = [f"common{i}" for i in range(15)]
    texts = {i: " ".join(common + [f"w{rng.randrange(10**6)}" for _ in range(45)]) for i in range(200)}
    texts |= {200 + i: texts[i] + " end" for i in range(2)}
    sets = shingle_join.describe_sets(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 0.75)
    groups = shingle_join.sign_sets(sets, 0.75).groupBy("signature").agg(F.collect_set("node").alias("nodes")).where("size(nodes) > 1")
    found = {node for r in groups.collect() for node in r.nodes}
    assert {0, 1, 200, 201} <= found and len(found) < 30


def test_common_passage_makes_no_large_group(spark, monkeypatch):
    """Made-up texts with one passage in common: short ones aren't signed by it, longer ones aren't compared for it."""
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 10)
    groups, signed, nearest, sign = [], [], shingle_join.nearest_candidates, shingle_join.sign_sets

    def watch_groups(members, *rest):
        groups.extend(r["count"] for r in members.groupBy("signature", "block", "seek_block").count().collect())
        return nearest(members, *rest)

    def watch_signatures(sets, similarity):
        out = sign(sets, similarity)
        signed.append(out.join(sets.where("n_shingles < 18").select("doc_id"), F.col("node") == F.col("doc_id")).groupBy("signature").count().agg(F.max("count")).first()[0])
        return out

    monkeypatch.setattr(shingle_join, "nearest_candidates", watch_groups)
    monkeypatch.setattr(shingle_join, "sign_sets", watch_signatures)
    rng = random.Random(5)
    common = [f"common{i}" for i in range(60)]
    texts = {i: " ".join(common[:10] + [f"w{rng.randrange(10**6)}" for _ in range(10)]) for i in range(60)}
    texts |= {100 + i: " ".join(common + [f"w{rng.randrange(10**6)}" for _ in range(40)]) for i in range(120)}
    texts |= {300 + i: " ".join(edited(texts[i * 10].split(), 1, rng)) for i in range(6)}
    texts |= {400 + i: " ".join(edited(texts[100 + i * 5].split(), 2, rng)) for i in range(20)}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert components_of(shingle_join.near_duplicates(frame)) == plain_components(texts)
    assert signed[0] < 10 and max(groups, default=0) < 10


def test_copies_around_the_threshold_are_dealt_out_once(spark, monkeypatch):
    """Made-up texts: copies of one template, many of them just too far from it, share up to 60 signatures."""
    dealt, deal = [], shingle_join.deal_blocks

    def watch(members):
        out = deal(members)
        dealt.append(out.count())
        return out

    monkeypatch.setattr(shingle_join, "deal_blocks", watch)
    rng = random.Random(11)
    base = [f"w{i}" for i in range(150)]
    texts = {i: " ".join(edited(base, rng.randrange(1, 9), rng)) for i in range(300)}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    want = plain_components(texts)
    assert 20 < len({component for _, component in want.values()})
    assert components_of(shingle_join.near_duplicates(frame)) == want
    assert sum(dealt) < 5 * len(texts)


def test_sketches_that_differ_in_the_sign_bit(spark):
    """Two sets whose sketches differ in two bits, the sign of a number among them."""
    rows = [(1, 0, 0, seeks, node, node, 100, [first] + [0] * 31) for node, first, seeks in ((1, 0, False), (2, 1 - 2**63, False), (2, 1 - 2**63, True))]
    members = spark.createDataFrame(rows, "signature long, block long, seek_block long, seeks boolean, node long, component long, n_shingles long, sketch array<long>")
    assert [tuple(r) for r in shingle_join.nearest_candidates(members, 0.75, None).collect()] == [(2, 1, 0)]


def test_odd_rows(spark):
    rows = [(5, None, 1), (4, "", 1), (9, " \n", 1), (8, "One two", 1), (7, "one\ttwo", 1), (None, "one two", 1), (3, "two one", 1), (2, "ONE TWO É", 1), (1, "one two é", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, node int")
    got = components_of(shingle_join.near_duplicates(frame))
    assert got == {5: (0, 5), 4: (0, 4), 9: (0, 9), 8: (1, 7), 7: (1, 7), None: (1, None), 3: (1, 3), 2: (1, 2), 1: (1, 1)}
    assert shingle_join.near_duplicates(frame.limit(0)).count() == 0


def test_repeated_id_with_a_null_text(spark):
    """Made-up texts: the row without text has no shingles, and the others are compared as ever."""
    base = [f"w{i}" for i in range(80)]
    rows = [(1, None), (1, " ".join(base)), (2, " ".join(base + ["end"])), (3, " ".join(["start"] + base)), (3, None), (4, "alone")]
    got = shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == [(1, 0, 1), (1, 76, 1), (2, 77, 1), (3, 0, 3), (3, 77, 1), (4, 1, 4)]


def test_whole_table(spark, odd):
    texts = {r.doc_id: r.text for r in queries.read_documents(spark, odd).collect()}
    assert components_of(queries.near_duplicate_documents(spark, odd)) == plain_components(texts)


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    star = [(100, i) for i in range(101, 140)]
    edges = spark.createDataFrame([*chain, *star, (200, 200), (7, 3), (7, 3)], "a long, b long")
    got = dict(connected_components(edges).collect())
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 140)}, 200: 200}
