"""Secrets in texts, told from copied examples by who owns their occurrences.

Patterns find credentials by their form. What a pattern can't tell is whether a
value is live or an example that everybody copies. So the hash of every found
value is counted over the whole corpus, by distinct repositories and owners.
A value that few owners have, in few repositories, is taken as live; then its
bare occurrences, with no keyword beside them, are secrets as well.

Only Spark expressions are used. Positions are code points, the end exclusive.
A null text is treated as empty. Repeated rows are scanned each by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.frames import free_name
from logloom.llm.storage import stored

_VALUE = "[A-Za-z0-9+/_.=-]"
#: Kind, pattern, group that holds the value, and its least length; in the order of reports.
PATTERNS: tuple[tuple[str, str, int, int], ...] = (
    ("assign", rf"""(?=[pstaPSTA])((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?({_VALUE}+)""", 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]{24,}", 0, 24),
)
#: A value by itself: 16 characters or more with a digit among them.
BARE = ("bare", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+", 0, 16)
KINDS = tuple(kind for kind, *_ in PATTERNS) + ("bare",)
#: A value found with more owners than this is a copied example.
MOST_OWNERS = 2
#: So is one found in more repositories than this, even if they all have one owner.
MOST_REPOSITORIES = 20

_SPAN = "array<struct<start:int,rank:int,end:int,value:string>>"
#: Matches whose positions are summed up in one list, before lists are joined.
_BLOCK = 128


def find_spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """The matches of ``pattern`` from left to right, as structs of start, kind rank, end and value.

    The pieces between matches give the positions: each match starts where the
    pieces and matches before it end. Adding to a list copies it, so matches are
    taken in short blocks, and a text with very many of them doesn't take long.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    pairs = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda m, gap: F.struct(m.alias("m"), F.char_length(gap).alias("gap")))

    def add(state, pair):
        start = state["at"] + pair["gap"]
        end = start + F.char_length(pair["m"])
        value = F.regexp_extract(pair["m"], pattern, group) if group else pair["m"]
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), value.alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def add_block(state, block):
        done = F.aggregate(block, F.struct(state["at"].alias("at"), F.array().cast(_SPAN).alias("spans")), add)
        return F.struct(done["at"].alias("at"), F.concat(state["blocks"], F.array(done["spans"])).alias("blocks"))

    # The pairs are put into an array of their own, so that they are worked out once and not for each block.
    starts = lambda pairs: F.sequence(F.lit(1), F.size(pairs) + 1, F.lit(_BLOCK))
    blocks = F.flatten(F.transform(F.array(pairs), lambda pairs: F.transform(starts(pairs), lambda at: F.slice(pairs, at, _BLOCK))))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("blocks"))
    spans = F.flatten(F.aggregate(blocks, begin, add_block, lambda state: state["blocks"]))
    kept = F.filter(spans, lambda s: F.char_length(s["value"]) >= least)
    return F.when(text.rlike(pattern), kept).otherwise(F.array().cast(_SPAN))


def value_owners(spans: DataFrame) -> DataFrame:
    """(value_hash, n_repositories, n_owners) of (value_hash, repository, owner) rows.

    Rows are reduced to distinct triples first, so that a value copied into very
    many documents reaches its final count as partial counts.
    """
    return (spans.distinct().groupBy("value_hash", "owner").agg(F.count("*").alias("n"))
            .groupBy("value_hash").agg(F.sum("n").alias("n_repositories"), F.count("*").alias("n_owners")))


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """(doc_id, base, spans) for every row: pattern matches, and all secrets with ``live`` set by ownership.

    ``spans`` is sorted by start, then kind, and also holds bare occurrences of
    live values outside the pattern matches. A null owner counts as one owner.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    base = F.concat(*(find_spans(body, *pattern) for pattern in PATTERNS))
    found = stored(docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(owner), F.lit("")).alias("owner"),
        F.col(repository).cast("string").alias("repository"), base.alias("base"), find_spans(body, *BARE).alias("bare"),
    ).withColumn("row", F.monotonically_increasing_id()), "secret-spans")
    candidates = found.where("size(base) + size(bare) > 0")
    each = candidates.select("row", "owner", "repository", F.explode(F.concat("base", F.filter(
        "bare", lambda b: ~F.exists("base", lambda s: (s["start"] < b["end"]) & (b["start"] < s["end"]))))).alias("s"))
    each = stored(each.select("row", "owner", "repository", "s", F.sha2(F.rtrim("s.value", F.lit(".=")), 256).alias("value_hash")), "secret-values")
    known = each.where(F.col("s.rank") < KINDS.index("bare")).select("value_hash").distinct()
    owners = stored(value_owners(each.select("value_hash", "repository", "owner")).join(known, "value_hash"), "secret-owners")
    judged = (each.join(owners, "value_hash", "left")
              .withColumn("live", F.coalesce((F.col("n_owners") <= MOST_OWNERS) & (F.col("n_repositories") <= MOST_REPOSITORIES), F.lit(False)))
              .where(F.col("live") | (F.col("s.rank") < KINDS.index("bare"))))
    spans = judged.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("s.start", "s.rank", "s.end", "live"))).alias("spans"))
    return (found.select("row", "doc_id", "base").join(spans, "row", "left")
            .select("doc_id", F.sort_array("base").alias("base"),
                    F.coalesce("spans", F.array().cast("array<struct<start:int,rank:int,end:int,live:boolean>>")).alias("spans")))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, mask: str = "[secret]", doc_id: str = "doc_id", text: str = "text", owner: str = "source") -> DataFrame:
    """``docs`` with every live secret in ``text`` replaced by ``mask``; copied examples stay.

    Only documents in which a pattern matches are joined with the scan's result;
    the others pass through without a shuffle. Ids should be unique.
    """
    spans = free_name(docs, "secret_spans")
    live = (scan(docs, doc_id, text, owner, doc_id).select(F.col("doc_id").alias(doc_id), F.filter("spans", lambda s: s["live"]).alias(spans))
            .where(F.size(spans) > 0))
    live = stored(live.dropDuplicates([doc_id]), "live-secrets")
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(state, s):
        gap = F.substr(F.col(text), state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        fresh = s["start"] >= state["at"]
        return F.struct(F.greatest(s["end"], state["at"]).alias("at"), F.concat(state["out"], gap, F.when(fresh, mask).otherwise("")).alias("out"))

    masked = F.aggregate(spans, begin, cut, lambda state: F.concat(state["out"], F.substr(F.col(text), state["at"] + 1)))
    matches = F.lit(False)
    for _, pattern, _, _ in (*PATTERNS, BARE):
        matches |= F.coalesce(F.col(text).rlike(pattern), F.lit(False))
    suspects = docs.where(matches).join(live, doc_id, "left")
    suspects = suspects.withColumn(text, F.when(F.col(spans).isNull(), F.col(text)).otherwise(masked)).select(*docs.columns)
    return docs.where(~matches).unionByName(suspects)
