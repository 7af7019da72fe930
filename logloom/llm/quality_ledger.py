"""Quality rules as a ledger: measure once, store failure bits, decide by policy.

Every rule is evaluated once for every document. The ledger keeps the
measurements and one bit for each failed rule, so a new policy, or the question
what a rule costs, needs no second pass over the texts.

A null or empty text has zero measurements and fails ``few_words``. Repeated
rows are judged alike, each by itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from logloom.llm.frames import free_name, with_text_results
from logloom.llm.textbytes import SEPARATOR, find_words, mix, slices, span_hashes, window_hashes

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_letters", "n_exclamations", "n_echoed_words")
MEASURE_TYPE = StructType([StructField(m, LongType()) for m in MEASURES])

#: Rule name and failure condition, in bit order. Append new rules; never reorder.
RULES: tuple[tuple[str, str], ...] = (
    ("few_words", "n_words < 10"),
    ("repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    ("many_symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "n_lines >= 4 and 2 * n_dup_lines > n_lines"),
    ("odd_word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
    ("mostly_capitals", "n_letters >= 40 and 2 * n_capitals > n_letters"),
    ("many_exclamations", "3 * n_exclamations > n_words"),
    ("echoed_words", "5 * n_echoed_words > n_words"),
)
#: The rules that reject a document, by policy version.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_passages"),
    "v1": ("few_words", "repeated_passages", "many_symbols", "repeated_lines", "odd_word_length"),
    "v2": tuple(name for name, _ in RULES),
}
REPEAT_WINDOW = 5

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITAL = np.isin(np.arange(256), np.arange(65, 91))
_LETTER = _CAPITAL | np.isin(np.arange(256), np.arange(97, 123))
_CHARACTER = ~SEPARATOR & ((np.arange(256) & 0xC0) != 0x80)
_LINE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """The values that occur more than once, in order."""
    ordered = np.sort(keys)
    return np.unique(ordered[1:][ordered[1:] == ordered[:-1]])


def _members(keys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(keys), bool)
    return ordered[np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)] == keys


def measure(texts: pa.Array) -> pa.Array:
    """The measurements of each text, as an Arrow struct array."""
    parts = []
    for part in slices(texts):
        n, (starts, ends, rows) = part.last - part.first, find_words(part)
        own = np.repeat(np.arange(n), np.diff(rows))

        def count(flags, bounds=part.bounds):
            total = np.zeros(len(flags) + 1, np.int64)
            np.cumsum(flags, out=total[1:])
            return np.diff(total[bounds])

        words = span_hashes(part.data, starts, ends)
        echoed = np.zeros(len(words), bool)
        echoed[1:] = (words[1:] == words[:-1]) & (own[1:] == own[:-1])
        windows = mix(window_hashes(words, REPEAT_WINDOW) + own[:max(0, len(own) - REPEAT_WINDOW + 1)].astype(np.uint64))
        whole = own[REPEAT_WINDOW - 1:] == own[:len(windows)]
        found = np.flatnonzero(whole)[_members(windows[whole], _repeated(windows[whole]))]
        cover = np.zeros(len(starts) + 1, np.int64)
        np.add.at(cover, found, 1)
        np.add.at(cover, found + REPEAT_WINDOW, -1)

        cuts = np.union1d(np.flatnonzero(part.data == 10) + 1, part.bounds)
        begins, stops = cuts[:-1], cuts[1:].copy()
        stops -= part.data[stops - 1] == 10
        worded = np.searchsorted(starts, stops) > np.searchsorted(starts, begins)
        begins, stops = begins[worded], stops[worded]
        line_row = np.searchsorted(part.bounds, begins, "right") - 1
        lines = mix(span_hashes(part.data, begins, stops, _LINE_VALUES) + line_row.astype(np.uint64))
        again = np.ones(len(lines), bool)
        again[np.unique(lines, return_index=True)[1]] = False
        parts.append(np.stack([
            np.diff(rows), count(_CHARACTER[part.data]), count(_SYMBOL[part.data]),
            np.bincount(line_row[again], minlength=n), count(np.cumsum(cover[:-1]) > 0, rows),
            np.bincount(line_row, minlength=n), count(_CAPITAL[part.data]), count(_LETTER[part.data]), count(part.data == 33), count(echoed, rows),
        ]))
    values = np.concatenate(parts, axis=1) if parts else np.zeros((len(MEASURES), 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(v.astype(np.int64)) for v in values], list(MEASURES))


def policy_mask(version: str) -> int:
    """The bits of the rules by which policy ``version`` rejects."""
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in POLICIES[version])


def rejects(failures: Column, version: str) -> Column:
    return failures.bitwiseAND(F.lit(policy_mask(version)).cast("long")) != 0


def with_ledger(docs: DataFrame, text: str = "text", name: str = "ledger") -> DataFrame:
    """``docs`` with a struct column ``name``: every measurement, and ``failures`` with one bit a rule.

    All columns of ``docs`` stay as they are; ``name`` must not be one of them.
    """
    measured = with_text_results(docs, text, measure, MEASURE_TYPE, name)
    bits = F.lit(0).cast("long")
    for i, (_, condition) in enumerate(RULES):
        held = F.expr(" ".join(f"`{name}`.{w}" if w in MEASURES else w for w in condition.split()))
        bits = bits.bitwiseOR(F.when(held, F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long")))
    return measured.withColumn(name, F.col(f"`{name}`").withField("failures", bits))


def keep_good(docs: DataFrame, version: str = "v2", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that policy ``version`` doesn't reject, with their own columns."""
    name = free_name(docs, "ledger")
    return with_ledger(docs, text, name).where(~rejects(F.col(f"`{name}`.failures"), version)).drop(name)


def ablation(ledger: DataFrame, version: str, failures: str = "failures") -> DataFrame:
    """What each rule of a policy costs: documents failing it, and those that no other rule rejects.

    Documents are first counted by their failure bits, so only as many rows as
    there are combinations of failures are looked at for each rule.
    """
    mask = policy_mask(version)
    counts = ledger.groupBy((F.col(failures).bitwiseAND(F.lit(mask).cast("long"))).alias("bits")).count()
    rules = [F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit")) for i, (name, _) in enumerate(RULES) if mask >> i & 1]
    return (counts.select("bits", "count", F.explode(F.array(*rules)).alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_failed_alone")))
