"""Mixing sources to target weights, with a cap on how often a source repeats.

The mix is as large as the corpus. Each source's target is its weight's share,
but never more than ``most_epochs`` times its own size. What a capped source
leaves over goes to the others by weight, until no target is above its cap. This
is filling with water to one level: target = min(cap, level x weight).

A source is repeated whole as often as its target allows. The rest of the target
is filled by documents in the order of a seeded hash of their ids, so a rerun
takes the same ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.frames import free_name
from logloom.llm.storage import stored
from logloom.llm.textbytes import find_words, slices

MOST_EPOCHS = 3
WEIGHTS = (1.0, 2.0, 3.0)
SEED = 11
#: Hash ranges into which a source is cut to find where its partial repetition ends.
CUTS = 4096


def count_words(docs: DataFrame, doc_id: str, text: str, source: str) -> DataFrame:
    """(doc_id, source, size): the number of words of each text, 0 if it is null."""
    def run(batches):
        for batch in batches:
            sizes = [np.diff(find_words(part).rows) for part in slices(batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]))], ["doc_id", "source", "size"])

    return (docs.select(F.col(doc_id).cast("long"), F.col(source).cast("string"), F.col(text))
            .mapInArrow(run, "doc_id long, source string, size long"))


def water_fill(sources: DataFrame, most_epochs: int = MOST_EPOCHS, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """(source, source_size, target) from one row (source, source_size) for each source.

    Sources in code point order, null last, get ``weights`` in turn, repeating.
    The windows without a partition see one row a source.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    sources = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn)).withColumn("cap", most_epochs * F.col("source_size").cast("double"))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    before, everything = by_level.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    levels = sources.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap") * (1 + 1e-12), F.col("level"))
    first_fit = F.max(fits).over(everything)
    return levels.withColumn("target", F.least("cap", F.coalesce(first_fit * F.col("weight"), "cap"))).select("source", "source_size", "target")


def _draw(doc_id: Column, seed: int) -> Column:
    """A number from 0 to 2**62 - 1 that depends on the id and the seed only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 2)


def plan_mix(sizes: DataFrame, most_epochs: int = MOST_EPOCHS, weights: tuple[float, ...] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """One row a source: source_size, target, whole repetitions, and the largest draw repeated once more.

    Sizes are summed by source and hash range first. Only the range in which the
    partial repetition ends is looked at document by document.
    """
    sizes = sizes.withColumn("draw", _draw(F.col("doc_id"), seed)).withColumn("range", F.shiftright("draw", 62 - CUTS.bit_length() + 1))
    ranges = stored(sizes.groupBy("source", "range").agg(F.sum("size").alias("size")), "mix-ranges")
    targets = stored(water_fill(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), most_epochs, weights), "mix-targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    targets = targets.withColumn("whole", whole).withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("range"))
    ends = (ranges.withColumn("so_far", so_far).join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
            .where("so_far > rest and so_far - size <= rest")
            .select(F.col("source").alias("s"), "range", (F.col("rest") - F.col("so_far") + F.col("size")).alias("left")))
    last = sizes.join(stored(ends, "mix-ends").withColumnRenamed("range", "r"), F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
    taken = F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    cuts = (last.withColumn("taken", taken).groupBy("source", "range")
            .agg(F.max(F.when(F.col("taken") - F.col("size") / 2 <= F.col("left"), F.col("draw"))).alias("cut"))
            .select(F.col("source").alias("s"), F.coalesce("cut", F.shiftleft("range", 62 - CUTS.bit_length() + 1) - 1).alias("cut")))
    return stored(targets.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left")
                  .select("source", "source_size", "target", "whole", F.coalesce("cut", F.lit(-1).cast("long")).alias("cut")), "mix-plan")




def times(doc_id: Column, whole: Column | str = "whole", cut: Column | str = "cut", seed: int = SEED) -> Column:
    """How often the mix takes a document, from its source's ``whole`` and ``cut``."""
    whole, cut = (F.col(c) if isinstance(c, str) else c for c in (whole, cut))
    return whole + (_draw(doc_id.cast("long"), seed) <= cut).cast("long")


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` with each row repeated as the mix takes it; rows it doesn't take are left out.

    A source without a word is not taken. Rows of the same id are taken alike.
    """
    plan = plan_mix(stored(count_words(docs, doc_id, text, source), "word-counts"))
    name, copy = free_name(docs, "mixed_source"), free_name(docs, "mix_copy")
    plan = plan.select(F.struct(F.col("source").alias("name"), "whole", "cut").alias(name))
    repeats = times(F.col(doc_id), f"{name}.whole", f"{name}.cut")
    return (docs.join(plan, F.col(source).cast("string").eqNullSafe(F.col(f"{name}.name")))
            .withColumn(copy, F.explode(F.array_repeat(F.lit(0), repeats.cast("int")))).select(*docs.columns))
