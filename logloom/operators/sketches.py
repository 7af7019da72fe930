"""Bounded-memory summaries: heavy hitters in one pass."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.session import cut_lineage

# Counters kept per partition by the heavy-hitter summary. Each estimate then
# undercounts by at most N / (k + 1): 2000 counters bound the error to 0.05% of N.
HEAVY_HITTER_COUNTERS = 2000


def _misra_gries(counters: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        n = 0
        for pdf in batches:
            keys = pdf["key"]
            n += len(keys)
            counts = keys.dropna().value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                # Misra-Gries merge: subtract the (k+1)-th largest count from all.
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({
            "key": list(summary.index) + [None],
            "count": list(summary.values) + [0],
            "rows": [0] * len(summary) + [n],
        })
    return summarise


def heavy_hitters(df: DataFrame, key: str, min_share: float, max_error_share: float,
                  counters: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Keys holding at least about ``min_share`` of all rows, with estimated counts.

    One pass: each partition keeps at most ``counters`` counters (Misra-Gries,
    vectorised per Arrow batch), so memory is bounded whatever the number of
    distinct keys; partition summaries add up with a small shuffle of at most
    ``counters`` rows per partition. Estimates undercount by at most
    N / (counters + 1). Keys are reported when their estimate reaches
    ``min_share - max_error_share`` of N, so every key at ``min_share`` is
    found and none below ``min_share - 2 * max_error_share`` is.
    """
    summaries = df.select(F.col(key).cast("string").alias("key")).mapInPandas(
        _misra_gries(counters), "key string, count long, rows long"
    )
    totals = summaries.groupBy("key").agg(F.sum("count").alias("est"), F.sum("rows").alias("rows"))
    # At most ``counters`` rows per input partition, read twice (threshold and
    # report): materialised once so the per-partition pass runs once.
    totals = cut_lineage(totals)
    n = totals.select(F.sum("rows")).scalar()
    threshold = F.lit(min_share - max_error_share) * n
    return totals.where(F.col("key").isNotNull() & (F.col("est") >= threshold)).select(
        F.col("key").alias(key), F.col("est").alias("est_events")
    )
