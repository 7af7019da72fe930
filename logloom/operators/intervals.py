"""How many intervals are open at an instant, by sweeping over their ends.

Intervals are cut at the edges of fixed time buckets, so each bucket is swept on
its own: an interval that began earlier counts as opening with the bucket. No
interval is compared with another, and a busy key or time is shared out by bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.operators.ordered import TIME_BUCKET_SECONDS, time_bucket


def count_open(intervals: DataFrame, by: list[str] | None = None, instants: DataFrame | None = None,
               seconds: int = TIME_BUCKET_SECONDS) -> DataFrame:
    """(``by``, bucket_start, instant, n_open) wherever intervals open, close or go on into a bucket.

    ``intervals`` has ``opens`` and ``closes``, both instants included. They are
    counted per ``by``, or all together. ``instants`` (``by``, instant) are further
    ones to count at.
    """
    by = by or []
    edge = F.timestamp_seconds(F.col("bucket") * seconds)
    cut = intervals.select(*by, "opens", "closes", F.explode(F.sequence(time_bucket(F.col("opens"), seconds), time_bucket(F.col("closes"), seconds))).alias("bucket"))
    changes = cut.select(*by, "bucket", F.greatest("opens", edge).alias("instant"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        cut.where(F.col("bucket") == time_bucket(F.col("closes"), seconds)).select(*by, "bucket", F.col("closes").alias("instant"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    if instants is not None:
        changes = changes.unionByName(instants.select(*by, time_bucket(F.col("instant"), seconds).alias("bucket"), "instant", F.lit(0).alias("up"), F.lit(0).alias("down")))
    steps = changes.groupBy(*by, "bucket", "instant").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    order = Window.partitionBy(*by, "bucket").orderBy("instant")
    closed = F.coalesce(F.sum("down").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return steps.select(*by, edge.alias("bucket_start"), "instant", (F.sum("up").over(order) - closed).alias("n_open"))
