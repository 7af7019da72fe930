"""Cheap answers at any scale: distinct estimates, heavy hitters, samples, canonical text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.text import canonical_text
from logloom.operators.sketches import heavy_hitters
from logloom.plans.activity import event_date
from logloom.sources.tables import read_stored_logs

# Relative standard deviation of the distinct-count sketch (HyperLogLog++):
# 1% keeps every daily estimate well inside a 5% error bound.
DISTINCT_RSD = 0.01


def approx_daily_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: exact row count and a sketch estimate of distinct users."""
    logs = read_stored_logs(spark, tables_dir).where(F.col("event_time").isNotNull())
    return logs.groupBy(event_date().alias("event_date")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("approx_users"),
    )


def approx_heavy_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with at least 1% of all rows, found in one bounded-memory pass."""
    logs = read_stored_logs(spark, tables_dir)
    return heavy_hitters(logs, "user_id", min_share=0.01, max_error_share=0.0025)


SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20260301


def sample_logs(logs: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Each stored row kept independently with probability ``fraction``, reproducibly.

    A row's draw is a hash of (seed, file name, row index within the file), so
    the same seed gives the same sample whatever the cluster size or split
    settings, with no shuffle and no Python; repeated rows are separate rows
    and draw separately. Independent draws are stratified by construction:
    every action's kept count is binomial around ``fraction`` of its rows.
    ``logs`` must be a direct scan of the stored files.
    """
    draw = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    unit = F.pmod(draw, F.lit(1 << 53)) / F.lit(float(1 << 53))
    return logs.where(unit < F.lit(fraction))


def sample_logs_by_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible one-percent sample of stored logs."""
    return sample_logs(read_stored_logs(spark, tables_dir))


def location_canonical_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, spellings and users per location once Unicode form, case and outer spaces are ignored.

    Only the distinct spellings go through Python (a few per city, not one per
    row); rows and users are first reduced to (spelling, user) pairs with
    partial aggregation, then mapped to their canonical key by a join.
    """
    logs = read_stored_logs(spark, tables_dir).where(F.col("location").isNotNull())
    per_user = logs.groupBy("location", "user_id").agg(F.count(F.lit(1)).alias("n"))
    spellings = per_user.select("location").distinct()
    keys = spellings.select("location", canonical_text("location").alias("location_key"))
    joined = per_user.join(keys, "location")
    return joined.groupBy("location_key").agg(
        F.sum("n").cast("long").alias("n_events"),
        F.countDistinct("location").alias("n_variants"),
        F.countDistinct("user_id").alias("n_users"),
    )


# Browser and operating-system families, tested in order on the user-agent text.
BROWSER_RULES = [
    ("ShopApp", "ShopApp/"), ("Edge", "Edg/"), ("Opera", "OPR/|Opera"), ("Firefox", "Firefox/"),
    ("Chrome", "Chrome/|CriOS/"), ("Safari", "Safari/"), ("Internet Explorer", "MSIE |Trident/"),
]
OS_RULES = [
    ("Windows", "Windows"), ("iOS", "iPhone|iPad|iPod"), ("Android", "Android"),
    ("macOS", "Macintosh|Mac OS X"), ("Linux", "Linux|X11"),
]


def family_of(col, rules):
    """The first family whose pattern matches the user-agent text, else ``Other``."""
    expr = None
    for name, pattern in rules:
        expr = (F.when(col.rlike(pattern), name) if expr is None
                else expr.when(col.rlike(pattern), name))
    return expr.otherwise("Other")


def device_family_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct users per browser and operating-system family of the user agent.

    Rows without a device fall in family ``Unknown``. Parsing is regular
    expressions inside the JVM, applied to the distinct device strings only.
    """
    logs = read_stored_logs(spark, tables_dir)
    per_device = logs.groupBy("device", "user_id").agg(F.count(F.lit(1)).alias("n"))
    d = F.col("device")
    fam = per_device.select(
        F.when(d.isNull(), "Unknown").otherwise(family_of(d, BROWSER_RULES)).alias("browser_family"),
        F.when(d.isNull(), "Unknown").otherwise(family_of(d, OS_RULES)).alias("os_family"),
        "user_id", "n",
    )
    return fam.groupBy("browser_family", "os_family").agg(
        F.sum("n").cast("long").alias("n_events"), F.countDistinct("user_id").alias("n_users")
    )
