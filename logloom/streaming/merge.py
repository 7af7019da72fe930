"""Tables kept current from summaries of each micro-batch, merged when they are read.

Each batch is aggregated to one summary row per key and stored under its own
number. A batch thus costs only its own rows, and one that is replayed after a
crash replaces its summary. Summaries combine associatively, so the result does
not depend on how rows were split into batches or in which order they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.text import canonical_text
from logloom.operators.ordered import time_bucket, with_previous

#: Stands for the batch number of rows that were there before the stream began.
HISTORY = -1


def store_summary(summary: DataFrame, path: str, batch_id: int) -> None:
    summary.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


# -- per-user profiles -------------------------------------------------------------

def profile_summary(logs: DataFrame) -> DataFrame:
    """One profile row per user of ``logs`` (rows with a null user are skipped)."""
    rows = logs.where(F.col("user_id").isNotNull())
    timed = F.when(F.col("event_time").isNotNull(), F.struct("event_time", "action"))
    return rows.groupBy("user_id").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("n_events"),
        F.max(timed).alias("last"),
    ).select("user_id", "first_seen", "last_seen", "n_events", F.col("last.action").alias("last_action"))


def combine_profiles(rows: DataFrame) -> DataFrame:
    """Profiles of the same user merged: last_action is the greatest action at last_seen."""
    last = F.when(F.col("last_seen").isNotNull(), F.struct("last_seen", "last_action"))
    return rows.groupBy("user_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_events").cast("long").alias("n_events"),
        F.max(last).alias("last"),
    ).select("user_id", "first_seen", "last_seen", "n_events", F.col("last.last_action").alias("last_action"))


# -- daily activity ------------------------------------------------------------------

def day_user_summary(logs: DataFrame) -> DataFrame:
    """Rows per (UTC date, action, user); a null user still carries its rows."""
    return logs.groupBy(F.to_date("event_time").alias("event_date"), "action", "user_id").agg(
        F.count(F.lit(1)).alias("n")
    )


def combine_day_users(rows: DataFrame) -> DataFrame:
    """Distinct users can't be added across batches, so the users are kept."""
    return rows.groupBy("event_date", "action", "user_id").agg(F.sum("n").cast("long").alias("n"))


def daily_activity_view(day_users: DataFrame) -> DataFrame:
    """The daily activity table read from the merged (date, action, user) grain."""
    return day_users.groupBy("event_date", "action").agg(
        F.sum("n").cast("long").alias("n_events"), F.count("user_id").alias("n_users")
    )


# -- where users were -----------------------------------------------------------------

def place_summary(logs: DataFrame) -> DataFrame:
    """Each user's place at each time; of several at once, the first in byte order."""
    rows = logs.where("user_id is not null and event_time is not null and location is not null").select("user_id", "event_time", "location").distinct()
    places = rows.withColumn("location", canonical_text("location")).where(F.col("location") != "")
    return combine_places(places)


def combine_places(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id", "event_time").agg(F.min("location").alias("location"))


def location_history(places: DataFrame) -> DataFrame:
    """One row per stay of a user in one place, until the next stay begins; the last one is open.

    Each time is compared with the one before it, in time buckets, so that only the
    moves of a very active user come together.
    """
    paired = with_previous(places, ["user_id"], ["event_time"], ["location"], time_bucket(F.col("event_time")))
    moves = paired.where(~F.col("location").eqNullSafe(F.col("prev_location")))
    order = Window.partitionBy("user_id").orderBy("event_time")
    return moves.select("user_id", F.col("event_time").alias("valid_from"), F.lead("event_time").over(order).alias("valid_to"), "location")
