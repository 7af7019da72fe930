"""Product questions over the stored log table.

Values are taken as stored: text compares byte for byte, so ``View`` and
``view`` are different actions, and ``purcharse`` is the purchase action the
first producer sends. Repeated rows count each time they are stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.operators.catalog import create_database, register_table, sql_query
from logloom.schema import LOG_SCHEMA, PURCHASE, VIEW
from logloom.session import use_utc
from logloom.sources.tables import read_stored_logs, table_path

UTC = dt.timezone.utc


def event_date(ts="event_time"):
    """UTC calendar date of a timestamp (the session zone is UTC)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


# -- daily and hourly traffic -------------------------------------------------

def daily_activity(logs: DataFrame) -> DataFrame:
    """Events and distinct non-null users per (UTC date, action); nulls are groups."""
    return logs.groupBy(event_date().alias("event_date"), "action").agg(
        F.count(F.lit(1)).alias("n_events"), F.countDistinct("user_id").alias("n_users")
    )


# The stored log folder as users query it: an external table in the log database.
STORED_LOG_TABLE = "applog_db.app_logs_archive"

# The flagship question as users type it against the warehouse.
DAILY_ACTIVITY_QUERY = """
SELECT to_date(event_time) AS event_date, action,
       count(*) AS n_events, count(DISTINCT user_id) AS n_users
FROM {table}
GROUP BY to_date(event_time), action
"""


def stored_log_table(spark: SparkSession, tables_dir: str, reload: bool = False, table: str = STORED_LOG_TABLE) -> str:
    """Declare the stored log folder as an external table (no copy) and return its name.

    A version that compaction or dedup wrote stays in place unless ``reload`` is set.
    """
    use_utc(spark)
    create_database(spark, table.split(".")[0])
    register_table(spark, table, table_path(tables_dir, "log_archive"), LOG_SCHEMA, reload=reload)
    return table


def daily_action_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct users per UTC day and action, as SQL over the registered table.

    The table's file list is refreshed first, since the ingest keeps adding files.
    """
    table = stored_log_table(spark, tables_dir)
    return sql_query(spark, DAILY_ACTIVITY_QUERY.format(table=table), refresh=[table])


DAILY_ACTION_ACTIVITY_SQL = """
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, action,
       count(*) AS n_events, count(DISTINCT user_id) AS n_users
FROM log_archive GROUP BY 1, 2
"""


def hourly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct users per UTC hour: the application's traffic curve."""
    logs = read_stored_logs(spark, tables_dir)
    return logs.groupBy(F.date_trunc("hour", "event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_events"), F.countDistinct("user_id").alias("n_users")
    )


HOURLY_EVENT_COUNTS_SQL = """
SELECT timezone('UTC', date_trunc('hour', event_time AT TIME ZONE 'UTC')) AS hour_start,
       count(*) AS n_events, count(DISTINCT user_id) AS n_users
FROM log_archive GROUP BY 1
"""


# -- filters, top-k, rollups and ranks ------------------------------------------

VIEWS_SINCE = dt.datetime(2026, 3, 15, tzinfo=UTC)


def top_locations(logs: DataFrame, action: str, since: dt.datetime, k: int = 10) -> DataFrame:
    """The ``k`` locations with most ``action`` rows at or after ``since``."""
    counts = (
        logs.where(
            (F.col("action") == action)
            & (F.col("event_time") >= F.lit(since))
            & F.col("location").isNotNull()
        )
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
    return counts.orderBy(F.desc("n_events"), "location").limit(k)


def top_viewed_locations_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten locations with most views since 2026-03-15 00:00 UTC."""
    return top_locations(read_stored_logs(spark, tables_dir), VIEW, VIEWS_SINCE)


TOP_VIEWED_LOCATIONS_SINCE_SQL = """
SELECT location, count(*) AS n_events FROM log_archive
WHERE action = 'view' AND event_time >= TIMESTAMPTZ '2026-03-15 00:00:00+00'
  AND location IS NOT NULL
GROUP BY location ORDER BY n_events DESC, location LIMIT 10
"""


def device_action_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event counts by (device, action), per-device subtotals and a grand total."""
    logs = read_stored_logs(spark, tables_dir)
    return logs.rollup("device", "action").agg(
        F.grouping_id().cast("int").alias("grouping_id"), F.count(F.lit(1)).alias("n_events")
    ).select("device", "action", "grouping_id", "n_events")


DEVICE_ACTION_ROLLUP_SQL = """
SELECT device, action, CAST(grouping_id(device, action) AS INTEGER) AS grouping_id,
       count(*) AS n_events
FROM log_archive GROUP BY ROLLUP (device, action)
"""


def action_rank_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each action ranked within its device by event count (ties share a rank).

    The window runs over the (device, action) counts, not the raw rows, so it
    sorts one row per pair whatever the table size.
    """
    logs = read_stored_logs(spark, tables_dir)
    counts = logs.groupBy("device", "action").agg(F.count(F.lit(1)).alias("n_events"))
    w = Window.partitionBy("device").orderBy(F.desc("n_events"))
    return counts.withColumn("action_rank", F.rank().over(w).cast("long"))


ACTION_RANK_PER_DEVICE_SQL = """
SELECT device, action, n_events,
       CAST(rank() OVER (PARTITION BY device ORDER BY n_events DESC) AS BIGINT) AS action_rank
FROM (SELECT device, action, count(*) AS n_events FROM log_archive GROUP BY 1, 2) AS counts
"""


def top_users(logs: DataFrame, k: int) -> DataFrame:
    """The ``k`` users with most rows, ties by user_id; position 1..k."""
    counts = (
        logs.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
    top = counts.orderBy(F.desc("n_events"), "user_id").limit(k)
    # At most k rows reach this window.
    w = Window.orderBy(F.desc("n_events"), "user_id")
    return top.select(F.row_number().over(w).cast("int").alias("position"), "user_id", "n_events")


def top_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty users with most events in the stored log table."""
    return top_users(read_stored_logs(spark, tables_dir), 20)


TOP_ACTIVE_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, user_id) AS INTEGER) AS position,
       user_id, n_events
FROM (SELECT user_id, count(*) AS n_events FROM log_archive
      WHERE user_id IS NOT NULL GROUP BY user_id
      ORDER BY n_events DESC, user_id LIMIT 20) AS t
"""


def hot_user_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skew report: the ten busiest users and their share of all stored rows."""
    logs = read_stored_logs(spark, tables_dir)
    total = logs.select(F.count(F.lit(1))).scalar()
    return top_users(logs, 10).withColumn("share", F.col("n_events") / total)


HOT_USER_SHARE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, user_id) AS INTEGER) AS position,
       user_id, n_events, n_events / (SELECT count(*) FROM log_archive) AS share
FROM (SELECT user_id, count(*) AS n_events FROM log_archive
      WHERE user_id IS NOT NULL GROUP BY user_id
      ORDER BY n_events DESC, user_id LIMIT 10) AS t
"""


# -- joins and set operations ---------------------------------------------------

def purchases_after_view(logs: DataFrame, within: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Purchase rows preceded by a view of the same user within ``within``, ends included.

    Rather than pairing every purchase with every view of its user (quadratic
    for a busy user), each purchase looks at the latest view at or before it.
    Rows are counted per user and second first, so that a busy user's window
    holds at most one row per second. Repeated purchase rows are kept.
    """
    seconds = logs.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull() & F.col("action").isin(PURCHASE, VIEW)).groupBy(
        "user_id", "event_time").agg(
        F.count(F.when(F.col("action") == PURCHASE, 1)).alias("bought"),
        F.max(F.when(F.col("action") == VIEW, F.col("event_time"))).alias("viewed"),
    )
    last_view = F.max("viewed").over(Window.partitionBy("user_id").orderBy("event_time"))
    matched = seconds.withColumn("last_view", last_view).where(
        (F.col("bought") > 0) & (F.col("last_view") >= F.col("event_time") - F.lit(within)))
    return matched.select("user_id", "event_time", F.explode(F.sequence(F.lit(1).cast("long"), "bought"))).drop("col")


def view_before_purcharse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases preceded by a view from the same user within one day."""
    return purchases_after_view(read_stored_logs(spark, tables_dir))


VIEW_BEFORE_PURCHARSE_SQL = """
SELECT p.user_id, p.event_time FROM log_archive AS p
WHERE p.action = 'purcharse' AND p.user_id IS NOT NULL AND p.event_time IS NOT NULL
  AND EXISTS (SELECT 1 FROM log_archive AS v
              WHERE v.action = 'view' AND v.user_id = p.user_id
                AND v.event_time BETWEEN p.event_time - INTERVAL 1 DAY AND p.event_time)
"""


def viewed_without_purcharse_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (user, date) pairs with a view but no purchase; nulls match nulls."""
    logs = read_stored_logs(spark, tables_dir).select(
        "user_id", event_date().alias("event_date"), "action"
    )
    viewed = logs.where(F.col("action") == VIEW).select("user_id", "event_date")
    bought = logs.where(F.col("action") == PURCHASE).select("user_id", "event_date")
    return viewed.subtract(bought)


VIEWED_WITHOUT_PURCHARSE_DAYS_SQL = """
SELECT user_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM log_archive WHERE action = 'view'
EXCEPT
SELECT user_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM log_archive WHERE action = 'purcharse'
"""


def purcharse_conversion_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device, the share of its viewing users who also purchased on it."""
    logs = read_stored_logs(spark, tables_dir).where(F.col("user_id").isNotNull())
    per_user = logs.groupBy("device", "user_id").agg(
        F.max(F.col("action") == VIEW).alias("viewed"),
        F.max(F.col("action") == PURCHASE).alias("bought"),
    )
    return (
        per_user.where("viewed")
        .groupBy("device")
        .agg(
            F.count(F.lit(1)).alias("n_viewers"),
            F.count(F.when(F.col("bought"), 1)).alias("n_converted"),
        )
        .withColumn("conversion", F.col("n_converted") / F.col("n_viewers"))
    )


PURCHARSE_CONVERSION_BY_DEVICE_SQL = """
WITH u AS (
  SELECT device, user_id,
         bool_or(action = 'view') AS viewed, bool_or(action = 'purcharse') AS bought
  FROM log_archive WHERE user_id IS NOT NULL GROUP BY device, user_id)
SELECT device, count(*) AS n_viewers, count(*) FILTER (WHERE bought) AS n_converted,
       count(*) FILTER (WHERE bought) / count(*) AS conversion
FROM u WHERE viewed GROUP BY device
"""


# -- per-user facts -------------------------------------------------------------

def first_touch_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's first seen time and the location of their first event.

    One aggregation: the minimum of (time, location is null, location) picks
    the earliest time, then a non-null location, then the smallest one.
    """
    logs = read_stored_logs(spark, tables_dir).where(
        F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    )
    first = logs.groupBy("user_id").agg(
        F.min(F.struct("event_time", F.col("location").isNull().alias("n"), "location")).alias("f")
    )
    return first.select("user_id", F.col("f.event_time").alias("first_seen"), F.col("f.location").alias("location"))


FIRST_TOUCH_LOCATION_SQL = """
WITH r AS (SELECT * FROM log_archive WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
f AS (SELECT user_id, min(event_time) AS first_seen FROM r GROUP BY user_id)
SELECT f.user_id, f.first_seen,
       (SELECT min(r.location) FROM r WHERE r.user_id = f.user_id AND r.event_time = f.first_seen) AS location
FROM f
"""


def inactive_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose last event is more than seven days before the newest event stored."""
    logs = read_stored_logs(spark, tables_dir).where(
        F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    )
    newest = logs.select(F.max("event_time")).scalar()
    per_user = logs.groupBy("user_id").agg(
        F.max("event_time").alias("last_seen"), F.count(F.lit(1)).alias("n_events")
    )
    return per_user.where(F.col("last_seen") < newest - F.expr("INTERVAL 7 DAYS"))


INACTIVE_USERS_SQL = """
WITH r AS (SELECT * FROM log_archive WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
SELECT user_id, max(event_time) AS last_seen, count(*) AS n_events FROM r GROUP BY user_id
HAVING max(event_time) < (SELECT max(event_time) FROM r) - INTERVAL 7 DAY
"""
