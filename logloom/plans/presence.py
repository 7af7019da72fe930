"""Who is active when and where: users at the same moment, and users in two places."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.text import canonical_text
from logloom.operators.intervals import count_open
from logloom.plans.users import USER_SESSIONS_SQL, tag_sessions, user_sessions
from logloom.sources.tables import read_stored_logs


def peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Per UTC hour, the most sessions open at one moment, and the first moment they were."""
    counts = count_open(sessions.select(F.col("session_start").alias("opens"), F.col("session_end").alias("closes")))
    first = F.max_by("instant", F.struct("n_open", -F.unix_micros("instant")))
    return counts.groupBy(F.col("bucket_start").alias("hour_start")).agg(F.max("n_open").alias("peak_users"), first.alias("peak_at"))


def peak_concurrent_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most users active at the same moment of each hour, from their sessions, to size servers."""
    return peak_concurrency(user_sessions(spark, tables_dir))


PEAK_CONCURRENT_USERS_SQL = f"""
WITH s AS ({USER_SESSIONS_SQL}),
hours AS (SELECT DISTINCT unnest(generate_series(date_trunc('hour', session_start AT TIME ZONE 'UTC'),
                                                 date_trunc('hour', session_end AT TIME ZONE 'UTC'), INTERVAL 1 HOUR)) AS h FROM s),
moments AS (SELECT h, timezone('UTC', h) AS t FROM hours
            UNION SELECT date_trunc('hour', session_start AT TIME ZONE 'UTC'), session_start FROM s),
n AS (SELECT h, t, count(*) AS n_open FROM moments JOIN s ON session_start <= t AND t <= session_end GROUP BY h, t)
SELECT timezone('UTC', h) AS hour_start, max(n_open) AS peak_users, min(t) FILTER (WHERE n_open = top) AS peak_at
FROM (SELECT *, max(n_open) OVER (PARTITION BY h) AS top FROM n) GROUP BY h
"""

LOGIN = "login"
TOGETHER = dt.timedelta(hours=1)


def logins_in_places(logs: DataFrame, within: dt.timedelta = TOGETHER) -> DataFrame:
    """Logins of users who also logged in elsewhere at most ``within`` before.

    A place stays open for ``within`` after each login there, so the places open at a
    login are all that count. Logins are not paired with each other. Spelling
    variants of users, actions and places are the same ones; only rows that can
    be logins go through Python.
    """
    rows = logs.where(F.col("event_time").isNotNull() & F.lower("action").contains(LOGIN)).select("user_id", "action", "event_time", "location").distinct()
    clean = rows.select("event_time", *(canonical_text(c).alias(c) for c in ("user_id", "action", "location")))
    logins = clean.where((F.col("action") == LOGIN) & (F.col("user_id") != "") & (F.col("location") != "")).select("user_id", "event_time", "location").distinct()
    stays = tag_sessions(logins, within, ["user_id", "location"]).groupBy("user_id", "location", "session_start").agg(F.max("event_time").alias("last"))
    places = stays.select("user_id", F.col("session_start").alias("opens"), (F.col("last") + F.lit(within)).alias("closes"))
    counts = count_open(places, ["user_id"], logins.select("user_id", F.col("event_time").alias("instant")))
    others = counts.where("n_open > 1").select("user_id", F.col("instant").alias("event_time"), (F.col("n_open") - 1).alias("n_other_locations"))
    return logins.join(others, ["user_id", "event_time"])


def logins_from_two_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins within an hour of one from another city, a sign of shared or stolen accounts."""
    return logins_in_places(read_stored_logs(spark, tables_dir))
