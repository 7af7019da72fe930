"""User journeys over the stored log table: sessions, sequences, cohorts, funnels.

Rows with a null user_id or event_time belong to no journey and are ignored.
Ordered per-user work counts equal rows first. Stored times are whole seconds, so
the window of a very active user grows with the time covered, not with their events.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.plans.activity import event_date
from logloom.schema import CLICK, PURCHASE, VIEW
from logloom.session import cut_lineage
from logloom.sources.tables import read_stored_logs

SESSION_GAP = dt.timedelta(minutes=30)


def journey_rows(logs: DataFrame) -> DataFrame:
    return logs.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())


# -- sessions ------------------------------------------------------------------

def tag_sessions(rows: DataFrame, gap: dt.timedelta = SESSION_GAP, key: Sequence[str] = ("user_id",)) -> DataFrame:
    """``rows`` with ``session_start``: per ``key``, a new session starts after more than ``gap``.

    One window per key. Callers group repeated rows first: stored times are whole
    seconds, so a user then has a few rows per second, however many events they sent.
    """
    order = Window.partitionBy(*key).orderBy("event_time")
    before = F.lag("event_time").over(order)
    starts = before.isNull() | (F.col("event_time") > before + F.lit(gap))
    marked = rows.withColumn("session_start", F.when(starts, F.col("event_time")))
    return marked.withColumn("session_start", F.max("session_start").over(order))


def sessionize(events: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Per user, sessions split where the gap to the previous event exceeds ``gap``.

    Returns one row per session: user_id, session_start, session_end (last
    event time), n_events.
    """
    seconds = events.groupBy("user_id", "event_time").agg(F.count(F.lit(1)).alias("n"))
    return tag_sessions(seconds, gap).groupBy("user_id", "session_start").agg(
        F.max("event_time").alias("session_end"), F.sum("n").alias("n_events")
    )


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per user, split by more than thirty minutes of inactivity."""
    return sessionize(journey_rows(read_stored_logs(spark, tables_dir)))


USER_SESSIONS_SQL = """
WITH r AS (SELECT user_id, event_time FROM log_archive
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
g AS (SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS prev FROM r),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_time > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
               OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS n_events
FROM s GROUP BY user_id, sid
"""


def session_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily session count, average and longest duration, and events per session."""
    s = sessionize(journey_rows(read_stored_logs(spark, tables_dir)))
    dur = (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1e6)
    return s.groupBy(event_date("session_start").alias("session_date")).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.avg(dur).alias("avg_duration_s"),
        F.max(dur).cast("double").alias("max_duration_s"),
        F.avg("n_events").alias("avg_events"),
    )


SESSION_LENGTH_STATS_SQL = f"""
WITH sess AS ({USER_SESSIONS_SQL}),
d AS (SELECT *, epoch(session_end) - epoch(session_start) AS dur FROM sess)
SELECT CAST(session_start AT TIME ZONE 'UTC' AS DATE) AS session_date, count(*) AS n_sessions,
       avg(dur) AS avg_duration_s, CAST(max(dur) AS DOUBLE) AS max_duration_s,
       avg(n_events) AS avg_events
FROM d GROUP BY 1
"""


# -- action sequences ----------------------------------------------------------

def transitions(logs: DataFrame) -> DataFrame:
    """Counts of one action directly following another in each user's sequence.

    A user's rows are ordered by event_time, then action in byte order; each
    consecutive pair is one transition, however long the gap. Equal rows are
    counted first: ``n`` of them follow each other ``n - 1`` times.
    """
    steps = journey_rows(logs).where(F.col("action").isNotNull()).groupBy(
        "user_id", "event_time", "action").agg(F.count(F.lit(1)).alias("n"))
    before = F.lag("action").over(Window.partitionBy("user_id").orderBy("event_time", "action"))
    moves = steps.select("action", "n", before.alias("before")).select(F.explode(F.array(
        F.struct(F.col("before").alias("from_action"), F.col("action").alias("to_action"), F.lit(1).cast("long").alias("n")),
        F.struct(F.col("action").alias("from_action"), F.col("action").alias("to_action"), (F.col("n") - 1).alias("n")),
    )).alias("move")).select("move.*")
    return moves.where(F.col("from_action").isNotNull() & (F.col("n") > 0)).groupBy(
        "from_action", "to_action").agg(F.sum("n").alias("n_transitions"))


def action_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often one action directly follows another per user."""
    return transitions(read_stored_logs(spark, tables_dir))


ACTION_TRANSITION_COUNTS_SQL = """
WITH r AS (SELECT user_id, event_time, action FROM log_archive
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND action IS NOT NULL),
p AS (SELECT action, lag(action) OVER (PARTITION BY user_id ORDER BY event_time, action) AS prev FROM r)
SELECT prev AS from_action, action AS to_action, count(*) AS n_transitions
FROM p WHERE prev IS NOT NULL GROUP BY 1, 2
"""

DAMPING = 0.85

# What the scores may leave out of the chain's infinite sum, relative to the whole.
TOLERANCE = 1e-13


def stationary_scores(counts: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Damped stationary distribution of the chain given by transition counts.

    score(b) = (1 - d) / k + d * sum_a score(a) P(a, b), summing to one, where an
    action without outgoing transitions moves uniformly. Up to its scale, this is
    the sum over all walks, each weighted by its probability and d per step. A
    null action that leads to every action and to itself starts the walks, so
    squaring the table of steps doubles the length of the walks it sums up. The
    number of passes follows from ``damping`` alone. The table has one row per
    pair of actions at most, whatever the number of events.
    """
    # One row per action pair: materialised once, then read several times.
    counts = cut_lineage(counts)
    out = counts.groupBy("from_action").agg(F.sum("n_transitions").alias("n_out"))
    moves = counts.join(out, "from_action").select(
        F.col("from_action").alias("a"), F.col("to_action").alias("b"),
        (F.lit(damping) * F.col("n_transitions") / F.col("n_out")).alias("p"))
    actions = counts.select(F.explode(F.array("from_action", "to_action", F.lit(None))).alias("b")).distinct()
    walks = moves.union(actions.select(F.lit(None).cast("string"), "b", F.lit(1.0)))
    longest = math.log(TOLERANCE * (1 - damping)) / math.log(damping)
    for _ in range(math.ceil(math.log2(longest))):
        walks = cut_lineage(walks)
        then = walks.select(F.col("a").alias("via"), F.col("b").alias("to"), F.col("p").alias("q"))
        walks = walks.join(then, walks.b.eqNullSafe(then.via)).groupBy("a", F.col("to").alias("b")).agg(
            F.sum(F.col("p") * F.col("q")).alias("p"))
    reached = cut_lineage(walks.where("a is null and b is not null"))
    return reached.select(F.col("b").alias("action"), (F.col("p") / reached.select(F.sum("p")).scalar()).alias("score"))


def action_chain_stationary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-run share of each action in users' action sequences."""
    return stationary_scores(transitions(read_stored_logs(spark, tables_dir)))


# -- active users, cohorts and funnels -----------------------------------------

def _user_days(logs: DataFrame) -> DataFrame:
    return journey_rows(logs).select("user_id", event_date().alias("event_date")).distinct()


def new_vs_returning_users_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, active users split into first-time and returning ones."""
    days = _user_days(read_stored_logs(spark, tables_dir))
    first = days.groupBy("user_id").agg(F.min("event_date").alias("first_date"))
    return (
        days.join(first, "user_id")
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("n_active"),
            F.count(F.when(F.col("event_date") == F.col("first_date"), 1)).alias("n_new"),
        )
        .withColumn("n_returning", F.col("n_active") - F.col("n_new"))
    )


NEW_VS_RETURNING_USERS_DAILY_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date
           FROM log_archive WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
f AS (SELECT user_id, min(event_date) AS first_date FROM d GROUP BY user_id)
SELECT event_date, count(*) AS n_active, count(*) FILTER (WHERE event_date = first_date) AS n_new,
       count(*) - count(*) FILTER (WHERE event_date = first_date) AS n_returning
FROM d JOIN f USING (user_id) GROUP BY event_date
"""


def rolling_7day_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and trailing seven-day distinct active users.

    Each distinct (user, day) counts toward that day and the six after it; the
    expansion is seven rows per user-day, independent of event volume.
    """
    days = _user_days(read_stored_logs(spark, tables_dir))
    dau = days.groupBy("event_date").agg(F.count(F.lit(1)).alias("dau"))
    spread = days.select(
        "user_id", F.explode(F.sequence(F.col("event_date"), F.date_add("event_date", 6))).alias("d")
    )
    wau = spread.groupBy(F.col("d").alias("event_date")).agg(F.countDistinct("user_id").alias("wau"))
    return dau.join(wau, "event_date")


ROLLING_7DAY_ACTIVE_USERS_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date
           FROM log_archive WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
days AS (SELECT event_date, count(*) AS dau FROM d GROUP BY event_date)
SELECT days.event_date, days.dau,
       (SELECT count(DISTINCT user_id) FROM d
        WHERE d.event_date BETWEEN days.event_date - INTERVAL 6 DAY AND days.event_date) AS wau
FROM days
"""


def weekly_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of users first seen in a week (Monday start), how many return in later weeks."""
    logs = journey_rows(read_stored_logs(spark, tables_dir))
    weeks = logs.select(
        "user_id", F.to_date(F.date_trunc("week", "event_time")).alias("week")
    ).distinct()
    cohort = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    return (
        weeks.join(cohort, "user_id")
        .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("n_users"))
    )


WEEKLY_RETENTION_COHORTS_SQL = """
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_time AT TIME ZONE 'UTC') AS DATE) AS week
           FROM log_archive WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS n_users
FROM w JOIN c USING (user_id) GROUP BY 1, 2
"""


def view_click_purcharse_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily funnel: users who viewed, then clicked, then purchased the same day.

    Per user-day: v is the first view; c the first click at or after v; the
    user purchased if the day's last purchase is at or after c. Clicks meet
    their user-day's single summary row, so no rows are paired with each other.
    """
    logs = journey_rows(read_stored_logs(spark, tables_dir)).select(
        "user_id", "event_time", "action", event_date().alias("event_date")
    )
    day = logs.groupBy("user_id", "event_date").agg(
        F.min(F.when(F.col("action") == VIEW, F.col("event_time"))).alias("v"),
        F.max(F.when(F.col("action") == PURCHASE, F.col("event_time"))).alias("p_last"),
    ).where(F.col("v").isNotNull())
    clicks = logs.where(F.col("action") == CLICK).join(day, ["user_id", "event_date"]).where(
        F.col("event_time") >= F.col("v")
    ).groupBy("user_id", "event_date").agg(F.min("event_time").alias("c"))
    funnel = day.join(clicks, ["user_id", "event_date"], "left")
    return funnel.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n_viewed"),
        F.count("c").alias("n_clicked"),
        F.count(F.when(F.col("p_last") >= F.col("c"), 1)).alias("n_purchased"),
    )


VIEW_CLICK_PURCHARSE_FUNNEL_SQL = """
WITH r AS (SELECT user_id, event_time, action, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS d
           FROM log_archive WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
v AS (SELECT user_id, d, min(event_time) AS v FROM r WHERE action = 'view' GROUP BY 1, 2),
c AS (SELECT v.user_id, v.d, v.v,
             (SELECT min(event_time) FROM r WHERE r.user_id = v.user_id AND r.d = v.d
                AND r.action = 'click' AND r.event_time >= v.v) AS c FROM v),
p AS (SELECT c.*, EXISTS (SELECT 1 FROM r WHERE r.user_id = c.user_id AND r.d = c.d
                AND r.action = 'purcharse' AND r.event_time >= c.c) AS p FROM c)
SELECT d AS event_date, count(*) AS n_viewed, count(c) AS n_clicked,
       count(*) FILTER (WHERE p) AS n_purchased
FROM p GROUP BY d
"""


def session_device_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: distinct devices and the browser and OS families used.

    A session spanning several devices or families is a shared account, a
    synced session, or a hijacked one. Family sets are small (a few names),
    so they are gathered per session.
    """
    from logloom.plans.approx import BROWSER_RULES, OS_RULES, family_of

    rows = journey_rows(read_stored_logs(spark, tables_dir)).groupBy(
        "user_id", "event_time", "device").agg(F.count(F.lit(1)).alias("n"))
    tagged = tag_sessions(rows)
    d = F.col("device")
    fam = tagged.select(
        "user_id", "session_start", "n", "device",
        F.when(d.isNotNull(), family_of(d, BROWSER_RULES)).alias("browser"),
        F.when(d.isNotNull(), family_of(d, OS_RULES)).alias("os"),
    )
    return fam.groupBy("user_id", "session_start").agg(
        F.sum("n").alias("n_events"),
        F.countDistinct("device").alias("n_devices"),
        F.array_sort(F.collect_set("browser")).alias("browser_families"),
        F.array_sort(F.collect_set("os")).alias("os_families"),
    ).withColumn("multi_device", F.col("n_devices") > 1)
