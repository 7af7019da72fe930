"""The ingest's progress log against the topic: lineage, lag, replay and restart.

``ingest_commits`` holds one row per planned micro-batch and topic partition:
the offset range [start_offset, end_offset) it reads and when it committed.
A record belongs to every batch whose range holds its offset; ranges may overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.decode import decode_logs
from logloom.functions.payload import is_single_json_object
from logloom.functions.decode import payload_text
from logloom.operators.ordered import offset_bucket
from logloom.plans.topic import read_envelopes
from logloom.sources.tables import read_table
from logloom.sources.topics import RECORD_KEY, distinct_records

PART = ["topic", "partition"]
BATCH = ["checkpoint", "topic", "partition"]


def read_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ingest_commits")


def locate_batches(records: DataFrame, commits: DataFrame, how: str = "inner") -> DataFrame:
    """Each record with every batch whose offset range holds it.

    Returns the record's columns plus checkpoint, batch_id, committed_at and the
    batch's range; with ``how="left"`` records outside all ranges come back with
    nulls. A range is listed once per bucket of offsets that it touches, so the
    join is on (topic, partition, bucket) and not on a handful of partitions.
    """
    ranges = commits.where("start_offset < end_offset").select(
        F.col("topic").alias("of_topic"), F.col("partition").alias("of_partition"),
        "checkpoint", "batch_id", "start_offset", "end_offset", "committed_at",
        F.explode(F.sequence(offset_bucket(F.col("start_offset")), offset_bucket(F.col("end_offset") - 1))).alias("bucket"),
    )
    holds = ((F.col("topic") == F.col("of_topic")) & (F.col("partition") == F.col("of_partition"))
             & (offset_bucket(F.col("offset")) == F.col("bucket"))
             & (F.col("offset") >= F.col("start_offset")) & (F.col("offset") < F.col("end_offset")))
    return records.join(ranges, holds, how).drop("of_topic", "of_partition", "bucket")


def batch_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every retained record with the micro-batch(es) that read it, or nulls if none did."""
    records = distinct_records(read_envelopes(spark, tables_dir), columns=[])
    located = locate_batches(records, read_commits(spark, tables_dir), how="left")
    committed = F.when(F.col("checkpoint").isNotNull(), F.col("committed_at").isNotNull())
    return located.select(*RECORD_KEY, "checkpoint", "batch_id", committed.alias("committed"))


BATCH_LINEAGE_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset" FROM log_envelopes),
m AS (SELECT r.topic, r."partition", r."offset", c.checkpoint, c.batch_id,
             c.committed_at IS NOT NULL AS committed
      FROM r JOIN ingest_commits c ON c.topic = r.topic AND c."partition" = r."partition"
       AND c.start_offset <= r."offset" AND r."offset" < c.end_offset)
SELECT * FROM m
UNION ALL
SELECT topic, "partition", "offset", NULL, NULL, NULL FROM r
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.topic = r.topic AND m."partition" = r."partition"
                  AND m."offset" = r."offset")
"""


def ingest_batch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and partition: records read, records that cannot decode, commit latency."""
    env = read_envelopes(spark, tables_dir)
    records = distinct_records(
        env.select(*RECORD_KEY, (~is_single_json_object(payload_text("value"))).alias("bad")), ["bad"]
    )
    commits = read_commits(spark, tables_dir)
    located = locate_batches(records, commits)
    per_batch = located.groupBy("checkpoint", "batch_id", *PART).agg(
        F.count(F.lit(1)).alias("n_records"), F.count(F.when(F.col("bad"), 1)).alias("n_unparseable")
    )
    seconds = (F.unix_micros("committed_at") - F.unix_micros("planned_at")) / F.lit(1e6)
    return commits.join(per_batch, ["checkpoint", "batch_id", *PART], "left").select(
        "checkpoint", "batch_id", "partition",
        F.coalesce("n_records", F.lit(0)).alias("n_records"),
        F.coalesce("n_unparseable", F.lit(0)).alias("n_unparseable"),
        seconds.alias("commit_seconds"),
    )


def replay_uncommitted_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-read from the topic exactly the ranges of batches that never committed."""
    pending = read_commits(spark, tables_dir).where(F.col("committed_at").isNull())
    # Few records are pending, so they are found before copies are removed.
    located = locate_batches(read_envelopes(spark, tables_dir).select(*RECORD_KEY, "value"), pending).select(
        *RECORD_KEY, "value", "checkpoint", "batch_id").distinct()
    return decode_logs(located, keep=[*RECORD_KEY, "batch_id"]).select(
        "event_time", "user_id", "action", "device", "location", *RECORD_KEY, "batch_id"
    )


def resume_points(commits: DataFrame) -> DataFrame:
    """Where a restart of each checkpoint resumes, per partition.

    The last batch B is re-run over its recorded range when it never committed;
    reading then continues from B's end as batch B + 1.
    """
    last = commits.groupBy(*BATCH).agg(
        F.max_by(F.struct("batch_id", "start_offset", "end_offset", "committed_at"), "batch_id").alias("b")
    )
    rerun = F.col("b.committed_at").isNull()
    return last.select(
        *BATCH,
        F.col("b.batch_id").alias("last_batch"),
        F.when(rerun, F.col("b.start_offset")).otherwise(F.col("b.end_offset")).alias("resume_offset"),
        F.col("b.end_offset").alias("rerun_end"),
        rerun.alias("rerun"),
    )


def resume_ingest_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retained records a restarted ingest reads, and the batch carrying each."""
    points = resume_points(read_commits(spark, tables_dir))
    records = distinct_records(read_envelopes(spark, tables_dir), columns=[])
    joined = records.join(points, PART).where(F.col("offset") >= F.col("resume_offset"))
    in_rerun = F.col("rerun") & (F.col("offset") < F.col("rerun_end"))
    return joined.select(
        "checkpoint", *RECORD_KEY,
        F.when(in_rerun, F.col("last_batch")).otherwise(F.col("last_batch") + 1).alias("batch_id"),
    )


RESUME_INGEST_AFTER_STOP_SQL = """
WITH last AS (
  SELECT checkpoint, topic, "partition", arg_max(struct_pack(batch_id, start_offset, end_offset,
         committed_at), batch_id) AS b
  FROM ingest_commits GROUP BY 1, 2, 3),
p AS (SELECT checkpoint, topic, "partition", b.batch_id AS last_batch,
             CASE WHEN b.committed_at IS NULL THEN b.start_offset ELSE b.end_offset END AS resume_offset,
             b.end_offset AS rerun_end, b.committed_at IS NULL AS rerun FROM last),
r AS (SELECT DISTINCT topic, "partition", "offset" FROM log_envelopes)
SELECT p.checkpoint, r.topic, r."partition", r."offset",
       CASE WHEN p.rerun AND r."offset" < p.rerun_end THEN p.last_batch ELSE p.last_batch + 1 END AS batch_id
FROM r JOIN p ON r.topic = p.topic AND r."partition" = p."partition"
WHERE r."offset" >= p.resume_offset
"""


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each checkpoint trails the topic per partition, in offsets and records."""
    commits = read_commits(spark, tables_dir)
    committed = commits.groupBy(*BATCH).agg(
        F.max_by(F.when(F.col("committed_at").isNotNull(), F.col("end_offset")),
                 F.when(F.col("committed_at").isNotNull(), F.col("batch_id"))).alias("committed_offset")
    )
    offsets = read_envelopes(spark, tables_dir).select(*RECORD_KEY).distinct()
    latest = offsets.groupBy(*PART).agg((F.max("offset") + 1).alias("latest_offset"))
    behind = offsets.join(committed, PART).where(
        F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))
    ).groupBy(*BATCH).agg(F.count(F.lit(1)).alias("lag_records"))
    return (
        committed.join(latest, PART, "left")
        .join(behind, BATCH, "left")
        .select(
            *BATCH, "committed_offset", "latest_offset",
            (F.col("latest_offset") - F.col("committed_offset")).alias("lag_offsets"),
            F.coalesce("lag_records", F.lit(0)).alias("lag_records"),
        )
    )


CONSUMER_LAG_SQL = """
WITH c AS (SELECT checkpoint, topic, "partition",
                  arg_max(end_offset, batch_id) FILTER (WHERE committed_at IS NOT NULL) AS committed_offset
           FROM ingest_commits GROUP BY 1, 2, 3),
o AS (SELECT DISTINCT topic, "partition", "offset" FROM log_envelopes),
l AS (SELECT topic, "partition", max("offset") + 1 AS latest_offset FROM o GROUP BY 1, 2)
SELECT c.checkpoint, c.topic, c."partition", c.committed_offset, l.latest_offset,
       l.latest_offset - c.committed_offset AS lag_offsets,
       (SELECT count(*) FROM o WHERE o.topic = c.topic AND o."partition" = c."partition"
          AND (c.committed_offset IS NULL OR o."offset" >= c.committed_offset)) AS lag_records
FROM c LEFT JOIN l ON c.topic = l.topic AND c."partition" = l."partition"
"""


def consumer_group_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each of the broker's consumer groups trails the topic per partition, in offsets, records and time.

    A group's position is its newest commit, which may lie before earlier ones.
    """
    groups = read_table(spark, tables_dir, "consumer_offsets").groupBy("group_id", *PART).agg(
        F.max_by("committed_offset", "commit_id").alias("committed_offset"))
    records = read_envelopes(spark, tables_dir).groupBy(*RECORD_KEY).agg(F.min("timestamp").alias("at"))
    latest = records.groupBy(*PART).agg((F.max("offset") + 1).alias("latest_offset"))
    unread = records.join(groups, PART).where(
        F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))
    ).groupBy(F.col("group_id").alias("reader"), *PART).agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("oldest_unread_at"))
    behind = unread.withColumnsRenamed({"topic": "of_topic", "partition": "of_partition"})
    same = (F.col("group_id").eqNullSafe(F.col("reader")) & (F.col("topic") == F.col("of_topic"))
            & (F.col("partition") == F.col("of_partition")))
    return groups.join(latest, PART, "left").join(behind, same, "left").select(
        "group_id", *PART, "committed_offset", "latest_offset",
        (F.col("latest_offset") - F.col("committed_offset")).alias("lag_offsets"),
        F.coalesce("n", F.lit(0)).alias("lag_records"), "oldest_unread_at")


CONSUMER_GROUP_LAG_SQL = """
WITH g AS (SELECT group_id, topic, "partition", arg_max_null(committed_offset, commit_id) AS committed_offset
           FROM consumer_offsets GROUP BY 1, 2, 3)
SELECT g.*, l.latest_offset, l.latest_offset - g.committed_offset AS lag_offsets,
       coalesce(u.n, 0) AS lag_records, u.oldest AS oldest_unread_at
FROM g
LEFT JOIN (SELECT topic, "partition", max("offset") + 1 AS latest_offset FROM log_envelopes GROUP BY 1, 2) AS l
  ON l.topic = g.topic AND l."partition" = g."partition"
LEFT JOIN (SELECT g.group_id, g.topic, g."partition", count(DISTINCT e."offset") AS n, min(e."timestamp") AS oldest
           FROM g JOIN log_envelopes AS e ON e.topic = g.topic AND e."partition" = g."partition"
            AND (g.committed_offset IS NULL OR e."offset" >= g.committed_offset) GROUP BY 1, 2, 3) AS u
  ON u.group_id IS NOT DISTINCT FROM g.group_id AND u.topic = g.topic AND u."partition" = g."partition"
"""


def ingest_latency_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker hour: how long records waited from broker receipt to being committed.

    Each distinct record is traced to the committed batch of each checkpoint
    that read it; latency is that batch's commit time minus the record's broker
    time, in seconds. Exact nearest-rank percentiles per (checkpoint, hour).
    """
    from logloom.operators.quantiles import nearest_rank_percentiles

    env = read_envelopes(spark, tables_dir)
    records = distinct_records(env, columns=["timestamp"])
    commits = read_commits(spark, tables_dir).where(F.col("committed_at").isNotNull())
    located = locate_batches(records, commits)
    lat = located.select(
        "checkpoint", F.date_trunc("hour", "timestamp").alias("hour_start"),
        ((F.unix_micros("committed_at") - F.unix_micros("timestamp")) / F.lit(1e6)).alias("latency_s"),
    )
    prof = nearest_rank_percentiles(
        lat, ["checkpoint", "hour_start"], "latency_s", [50, 95, 99],
        ["p50_latency_s", "p95_latency_s", "p99_latency_s"],
    )
    return prof.select("checkpoint", "hour_start", F.col("n_rows").alias("n_records"),
                       "p50_latency_s", "p95_latency_s", "p99_latency_s")


INGEST_LATENCY_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM log_envelopes),
l AS (SELECT c.checkpoint, timezone('UTC', date_trunc('hour', r."timestamp" AT TIME ZONE 'UTC')) AS hour_start,
             (epoch_us(c.committed_at) - epoch_us(r."timestamp")) / 1e6 AS latency_s
      FROM r JOIN ingest_commits c ON c.topic = r.topic AND c."partition" = r."partition"
       AND c.start_offset <= r."offset" AND r."offset" < c.end_offset AND c.committed_at IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY checkpoint, hour_start ORDER BY latency_s) AS rn,
             count(*) OVER (PARTITION BY checkpoint, hour_start) AS n FROM l)
SELECT checkpoint, hour_start, any_value(n) AS n_records,
       max(latency_s) FILTER (WHERE rn = greatest(1, ceil(n * 0.50))) AS p50_latency_s,
       max(latency_s) FILTER (WHERE rn = greatest(1, ceil(n * 0.95))) AS p95_latency_s,
       max(latency_s) FILTER (WHERE rn = greatest(1, ceil(n * 0.99))) AS p99_latency_s
FROM k GROUP BY 1, 2
"""
