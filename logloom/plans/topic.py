"""Audits of the topic history: decoding, copies, gaps, delays and payload health.

Inputs are the landed envelopes. Unless said otherwise, a record is counted
once however many times it landed (dedup on topic, partition, offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions.decode import decode_logs, epoch_to_timestamp, parse_once, parse_payload, payload_text
from logloom.functions.payload import payload_keys, string_field, with_defect
from logloom.operators.ordered import offset_bucket, with_previous
from logloom.operators.quantiles import nearest_rank_percentiles
from logloom.schema import LOG_COLUMNS, LOG_TOPIC
from logloom.sources.tables import read_table, table_path
from logloom.sources.topics import RECORD_KEY, distinct_records, landed_copies, of_topic, read_envelope_files


def read_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_envelope_files(spark, table_path(tables_dir, "log_envelopes"))


def log_records(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct records of the log topic, with ``columns`` besides the position (default all)."""
    return distinct_records(of_topic(read_envelopes(spark, tables_dir)), columns)


def decode_log_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed record (any topic, copies kept) as one typed log row."""
    return decode_logs(read_envelopes(spark, tables_dir))


def dedup_landed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic record once, with how many times it landed."""
    return landed_copies(read_envelopes(spark, tables_dir))


DEDUP_LANDED_RECORDS_SQL = """
SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value,
       any_value("timestamp") AS "timestamp", any_value(timestampType) AS timestampType,
       count(*) AS n_copies
FROM log_envelopes GROUP BY topic, "partition", "offset"
"""


def lost_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of offsets missing between each partition's first and last retained record.

    Each distinct offset meets its predecessor through a lag balanced by offset
    range, so a partition with most of the traffic is still split over tasks.
    """
    offsets = read_envelopes(spark, tables_dir).select("topic", "partition", "offset").distinct()
    paired = with_previous(
        offsets, key=["topic", "partition"], order=["offset"], carry=["offset"],
        bucket=offset_bucket(F.col("offset")),
    )
    gaps = paired.where(F.col("offset") - F.col("prev_offset") > 1)
    return gaps.select(
        "topic", "partition",
        (F.col("prev_offset") + 1).alias("first_missing"),
        (F.col("offset") - 1).alias("last_missing"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("n_missing"),
    )


LOST_OFFSET_RANGES_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM log_envelopes),
p AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS first_missing, "offset" - 1 AS last_missing,
       "offset" - prev - 1 AS n_missing
FROM p WHERE "offset" - prev > 1
"""


# -- event time versus broker time ---------------------------------------------

def _timed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct log records with a decodable event time, and their delay in seconds.

    The payload is parsed once; copies are removed after decoding, when only
    narrow columns are left to compare.
    """
    env = of_topic(read_envelopes(spark, tables_dir)).withColumnRenamed("timestamp", "broker_time")
    parsed = parse_once(env, parse_payload(payload_text("value")), "d", [*RECORD_KEY, "broker_time"])
    timed = parsed.select(
        *RECORD_KEY, "broker_time",
        F.col("d.event_time").alias("raw_time"),
        epoch_to_timestamp(F.col("d.event_time")).alias("event_time"),
        F.col("d.user_id").alias("user_id"), F.col("d.action").alias("action"),
    ).where(F.col("event_time").isNotNull())
    return distinct_records(timed).withColumn(
        "delay_s", F.unix_micros("broker_time") / F.lit(1e6) - F.col("raw_time")
    )


def event_time_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker hour: exact delay percentiles and counts of late and future events."""
    timed = _timed_records(spark, tables_dir).withColumn(
        "hour_start", F.date_trunc("hour", "broker_time")
    )
    prof = nearest_rank_percentiles(
        timed, ["hour_start"], "delay_s", [50, 95, 99], ["p50_delay_s", "p95_delay_s", "p99_delay_s"],
        extra_counts={"n_late": F.col("delay_s") > 3600, "n_future": F.col("delay_s") < 0},
    )
    return prof.select(
        "hour_start", F.col("n_rows").alias("n_records"), "p50_delay_s", "p95_delay_s", "p99_delay_s",
        "n_late", "n_future",
    )


def approx_hourly_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker hour: exact count and approximate delay percentiles (rank error < 1%).

    One aggregation with bounded-memory quantile sketches, merged map-side.
    """
    timed = _timed_records(spark, tables_dir)
    q = F.percentile_approx("delay_s", [0.5, 0.95, 0.99], 1000)
    agg = timed.groupBy(F.date_trunc("hour", "broker_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_records"), q.alias("q")
    )
    return agg.select(
        "hour_start", "n_records",
        F.col("q")[0].alias("p50_delay_s"), F.col("q")[1].alias("p95_delay_s"),
        F.col("q")[2].alias("p99_delay_s"),
    )


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose event happened more than an hour before the broker received them."""
    timed = _timed_records(spark, tables_dir)
    return timed.where(F.col("delay_s") > 3600).select(
        *RECORD_KEY, "event_time", "broker_time", "user_id", "action", "delay_s"
    )


# -- payload health --------------------------------------------------------------

def payload_defect_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per broker date by first payload defect (or ``ok``)."""
    recs = log_records(spark, tables_dir, ["timestamp", "value"])
    return with_defect(recs, keep=["timestamp"]).groupBy(
        F.to_date("timestamp").alias("broker_date"), "defect"
    ).agg(F.count(F.lit(1)).alias("n_records"))


def payload_key_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level payload keys and how many records carry each; flags keys outside the schema."""
    recs = log_records(spark, tables_dir, ["value"])
    keys = recs.select(F.explode(payload_keys(payload_text("value"))).alias("key_name"))
    return keys.groupBy("key_name").agg(F.count(F.lit(1)).alias("n_records")).withColumn(
        "in_schema", F.col("key_name").isin(*LOG_COLUMNS)
    )


def app_version_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker date, records per app version of the newer producer, and their share."""
    recs = log_records(spark, tables_dir, ["timestamp", "value"])
    per = recs.groupBy(
        F.to_date("timestamp").alias("broker_date"),
        string_field(payload_text("value"), "app_version").alias("app_version"),
    ).agg(F.count(F.lit(1)).alias("n_records"))
    day = Window.partitionBy("broker_date")
    return per.withColumn("share", F.col("n_records") / F.sum("n_records").over(day))


# Forms a user id arrives in, tested in this order.
UUID_PATTERN = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"


def user_id_form(uid) -> F.Column:
    ci = rf"(?i)\A{UUID_PATTERN}\z"
    return (
        F.when(uid.isNull(), "null")
        .when(F.length(uid) == 0, "empty")
        .when(uid.rlike(rf"\A{UUID_PATTERN}\z"), "uuid_lower")
        .when(uid.rlike(ci), "uuid_other_case")
        .when(F.regexp_replace(uid, r"(?U)\A\s+|\s+\z", "").rlike(ci), "padded")
        .when(uid.rlike(r"\A[0-9]+\z"), "numeric")
        .otherwise("other")
    )


def user_id_format_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many records, and distinct ids, arrive in each user-id form."""
    rows = decode_logs(log_records(spark, tables_dir, ["value"]))
    return rows.groupBy(user_id_form(F.col("user_id")).alias("user_id_form")).agg(
        F.count(F.lit(1)).alias("n_records"), F.countDistinct("user_id").alias("n_distinct")
    )


# -- producers versus their settings ------------------------------------------------

def _enabled_generators(spark: SparkSession, tables_dir: str, topic: str = LOG_TOPIC) -> DataFrame:
    gens = read_table(spark, tables_dir, "generator_configs")
    return gens.where(F.col("enabled") & (F.col("topic") == topic))


def generator_rate_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly observed message rate against the enabled generators' configured rate."""
    configured = _enabled_generators(spark, tables_dir).select(
        F.coalesce(F.sum(F.coalesce("log_rate", F.lit(0.0)) * F.col("replicas")), F.lit(0.0))
    ).scalar()
    hourly = log_records(spark, tables_dir, ["timestamp"]).groupBy(
        F.date_trunc("hour", "timestamp").alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("n_records"))
    return hourly.select(
        "hour_start", "n_records",
        (F.col("n_records") / F.lit(3600.0)).alias("observed_rate"),
        configured.cast("double").alias("configured_rate"),
    ).withColumn(
        "ratio",
        F.when(F.col("configured_rate") != 0, F.col("observed_rate") / F.col("configured_rate")),
    )


GENERATOR_RATE_CONFORMANCE_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM log_envelopes
           WHERE topic = 'app-logs'),
c AS (SELECT coalesce(sum(coalesce(log_rate, 0) * replicas), 0) AS rate FROM generator_configs
      WHERE enabled AND topic = 'app-logs')
SELECT timezone('UTC', date_trunc('hour', "timestamp" AT TIME ZONE 'UTC')) AS hour_start,
       count(*) AS n_records, count(*) / 3600.0 AS observed_rate,
       CAST(any_value(c.rate) AS DOUBLE) AS configured_rate,
       CASE WHEN any_value(c.rate) <> 0 THEN count(*) / 3600.0 / any_value(c.rate) END AS ratio
FROM r, c GROUP BY 1
"""


def _normalized(text) -> F.Column:
    return F.lower(F.regexp_replace(text, r"(?U)\A\s+|\s+\z", ""))


def unknown_action_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action values no enabled generator can emit, and whether trim+lower explains them."""
    known = _enabled_generators(spark, tables_dir).select(
        F.explode("actions").alias("known")
    ).distinct()
    rows = decode_logs(log_records(spark, tables_dir, ["value"])).where(F.col("action").isNotNull())
    counts = rows.groupBy("action").agg(F.count(F.lit(1)).alias("n_records"))
    unknown = counts.join(known, counts.action == known.known, "left_anti")
    norm = known.select(F.col("known").alias("norm_known"))
    return unknown.join(
        norm, _normalized(unknown.action) == norm.norm_known, "left"
    ).groupBy("action", "n_records").agg(
        (F.count("norm_known") > 0).alias("known_after_normalizing")
    )


def producer_retry_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker date: records with a payload, and how many repeat an earlier record's payload.

    A producer retry sends the same payload again at a new offset; a repeat
    is a record whose exact payload bytes already appeared at an earlier
    position (by broker time, then partition and offset). Records without a
    payload are not counted. Each record meets only its payload's first
    position, a one-row-per-payload table, so a very common payload does not
    turn into pairs; adaptive execution splits such a hot payload's rows.
    """
    recs = log_records(spark, tables_dir, ["timestamp", "value"]).where(F.octet_length("value") > 0)
    keyed = recs.select(
        F.sha2(F.col("value"), 256).alias("payload"),
        F.struct("timestamp", "partition", "offset").alias("pos"),
        F.to_date("timestamp").alias("broker_date"),
    )
    first = keyed.groupBy("payload").agg(F.min("pos").alias("first_pos"))
    marked = keyed.join(first, "payload").withColumn("repeat", F.col("pos") != F.col("first_pos"))
    return marked.groupBy("broker_date").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("repeat"), 1)).alias("n_repeats"),
    )


PRODUCER_RETRY_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM log_envelopes
           WHERE topic = 'app-logs' AND octet_length(value) > 0),
k AS (SELECT *, row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS rn FROM r)
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS broker_date, count(*) AS n_records,
       count(*) FILTER (WHERE rn > 1) AS n_repeats
FROM k GROUP BY 1
"""
