"""Logs for other readers: complete days for reports, and anonymised rows for people outside."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from logloom.functions.decode import decode_logs
from logloom.operators.storage import commit_folder, make_folder, path_exists
from logloom.plans.progress import locate_batches, read_commits
from logloom.plans.topic import log_records
from logloom.schema import LOG_COLUMNS
from logloom.session import use_utc, work_dir
from logloom.sources.tables import read_stored_logs
from logloom.sources.topics import RECORD_KEY
from logloom.streaming.ingest import POSITIONED_SCHEMA

PUBLISHED_SCHEMA = StructType([*POSITIONED_SCHEMA.fields, StructField("broker_date", DateType())])


def day_status(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per broker date: its records, those that no committed batch has stored, and whether it is complete.

    A day is complete once all its records are stored and a later day has begun.
    ``records`` are distinct, with position and timestamp.
    """
    stored = locate_batches(records.select(*RECORD_KEY), commits.where(F.col("committed_at").isNotNull())).select(*RECORD_KEY, F.lit(1).alias("stored")).distinct()
    days = records.join(stored, RECORD_KEY, "left").groupBy(F.to_date("timestamp").alias("broker_date")).agg(
        F.count(F.lit(1)).alias("n_records"), F.count(F.when(F.col("stored").isNull(), 1)).alias("n_not_stored"))
    newest = records.select(F.to_date(F.max("timestamp"))).scalar()
    return days.withColumn("complete", (F.col("n_not_stored") == 0) & (F.col("broker_date") < newest))


def publish_days(records: DataFrame, commits: DataFrame, folder: str) -> DataFrame:
    """Add every complete day that ``folder`` doesn't hold yet, and return the days held back.

    Days are written aside and then moved in, each by one rename, so readers see a
    day's rows all at once. A run that stops halfway is made up for by the next one.
    """
    spark = records.sparkSession
    status = day_status(records, commits).persist()
    try:
        complete = [r.broker_date for r in status.where("complete").select("broker_date").collect()]
        new = [day for day in complete if not path_exists(spark, f"{folder}/broker_date={day}")]
        if new:
            staged = work_dir(spark, "days")
            rows = decode_logs(records.withColumn("broker_date", F.to_date("timestamp")).where(F.col("broker_date").isin(new)), keep=[*RECORD_KEY, "broker_date"])
            rows.hint("rebalance", "broker_date").write.partitionBy("broker_date").parquet(staged)
            for day in new:
                if not commit_folder(spark, f"{staged}/broker_date={day}", f"{folder}/broker_date={day}"):
                    raise OSError(f"{day} could not be moved to {folder}")
        return spark.createDataFrame(status.where("not complete").drop("complete").toArrow())
    finally:
        status.unpersist()


def publish_complete_days(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The log topic's records of all days that the ingest has stored completely, for report readers."""
    use_utc(spark)
    work = work or work_dir(spark, "published")
    make_folder(spark, f"{work}/days")
    held_back = publish_days(log_records(spark, tables_dir, ["timestamp", "value"]), read_commits(spark, tables_dir), f"{work}/days")
    held_back.write.mode("overwrite").parquet(f"{work}/held_back")
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{work}/days").select("broker_date", *RECORD_KEY, *LOG_COLUMNS)


#: Users that a device and place must have in common to be shared.
LEAST_USERS = 10


def anonymise(logs: DataFrame, secret: str, least_users: int = LEAST_USERS) -> DataFrame:
    """``logs`` by the hour, with pseudonyms for users and without rare devices and places.

    A device goes where fewer than ``least_users`` users share it and the place; then
    a place goes where still fewer share what is left. The same ``secret`` gives the
    same pseudonyms, and without it they can't be worked out from a user's id.
    """
    def users(rows: DataFrame) -> DataFrame:
        return rows.groupBy("device", "location").agg(F.countDistinct("user_id").alias("n"))

    def thinned(rows: DataFrame, rare: DataFrame, *lost: str) -> DataFrame:
        known = rare.where(F.col("n") < least_users).select(F.col("device").alias("d"), F.col("location").alias("l"), F.lit(True).alias("rare"))
        joined = rows.join(known, F.col("device").eqNullSafe(F.col("d")) & F.col("location").eqNullSafe(F.col("l")), "left")
        return joined.select(*(F.when(F.col("rare").isNull(), F.col(c)).alias(c) if c in lost else c for c in rows.columns))

    keyed = lambda text: F.sha2(F.concat(F.lit(secret), text), 256)
    trios = logs.select("user_id", "device", "location").distinct()
    first = users(trios)
    second = users(thinned(trios, first, "device"))
    rows = thinned(thinned(logs, first, "device"), second, "device", "location")
    return rows.select(F.date_trunc("hour", "event_time").alias("hour_start"), keyed(keyed(F.col("user_id"))).alias("pseudonym"), "action", "device", "location")


def share_anonymised_logs(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """An export of the stored logs that gives no user away, written apart from the log table.

    Without a ``secret`` each export has one of its own, which is then forgotten.
    """
    folder = f"{work_dir(spark, 'shared')}/logs"
    anonymise(read_stored_logs(spark, tables_dir), secret or secrets.token_hex(32)).write.parquet(folder)
    return spark.read.parquet(folder)
