"""Incrementally maintained tables: the stored history first, then each ingested batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.operators.storage import path_exists
from logloom.plans.ingest import envelope_stream
from logloom.session import use_utc, work_dir
from logloom.sources.tables import read_stored_logs
from logloom.streaming.ingest import log_stream
from logloom.streaming.merge import (
    HISTORY, combine_day_users, combine_places, combine_profiles, daily_activity_view, day_user_summary, location_history,
    place_summary, profile_summary, store_summary,
)
from logloom.streaming.runner import run_to_completion, start


def _run_summaries(spark: SparkSession, tables_dir: str, work: str, summarize) -> DataFrame:
    """The stored summaries of the history and of every ingested micro-batch."""
    use_utc(spark)
    path = f"{work}/summaries"
    if not path_exists(spark, f"{path}/batch={HISTORY}/_SUCCESS"):
        store_summary(summarize(read_stored_logs(spark, tables_dir)), path, HISTORY)
    writer = log_stream(envelope_stream(spark, tables_dir)).writeStream.option(
        "checkpointLocation", f"{work}/checkpoint"
    ).foreachBatch(lambda batch, batch_id: store_summary(summarize(batch), path, batch_id))
    run_to_completion(start(writer))
    return spark.read.parquet(path)


def user_profile_upsert(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Per-user profile: stored history, then every ingested micro-batch merged by user_id."""
    return combine_profiles(_run_summaries(spark, tables_dir, work or work_dir(spark, "profiles"), profile_summary))


def daily_activity_merge(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Daily activity kept current by merging each batch, late rows updating past days."""
    days = _run_summaries(spark, tables_dir, work or work_dir(spark, "daily-merge"), day_user_summary)
    return daily_activity_view(combine_day_users(days))


def user_location_history(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Where each user was and when, corrected by every ingested batch, however late its events are."""
    return location_history(combine_places(_run_summaries(spark, tables_dir, work or work_dir(spark, "places"), place_summary)))
