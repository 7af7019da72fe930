"""The modelled layer over raw logs: cleaned events with user, device and location dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.decode import decode_logs
from logloom.functions.text import canonical_text, trimmed_text
from logloom.plans.topic import read_envelopes
from logloom.schema import LOG_COLUMNS, PURCHASE, PURCHASES
from logloom.session import use_utc, work_dir
from logloom.sources.tables import read_stored_logs
from logloom.sources.topics import of_topic

#: Column of the fact table and the field whose values it numbers.
KEYS = {"user_key": "user_id", "device_key": "device", "location_key": "location"}


def clean_events(logs: DataFrame) -> DataFrame:
    """Distinct events with one spelling of each user, action and place, and no empty texts.

    Repeated rows go before the texts are cleaned, so each spelling of an event is cleaned once.
    """
    cleaned = {c: canonical_text(c) for c in ("user_id", "action", "location")} | {"device": trimmed_text("device")}
    rows = logs.select(*LOG_COLUMNS).distinct().select("event_time", *(cleaned[c].alias(c) for c in LOG_COLUMNS[1:]))
    rows = rows.select("event_time", *(F.when(F.col(c) != "", F.col(c)).alias(c) for c in LOG_COLUMNS[1:]))
    rows = rows.withColumn("action", F.when(F.col("action").isin(*PURCHASES), PURCHASE).otherwise(F.col("action")))
    return rows.where(F.coalesce(*(F.col(c).cast("string") for c in LOG_COLUMNS)).isNotNull()).distinct()


def write_dimension(events: DataFrame, field: str, key: str, path: str) -> DataFrame:
    """Each value of ``field`` once with a ``key`` of its own, stored in ``path``.

    Keys are numbers that every writing task hands out from a range of its own. They
    hold from the moment they are stored, which is why the table is read back.
    """
    values = events.select(field).where(F.col(field).isNotNull()).distinct()
    values.select(F.monotonically_increasing_id().alias(key), field).write.parquet(path)
    return events.sparkSession.read.parquet(path)


def build_warehouse(logs: DataFrame, root: str) -> DataFrame:
    """Write the dimension tables and the fact table below the new folder ``root``, and return the facts."""
    spark = logs.sparkSession
    clean_events(logs).write.parquet(f"{root}/events")
    facts = events = spark.read.parquet(f"{root}/events")
    for key, field in KEYS.items():
        facts = facts.join(write_dimension(events, field, key, f"{root}/{field}"), field, "left")
    facts.select(*LOG_COLUMNS, *KEYS).write.parquet(f"{root}/facts")
    return spark.read.parquet(f"{root}/facts")


def model_log_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact table of all stored and retained events, with keys into user, device and location tables."""
    use_utc(spark)
    recent = decode_logs(of_topic(read_envelopes(spark, tables_dir)))
    return build_warehouse(read_stored_logs(spark, tables_dir).unionByName(recent), work_dir(spark, "warehouse"))
