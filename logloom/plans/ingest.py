"""Ingest jobs over landed topic records: stream, backfill, exactly-once, quarantine.

Each job reads the landed envelope files as a file stream (the broker form
reads the topic with ``logloom.sources.topics.read_topic_stream`` and runs the
same transforms), drains what is available, registers the resulting folder in
the catalog and returns the stored table. Output and checkpoint live in the
folder ``work``. A job that is run again with the same one continues where it
stopped; without one, a new folder under the session's checkpoint root is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from logloom.functions.decode import decode_logs
from logloom.operators.catalog import create_database, register_table
from logloom.operators.storage import (
    append_parquet,
    make_folder,
    timestamp_encoding,
    path_exists,
    with_event_date,
)
from logloom.plans.activity import daily_activity
from logloom.schema import LOG_COLUMNS, LOG_SCHEMA, LOG_TOPIC
from logloom.session import use_utc, work_dir
from logloom.sources.tables import read_log_table, table_path
from logloom.sources.topics import RECORD_KEY, distinct_records, of_topic, read_envelope_file_stream, read_envelope_files
from logloom.streaming.growing import declare_growing_table, start_growing_ingest
from logloom.streaming.ingest import (
    POSITIONED_SCHEMA,
    log_stream,
    start_exactly_once_ingest,
    start_ingest,
    start_offsets_at,
    start_quarantine_ingest,
    with_rejection,
)
from logloom.streaming.runner import run_to_completion

DATABASE = "applog_db"
LOG_TABLE = f"{DATABASE}.app_logs"
#: Landed records: one file or folder of files, or several that share the prefix.
ENVELOPE_TABLES = "log_envelopes*"

DATED_SCHEMA = StructType(LOG_SCHEMA.fields + [StructField("event_date", DateType())])


def envelope_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """The landed envelope table of ``tables_dir`` read as a file stream."""
    return read_envelope_file_stream(spark, table_path(tables_dir, ENVELOPE_TABLES), max_files_per_trigger=max_files)


def _empty_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` so it can be registered and read (with a schema) before data lands."""
    make_folder(spark, path)


def ingest_to_table(spark: SparkSession, envelopes_stream: DataFrame, table: str = LOG_TABLE,
                    partition_by_date: bool = False, work: str | None = None) -> DataFrame:
    """Run the at-least-once ingest to completion and return the registered table.

    Without dates, the table's older parts can be compacted while it grows (``streaming.growing``).
    """
    use_utc(spark)
    work = work or work_dir(spark, "ingest")
    path, ckpt = f"{work}/logs", f"{work}/checkpoint"
    if partition_by_date:
        _empty_folder(spark, path)
        run_to_completion(start_ingest(envelopes_stream, path, ckpt, partition_by_date=True))
        create_database(spark, table.split(".")[0])
        register_table(spark, table, path, DATED_SCHEMA, partition_by=["event_date"])
        return spark.table(table)
    declare_growing_table(spark, table, path)
    run_to_completion(start_growing_ingest(log_stream(envelopes_stream), table, path, ckpt))
    return spark.table(table).select(*LOG_COLUMNS)


def ingest_topic_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The streaming ingest: app-logs records decoded and appended, table registered."""
    return ingest_to_table(spark, envelope_stream(spark, tables_dir), work=work)


def daily_activity_end_to_end(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Ingest the topic, register the table, then count events and users per day and action."""
    ingest_to_table(spark, envelope_stream(spark, tables_dir), work=work)
    spark.catalog.refreshTable(LOG_TABLE)
    return daily_activity(spark.table(LOG_TABLE))


def ingest_partitioned_by_date(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Ingest into a table partitioned by UTC event date (null dates in the default partition)."""
    return ingest_to_table(
        spark, envelope_stream(spark, tables_dir), f"{DATABASE}.app_logs_by_day", partition_by_date=True, work=work
    ).select(*LOG_COLUMNS, "event_date")


def ingest_exactly_once(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Each record stored once, with its position, by one committed folder per micro-batch."""
    use_utc(spark)
    work = work or work_dir(spark, "exactly-once")
    path = f"{work}/logs"
    _empty_folder(spark, path)
    run_to_completion(
        start_exactly_once_ingest(envelope_stream(spark, tables_dir), path, f"{work}/checkpoint")
    )
    return spark.read.schema(POSITIONED_SCHEMA).parquet(path).select(*LOG_COLUMNS, *RECORD_KEY)


def ingest_with_quarantine(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Ingest splitting malformed messages into a rejects table; both read back."""
    use_utc(spark)
    work = work or work_dir(spark, "quarantine")
    logs, rejects = f"{work}/logs", f"{work}/rejects"
    sample = with_rejection(read_envelope_files(spark, table_path(tables_dir, "log_envelopes")).limit(0))
    for p in (logs, rejects):
        _empty_folder(spark, p)
    run_to_completion(
        start_quarantine_ingest(envelope_stream(spark, tables_dir), logs, rejects, f"{work}/checkpoint")
    )
    cols = [*LOG_COLUMNS, *RECORD_KEY]
    accepted = spark.read.schema(sample.schema).parquet(logs).select(
        *cols, F.lit(False).alias("rejected"), "raw_text")
    rejected = spark.read.schema(sample.schema).parquet(rejects).select(
        *cols, F.lit(True).alias("rejected"), "raw_text")
    return accepted.unionByName(rejected)


# Start time of the "from latest" first start.
LATEST_START = dt.datetime(2026, 3, 25, tzinfo=dt.timezone.utc)


def ingest_from_latest(spark: SparkSession, landed: str, stream: DataFrame, work: str,
                       start_time: dt.datetime) -> DataFrame:
    """First start with no checkpoint: store only records after what the topic held at start.

    The per-partition start offsets are recorded beside the checkpoint on the
    first start and reused by every restart, so a restart never skips or repeats.
    """
    starts_path = f"{work}/start_offsets"
    if not path_exists(spark, f"{starts_path}/_SUCCESS"):
        start_offsets_at(read_envelope_files(spark, landed), start_time).write.mode(
            "overwrite").parquet(starts_path)
    starts = spark.read.parquet(starts_path)
    after = stream.join(starts, ["topic", "partition"], "left").where(
        F.col("start_after").isNull() | (F.col("offset") > F.col("start_after"))
    ).drop("start_after")
    path = f"{work}/logs"
    _empty_folder(spark, path)
    run_to_completion(start_ingest(after, path, f"{work}/checkpoint"))
    return read_log_table(spark, path)


def start_from_latest(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Records stored by a first start at 2026-03-25 00:00 UTC that skips the backlog."""
    use_utc(spark)
    return ingest_from_latest(
        spark, table_path(tables_dir, "log_envelopes"), envelope_stream(spark, tables_dir),
        work or work_dir(spark, "from-latest"), LATEST_START,
    )


# -- batch work on stored folders ----------------------------------------------------

def backfill(envelopes: DataFrame, log_path: str, topic: str = LOG_TOPIC) -> DataFrame:
    """Append a batch of topic history, decoded, to an existing log folder.

    Stored rows are neither compared nor rewritten: the folder gains one row per
    record read, next to the files it already has.
    """
    spark = envelopes.sparkSession
    append_parquet(decode_logs(of_topic(envelopes, topic)), log_path)
    return read_log_table(spark, log_path)


def rebuild_partition(envelopes: DataFrame, log_path: str, day: dt.date,
                      topic: str = LOG_TOPIC) -> DataFrame:
    """Replace one event-date partition of a date-partitioned log folder from the topic.

    Idempotent: the partition becomes the distinct records whose decoded event
    time falls on ``day``; other partitions are untouched.
    """
    spark = envelopes.sparkSession
    rows = with_event_date(decode_logs(distinct_records(of_topic(envelopes, topic), ["value"])))
    # Written to the partition's own folder, so that it is replaced even when no record is left.
    with timestamp_encoding(spark):
        rows.where(F.col("event_date") == F.lit(day)).drop("event_date").write.mode("overwrite").parquet(f"{log_path}/event_date={day}")
    spark.catalog.refreshByPath(log_path)
    return spark.read.parquet(log_path).where(F.col("event_date") == F.lit(day))


def store_by_date(logs: DataFrame, path: str) -> None:
    """Write log rows into one folder per UTC event date.

    Rebalancing by date gives each date folder well-sized files, splitting a
    busy date over several writers instead of one.
    """
    dated = with_event_date(logs).hint("rebalance", "event_date")
    append_parquet(dated, path, partition_by=["event_date"])


def read_time_range(spark: SparkSession, path: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows of a date-partitioned log folder with start <= event_time < end.

    The date bounds prune folders before any file is opened; the time bounds
    are pushed into the Parquet scan.
    """
    use_utc(spark)
    last_day = (end - dt.timedelta(microseconds=1)).date()
    logs = spark.read.parquet(path)
    return logs.where(
        (F.col("event_date") >= F.lit(start.date())) & (F.col("event_date") <= F.lit(last_day))
        & (F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end))
    ).select(*LOG_COLUMNS)


def ingest_landed_files(spark: SparkSession, landing: str, max_files_per_trigger: int = 1, work: str | None = None) -> DataFrame:
    """Ingest envelope files landing in a folder, at most ``max_files_per_trigger`` per batch."""
    use_utc(spark)
    work = work or work_dir(spark, "landed-ingest")
    path = f"{work}/logs"
    _empty_folder(spark, path)
    stream = read_envelope_file_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    run_to_completion(start_ingest(stream, path, f"{work}/checkpoint"))
    return read_log_table(spark, path)


PROGRESS_SCHEMA = (
    "batch_id long, n_input_rows long, input_rows_per_s double, processed_rows_per_s double, "
    "trigger_ms long, add_batch_ms long, commit_ms long"
)


def gather_progress(query) -> list[dict]:
    """The progress of each micro-batch of ``query``, in order, once it has ended.

    Spark keeps only the latest updates, so they are gathered every second while
    the query runs.
    """
    found, ended = {}, False
    while not ended:
        ended = query.awaitTermination(1)
        found |= {p["batchId"]: p for p in query.recentProgress}
    return [found[batch] for batch in sorted(found)]


def progress_report(spark: SparkSession, progress: list[dict]) -> DataFrame:
    """Per micro-batch: rows, rates and where the time went, from its recorded progress."""
    rows = []
    for p in progress:
        d = p.get("durationMs", {})
        rows.append((
            int(p["batchId"]), int(p.get("numInputRows", 0)),
            float(p.get("inputRowsPerSecond") or 0.0), float(p.get("processedRowsPerSecond") or 0.0),
            int(d.get("triggerExecution", 0)), int(d.get("addBatch", 0)),
            int(d.get("commitOffsets", 0)) + int(d.get("walCommit", 0)),
        ))
    return spark.createDataFrame(rows, PROGRESS_SCHEMA)


def ingest_progress_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest over the landed records and report each micro-batch's progress."""
    use_utc(spark)
    work = work_dir(spark, "ingest-progress")
    path = f"{work}/logs"
    _empty_folder(spark, path)
    query = start_ingest(envelope_stream(spark, tables_dir), path, f"{work}/checkpoint")
    return progress_report(spark, gather_progress(query))
