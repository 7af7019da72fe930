"""The streaming ingest: topic envelopes in, typed log rows appended to Parquet.

Modes:

* at least once (default, the original job's behaviour): ``foreachBatch``
  appends each decoded micro-batch to the log folder. A crash between the write
  and the checkpoint commit writes that batch again.
* exactly once: each batch is staged and committed by an atomic folder
  rename that a replay detects and skips; redelivered copies of a record
  (same topic, partition, offset) are removed exactly, within the batch and
  against what is already stored for the batch's offset span.
* quarantine: malformed messages go to a rejects folder with their raw text
  and position instead of becoming all-null rows.
* partitioned: rows go to one folder per UTC event date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from logloom.functions.decode import decode_logs, epoch_to_timestamp, payload_text
from logloom.functions.payload import with_defect
from logloom.operators.ordered import offset_bucket
from logloom.operators.storage import (
    append_parquet,
    commit_folder,
    folder_names,
    path_exists,
    timestamp_encoding,
    with_event_date,
)
from logloom.schema import LOG_COLUMNS, LOG_SCHEMA, LOG_TOPIC
from logloom.sources.topics import RECORD_KEY, distinct_records
from logloom.streaming.runner import start

#: Column of the folders that exactly-once rows lie in, and the offsets that each of them covers.
OFFSET_RANGE, RANGE_OFFSETS = "offset_range", 1 << 24
POSITIONED_SCHEMA = StructType([
    *LOG_SCHEMA.fields, StructField("topic", StringType()), StructField("partition", IntegerType()), StructField("offset", LongType())])

REJECT_CLASSES = ("null_payload", "empty_payload", "not_json_object", "bad_event_time")


def log_stream(envelopes: DataFrame, topic: str = LOG_TOPIC, keep=()) -> DataFrame:
    """The topic's records decoded to log rows (one per record)."""
    return decode_logs(envelopes.where(F.col("topic") == topic), keep=keep)


def start_ingest(
    envelopes: DataFrame,
    log_path: str,
    checkpoint: str,
    topic: str = LOG_TOPIC,
    trigger: dict | None = None,
    partition_by_date: bool = False,
    run_no: int | None = None,
) -> StreamingQuery:
    """At-least-once ingest: decode and append each micro-batch to ``log_path``.

    With ``run_no``, a first column of that name tells which run stored a row.
    """
    rows = log_stream(envelopes, topic)
    if run_no is not None:
        rows = rows.select(F.lit(run_no).alias("run_no"), "*")
    if partition_by_date:
        rows = with_event_date(rows)
    parts = ["event_date"] if partition_by_date else None

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        append_parquet(batch, log_path, partition_by=parts)

    writer = rows.writeStream.option(
        "checkpointLocation", checkpoint
    ).foreachBatch(append_batch)
    return start(writer, trigger)


def start_exactly_once_ingest(
    envelopes: DataFrame,
    log_path: str,
    checkpoint: str,
    topic: str = LOG_TOPIC,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Exactly-once ingest keeping lineage (topic, partition, offset) on every row.

    Each micro-batch is written to ``_staging`` and committed by one rename to
    ``batch=<query>-<number>``, where the query's id belongs to its checkpoint, so
    that a new checkpoint's batches get names of their own; a batch replayed after a crash finds its folder
    committed and writes nothing, and readers never list the staging area.
    Copies of a record are removed within the batch and against the rows
    already stored for the same partitions and offset span, which is exact and
    keeps no state that grows with the topic. Rows lie in folders by range of
    offsets, so that a batch opens only files of the ranges it spans.
    """
    spark = envelopes.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        name = f"batch={spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
        final = f"{log_path}/{name}"
        if path_exists(spark, final):
            return
        recs = distinct_records(batch.where(F.col("topic") == topic)).persist()
        try:
            span = recs.groupBy("topic", "partition").agg(
                F.min("offset").alias("lo"), F.max("offset").alias("hi"))
            seen = _stored_keys(spark, log_path, span)
            recs_new = recs if seen is None else recs.join(seen, RECORD_KEY, "left_anti")
            rows = decode_logs(recs_new, keep=RECORD_KEY).select(*LOG_COLUMNS, *RECORD_KEY)
            staged = f"{log_path}/_staging/{name}"
            ranged = rows.withColumn(OFFSET_RANGE, offset_bucket(F.col("offset"), RANGE_OFFSETS))
            with timestamp_encoding(spark):
                ranged.sortWithinPartitions(OFFSET_RANGE, *RECORD_KEY).write.mode("overwrite").partitionBy(OFFSET_RANGE).parquet(staged)
            # A batch without new rows has no ranges and leaves no folder; replayed, it is empty again.
            filled = any(name.startswith(OFFSET_RANGE) for name in folder_names(spark, staged))
            if filled and not commit_folder(spark, staged, final):
                raise OSError(f"{staged} could not be moved to {final}")
        finally:
            recs.unpersist()

    writer = envelopes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return start(writer, trigger)


def _stored_keys(spark, log_path: str, span: DataFrame) -> DataFrame | None:
    """Positions already committed in ``log_path`` within each partition's offset span."""
    try:
        stored = spark.read.schema(POSITIONED_SCHEMA).option("basePath", log_path).parquet(f"{log_path}/batch=*")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    # One row for each partition of the topic.
    ranges = sorted({number for s in span.collect() for number in range(s.lo // RANGE_OFFSETS, s.hi // RANGE_OFFSETS + 1)})
    return stored.where(F.col(OFFSET_RANGE).isin(ranges)).select(*RECORD_KEY).join(span, ["topic", "partition"]).where(
        F.col("offset").between(F.col("lo"), F.col("hi"))).select(*RECORD_KEY)


def with_rejection(envelopes: DataFrame) -> DataFrame:
    """Decoded rows with lineage, ``rejected``, ``reason`` and the payload's ``raw_text``.

    Both the accepted and the rejected folder keep position and raw text, so a
    stored row can always be traced back to the message it came from. The
    payload is parsed once as a key map and once against the schema.
    """
    rows = with_defect(envelopes, keep=RECORD_KEY)
    return rows.select(
        epoch_to_timestamp(F.col("wire.event_time")).alias("event_time"),
        *[F.col(f"wire.{c}").alias(c) for c in LOG_COLUMNS[1:]],
        *RECORD_KEY,
        F.col("defect").isin(*REJECT_CLASSES).alias("rejected"),
        payload_text("value").alias("raw_text"),
        F.col("defect").alias("reason"),
    )


def start_quarantine_ingest(
    envelopes: DataFrame,
    log_path: str,
    rejects_path: str,
    checkpoint: str,
    topic: str = LOG_TOPIC,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Ingest that sends malformed messages to ``rejects_path`` with raw text and position."""
    rows = with_rejection(envelopes.where(F.col("topic") == topic))

    def split_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            append_parquet(batch.where(~F.col("rejected")).drop("rejected", "reason"), log_path)
            append_parquet(batch.where(F.col("rejected")).drop("rejected"), rejects_path)
        finally:
            batch.unpersist()

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(split_batch)
    return start(writer, trigger)


def start_offsets_at(envelopes_now: DataFrame, start_time: dt.datetime,
                     topic: str = LOG_TOPIC) -> DataFrame:
    """Per partition, the last offset already present at ``start_time``.

    A first start "from latest" reads only records after these offsets.
    """
    return (
        envelopes_now.where((F.col("topic") == topic) & (F.col("timestamp") < F.lit(start_time)))
        .groupBy("topic", "partition")
        .agg(F.max("offset").alias("start_after"))
    )
