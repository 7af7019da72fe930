"""Topic records (envelopes): from a broker, or landed as Parquet files.

Both forms give Spark's topic-source schema (key, value, topic, partition,
offset, timestamp, timestampType), so every transform downstream is the same.
The broker form uses Spark's Kafka source and needs its connector on the
classpath; the file form uses Spark's own file source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.schema import ENVELOPE_SCHEMA, LOG_TOPIC
from logloom.session import use_utc

RECORD_KEY = ["topic", "partition", "offset"]


def read_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = LOG_TOPIC,
    starting_offsets: str = "latest",
    fail_on_data_loss: bool = False,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to a topic as an unbounded table of envelopes.

    ``starting_offsets`` applies only on a first start; afterwards the query's
    checkpoint decides. With ``fail_on_data_loss`` false the stream keeps going
    when retention deleted offsets it had not read yet.
    """
    use_utc(spark)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def replay_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = LOG_TOPIC,
    starting_offsets: str = "earliest",
    ending_offsets: str = "latest",
) -> DataFrame:
    """A topic's retained records between two positions, as a batch table (backfill).

    Positions are ``earliest``/``latest`` or per-partition JSON, e.g.
    ``{"app-logs": {"0": 1200, "1": -2}}``.
    """
    use_utc(spark)
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("endingOffsets", ending_offsets)
        .option("failOnDataLoss", "false")
        .load()
    )


def read_envelope_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed envelope files (a Parquet file or folder) as a batch table."""
    use_utc(spark)
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def read_envelope_file_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Envelope files landing in ``folder`` as a stream, oldest first.

    ``folder`` may be a pattern that matches several files or folders;
    ``max_files_per_trigger`` bounds each micro-batch.
    """
    use_utc(spark)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def of_topic(envelopes: DataFrame, topic: str = LOG_TOPIC) -> DataFrame:
    return envelopes.where(F.col("topic") == topic)


def distinct_records(envelopes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (topic, partition, offset): redelivered copies removed.

    A topic position holds exactly one record, so copies are identical rows
    and a plain ``distinct`` over the position and the wanted ``columns`` (all
    columns by default) removes them. That runs as a hash aggregation with
    map-side combining; deduplicating on the key alone would carry the payload
    through ``first()`` and fall back to a sort-based aggregation. A retried
    payload at a new offset is a different record and stays.
    """
    if columns is not None:
        envelopes = envelopes.select(*RECORD_KEY, *[c for c in columns if c not in RECORD_KEY])
    return envelopes.distinct()


def landed_copies(envelopes: DataFrame) -> DataFrame:
    """Each record once, with ``n_copies``, the number of times it landed.

    Copies are identical rows, so grouping on every column is grouping on the
    position; it runs as a hash aggregation (only the count is buffered).
    """
    cols = ["key", "value", "timestamp", "timestampType"]
    return envelopes.groupBy(*RECORD_KEY, *cols).agg(F.count(F.lit(1)).alias("n_copies")).select(
        *RECORD_KEY, *cols, "n_copies"
    )
