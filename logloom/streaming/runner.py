"""Run streaming queries over the available input and hand back their tables.

A long-lived deployment starts the same queries with a processing-time
trigger; ``available_now`` runs one to completion on what has arrived, which is
how backfills, tests and scheduled catch-up runs use it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from logloom.operators.ordered import time_bucket
from logloom.operators.storage import make_folder

#: Seconds of an hour, the unit in which stored state is read back.
HOUR = 3600


def start(writer, trigger: dict | None = None) -> StreamingQuery:
    """Start a configured DataStreamWriter; default is to drain available input."""
    trigger = trigger or {"availableNow": True}
    return writer.trigger(**trigger).start()


def run_to_completion(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def write_changes(stream: DataFrame, out: str, checkpoint: str, mode: str = "update",
                  trigger: dict | None = None) -> StreamingQuery:
    """Write each micro-batch's changed result rows to ``out/batch=<id>``.

    For aggregations in update (or complete) mode: the table's current state is
    the latest version of every key, read back with :func:`latest_rows`.
    Writing per batch id is idempotent on replay: a replayed batch overwrites
    its own folder with the same rows.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    return start(writer, trigger)


def latest_rows(spark: SparkSession, out: str, key: list[str], schema=None) -> DataFrame:
    """The current result of a :func:`write_changes` table: each key's latest row.

    With the stream's ``schema`` the read also works before any batch landed.
    """
    if schema is not None:
        schema = StructType(list(schema.fields) + [StructField("batch", LongType())])
        changes = spark.read.schema(schema).parquet(out)
    else:
        changes = spark.read.parquet(out)
    return latest_changes(changes, key)


def latest_changes(changes: DataFrame, key: list[str]) -> DataFrame:
    """Each key's row of its highest ``batch``."""
    value_cols = [c for c in changes.columns if c not in key and c != "batch"]
    latest = changes.groupBy(*key).agg(
        F.max_by(F.struct(*value_cols), "batch").alias("__v")
    )
    return latest.select(*key, *[F.col(f"__v.{c}").alias(c) for c in value_cols])


def store_by_hour(rows: DataFrame, time: str, path: str, batch_id: int) -> list[int]:
    """Write a micro-batch's rows by the hour of ``time`` and return the hours written, counted from 1970.

    The list has one number for each hour that occurs in the batch.
    """
    spark, out = rows.sparkSession, f"{path}/batch={batch_id}"
    rows.withColumn("hour", time_bucket(F.col(time), HOUR)).write.mode("overwrite").partitionBy("hour").parquet(out)
    stored = spark.read.schema(StructType([*rows.schema.fields, StructField("hour", LongType())])).parquet(out)
    return [r.hour for r in stored.select("hour").distinct().collect()]


def read_hours(spark: SparkSession, path: str, schema: StructType, wanted: Callable[[Column], Column]) -> DataFrame:
    """Rows of :func:`store_by_hour` with their ``batch``; only files of ``wanted`` hours are opened."""
    dated = StructType([*schema.fields, StructField("batch", LongType()), StructField("hour", LongType())])
    return spark.read.schema(dated).parquet(path).where(wanted(F.col("hour"))).drop("hour")


def write_append(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                 partition_by: list[str] | None = None) -> StreamingQuery:
    """Exactly-once append through Spark's file sink (committed files only)."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return start(writer, trigger)


def read_appended(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """The rows of a :func:`write_append` table; none before any batch landed."""
    make_folder(spark, out)
    return spark.read.schema(schema).parquet(out)
