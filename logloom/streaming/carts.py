"""Reminders for abandoned carts: something put in, then an hour without a purchase.

Cart events and purchases are stored by the hour they happened in. A micro-batch
reads back only the hours that its rows or the advance of time can change, so its
cost doesn't grow with the age of the stream. Late rows correct earlier reminders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampType

from logloom.operators.ordered import time_bucket
from logloom.operators.storage import path_exists
from logloom.schema import ADD_TO_CART, PURCHASES
from logloom.streaming.runner import HOUR, read_hours, start, store_by_hour

WAIT_MICROS = HOUR * 1_000_000
CART_SCHEMA = StructType([StructField("user_id", StringType()), StructField("cart_time", TimestampType()), StructField("abandoned", BooleanType())])


def cart_moments(logs: DataFrame) -> DataFrame:
    """(user_id, event_time, added, bought): the times at which a user filled a cart or purchased."""
    added, bought = F.col("action") == ADD_TO_CART, F.col("action").isin(*PURCHASES)
    return logs.where(added | bought).groupBy("user_id", "event_time").agg(
        F.bool_or(added).alias("added"), F.bool_or(bought).alias("bought"))


def judge_carts(moments: DataFrame, now: int) -> DataFrame:
    """(user_id, cart_time, abandoned) of every cart event; ``now`` is in microseconds since 1970.

    Each hour is judged with a copy of the following one. So a group holds two hours
    of one user at most, however active that user is.
    """
    once = moments.groupBy("user_id", "event_time").agg(F.bool_or("added").alias("added"), F.bool_or("bought").alias("bought"))
    hour = time_bucket(F.col("event_time"), HOUR)
    shared = once.withColumn("of_hour", F.explode(F.array(hour, hour - 1)))
    following = F.lead(F.unix_micros("event_time")).over(Window.partitionBy("user_id", "of_hour").orderBy("event_time"))
    ends = F.unix_micros("event_time") + WAIT_MICROS
    quiet = ~F.col("bought") & (F.coalesce(following, ends + 1) > ends)
    judged = shared.withColumn("abandoned", quiet & (ends < now))
    return judged.where((F.col("of_hour") == hour) & F.col("added")).select("user_id", F.col("event_time").alias("cart_time"), "abandoned")


def start_cart_reminders(logs: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write each micro-batch's new and corrected judgements to ``root/carts/batch=<number>``.

    A cart's latest judgement holds. A batch that is replayed after a crash replaces its own.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.persist()
        try:
            newest = rows.select(F.max(F.unix_micros("event_time"))).first()[0]
            hours = store_by_hour(cart_moments(rows), "event_time", f"{root}/moments", batch_id)
        finally:
            rows.unpersist()
        earlier = f"{root}/clock/batch={batch_id - 1}"
        before = spark.read.parquet(earlier).first()[0] if path_exists(spark, earlier) else None
        now = max((t for t in (newest, before) if t is not None), default=None)
        spark.createDataFrame([(now,)], "now long").coalesce(1).write.mode("overwrite").parquet(f"{root}/clock/batch={batch_id}")
        if now is None:
            return
        touched = sorted({h - back for h in hours for back in (0, 1)})

        def changed(hour: Column) -> Column:
            ended = hour <= (now - WAIT_MICROS) // WAIT_MICROS
            if before is not None:
                ended &= hour >= (before - WAIT_MICROS) // WAIT_MICROS
            return hour.isin(touched) | ended

        moments = read_hours(spark, f"{root}/moments", cart_moments(batch).schema, lambda hour: changed(hour) | changed(hour - 1))
        judged = judge_carts(moments, now).where(changed(time_bucket(F.col("cart_time"), HOUR)))
        judged.write.mode("overwrite").parquet(f"{root}/carts/batch={batch_id}")

    rows = logs.where("user_id is not null and event_time is not null").select("user_id", "event_time", "action")
    return start(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch), trigger)
