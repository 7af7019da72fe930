"""Synthetic log data, built on the executors, for load tests of the ingest.

Every value is a function of (seed, field, row id) through SHA-256, so the
same parameters give the same rows on any cluster size or partitioning, and a
table of any size is produced in parallel from ``spark.range``. Device and
location texts are assembled from small invented parts by rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.schema import LOG_COLUMNS, LOG_SCHEMA
from logloom.session import use_utc, work_dir
from logloom.sources.tables import read_table
from logloom.streaming.runner import run_to_completion, write_append

# Parts of invented browser user agents: platform tokens and browser families.
PLATFORMS = [
    "Windows NT 10.0; Win64; x64", "Macintosh; Intel Mac OS X 13_5", "X11; Linux x86_64",
    "Linux; Android 14; Pixel 8", "iPhone; CPU iPhone OS 17_2 like Mac OS X",
]
CLIENTS = [
    "Mozilla/5.0 ({p}) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/{v}.0.0.0 Safari/537.36",
    "Mozilla/5.0 ({p}; rv:{v}.0) Gecko/20100101 Firefox/{v}.0",
    "Mozilla/5.0 ({p}) AppleWebKit/605.1.15 (KHTML, like Gecko) Version/{m}.1 Safari/605.1.15",
    "Mozilla/5.0 ({p}) AppleWebKit/605.1.15 (KHTML, like Gecko) CriOS/{v}.0 Mobile/15E148 Safari/604.1",
]
# Parts of invented city names: a prefix (possibly empty), a stem and a suffix.
CITY_PREFIXES = ["", "North ", "South ", "East ", "West ", "New ", "Port ", "Lake "]
CITY_STEMS = ["Alder", "Brook", "Cedar", "Dun", "Elm", "Fair", "Glen", "Haven", "Iron", "Juniper",
              "Kings", "Lind", "Marsh", "Oak", "Pine", "Quarry", "Ridge", "Stone", "Thorn", "Willow"]
CITY_SUFFIXES = ["ville", "ton", "field", " Falls", " Harbor", " Springs", "burg", " Bay"]


def _hash(seed: int, field: str, ident: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(str(seed)), F.lit(field), ident.cast("string")), 256)


def _draw(seed: int, field: str, ident: Column, n: int | Column) -> Column:
    """A uniform integer in [0, n) from the hash of (seed, field, id)."""
    h = F.conv(F.substring(_hash(seed, field, ident), 1, 12), 16, 10).cast("long")
    return F.pmod(h, n if isinstance(n, Column) else F.lit(n))


def _pick(options: list[str], index: Column) -> Column:
    return F.get(F.array(*[F.lit(o) for o in options]), index.cast("int"))


def uuid4_text(seed: int, ident: Column) -> Column:
    """A lower-case version-4 UUID derived from (seed, id)."""
    h = _hash(seed, "user", ident)
    variant = F.substring(F.lit("89ab"), (F.pmod(F.conv(F.substring(h, 17, 1), 16, 10).cast("int"), 4) + 1), 1)
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-4"), F.substring(h, 14, 3),
        F.lit("-"), variant, F.substring(h, 18, 3), F.lit("-"), F.substring(h, 21, 12),
    )


def synthetic_columns(ids: DataFrame, i: Column, seed: int, actions: Column, user_pool: Column,
                      generator_id: Column, time: Column) -> DataFrame:
    """Project log columns from a key ``i`` of each row; without a ``user_pool`` each row has its own user."""
    user_key = F.coalesce(_draw(seed, "pool", i, user_pool).cast("string"), i.cast("string"))
    platform = _pick(PLATFORMS, _draw(seed, "platform", i, len(PLATFORMS)))
    client = _pick(CLIENTS, _draw(seed, "client", i, len(CLIENTS)))
    version = (_draw(seed, "version", i, 40) + 90).cast("string")
    major = (_draw(seed, "major", i, 12) + 4).cast("string")
    device = F.replace(F.replace(F.replace(client, F.lit("{p}"), platform), F.lit("{v}"), version),
                       F.lit("{m}"), major)
    location = F.concat(
        _pick(CITY_PREFIXES, _draw(seed, "prefix", i, len(CITY_PREFIXES))),
        _pick(CITY_STEMS, _draw(seed, "stem", i, len(CITY_STEMS))),
        _pick(CITY_SUFFIXES, _draw(seed, "suffix", i, len(CITY_SUFFIXES))),
    )
    return ids.select(
        time.alias("event_time"),
        uuid4_text(seed, user_key).alias("user_id"),
        F.get(actions, _draw(seed, "action", i, F.size(actions)).cast("int")).alias("action"),
        device.alias("device"),
        location.alias("location"),
        generator_id.alias("generator_id"),
    )


DEFAULT_GENERATOR = "sim-app-a"
DEFAULT_START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
DEFAULT_DURATION_S = 3600
DEFAULT_SEED = 42


def synthetic_logs(spark: SparkSession, config, duration_s: int, start: dt.datetime,
                   seed: int, rows_per_partition: int = 1_000_000) -> DataFrame:
    """The rows one generator would send over ``duration_s`` seconds from ``start``."""
    rate, replicas = config.log_rate, config.replicas or 0
    if not config.enabled or rate is None or rate != rate or rate <= 0 or not config.actions:
        n = 0
    else:
        n = int(replicas) * int(rate * duration_s)
    ids = spark.range(0, n, numPartitions=max(1, -(-n // rows_per_partition)))
    i = F.col("id")
    return synthetic_columns(
        ids, i, seed, F.lit(list(config.actions or [])).cast("array<string>"), F.lit(config.user_pool).cast("long"), F.lit(config.generator_id),
        F.timestamp_seconds(F.lit(int(start.timestamp())) + _draw(seed, "time", i, duration_s)))


def generate_synthetic_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One hour of the default generator's traffic, seeded, built on the executors."""
    use_utc(spark)
    config = read_table(spark, tables_dir, "generator_configs").where(
        F.col("generator_id") == DEFAULT_GENERATOR).first()
    return synthetic_logs(spark, config, DEFAULT_DURATION_S, DEFAULT_START, DEFAULT_SEED)


def keep_evenly(rows: DataFrame, keep: int, of: int) -> DataFrame:
    """``keep`` of every ``of`` rows, evenly spread over ``value``, which is then numbered anew without gaps."""
    before = F.floor(F.col("value") * keep / of)
    after = F.floor((F.col("value") + 1) * keep / of)
    return rows.where(after > before).withColumn("value", before.cast("long"))


def synthetic_log_stream(spark: SparkSession, configs: list, seed: int, start: dt.datetime | None = None,
                         batch_seconds: int = 60) -> DataFrame:
    """The events of all generators in ``configs`` as one endless stream at their rates.

    A cycle of ``batch_seconds`` holds every generator's share of rows. With
    ``start`` each micro-batch is one cycle whose event times begin there and
    spread evenly over it; without, rows come by the wall clock.
    """
    shares = [round(c.log_rate * c.replicas * batch_seconds) for c in configs]
    cycle, parts = sum(shares), sum(int(c.replicas) for c in configs)
    if start is None:
        # The clock gives whole rows a second, so it runs a little too fast and the rest is left out.
        per_second = -(-cycle // batch_seconds)
        rows = keep_evenly(spark.readStream.format("rate").option("rowsPerSecond", per_second).option("numPartitions", parts).load(), cycle, per_second * batch_seconds)
    else:
        rows = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", cycle).option("numPartitions", parts)
                .option("startTimestamp", int(start.timestamp() * 1000)).option("advanceMillisPerBatch", batch_seconds * 1000).load())
    generators = F.array(*(F.struct(
        F.lit(sum(shares[:n])).cast("long").alias("first"), F.lit(shares[n]).cast("long").alias("rows"), F.lit(c.generator_id).alias("id"),
        F.lit(list(c.actions)).cast("array<string>").alias("actions"), F.lit(c.user_pool).cast("long").alias("pool")) for n, c in enumerate(configs)))
    place = F.pmod("value", F.lit(cycle))
    rows = rows.select("value", "timestamp", place.alias("place"), F.get(F.filter(
        generators, lambda g: (place >= g["first"]) & (place < g["first"] + g["rows"])), F.lit(0)).alias("g"))
    within = (F.col("place") - F.col("g.first")) / F.col("g.rows") * batch_seconds
    time = F.col("timestamp") if start is None else F.timestamp_micros(F.unix_micros("timestamp") + (within * 1_000_000).cast("long"))
    return synthetic_columns(rows, F.concat_ws(":", "g.id", "value"), seed, F.col("g.actions"), F.col("g.pool"), F.col("g.id"), time)


def generate_log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One minute of all enabled generators' events as one stream, drained and read back."""
    use_utc(spark)
    configs = read_table(spark, tables_dir, "generator_configs").where(
        F.col("enabled") & (F.coalesce(F.col("log_rate"), F.lit(0.0)) > 0) & (F.col("replicas") > 0)
        & ~F.isnan(F.col("log_rate")) & (F.size("actions") > 0)
    ).orderBy("generator_id").collect()
    if not configs:
        return spark.createDataFrame([], LOG_SCHEMA).withColumn("generator_id", F.lit(None).cast("string"))
    work = work_dir(spark, "generated-stream")
    stream = synthetic_log_stream(spark, configs, DEFAULT_SEED, start=DEFAULT_START)
    run_to_completion(write_append(stream, f"{work}/logs", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/logs").select(*LOG_COLUMNS, "generator_id")
