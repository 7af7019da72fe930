"""How likely each user is to purchase in the coming week, learned from the weeks before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.decode import decode_logs
from logloom.plans.topic import log_records
from logloom.plans.users import journey_rows
from logloom.schema import LOG_COLUMNS, PURCHASES
from logloom.session import cut_lineage
from logloom.sources.tables import read_stored_logs

WEEK = dt.timedelta(days=7)
#: What counts as recent, in days before the cut.
RECENT_DAYS = (1, 3, 7, 14)
#: Weeks that the model learns to predict, each from the events before it.
TRAINING_WEEKS = 3


def day_counts(logs: DataFrame) -> DataFrame:
    """Per user and UTC day: events, purchases, cart events, views and last event, from which all features are made."""
    action = F.col("action")
    count = lambda *values: F.count(F.when(action.isin(*values), 1))
    return journey_rows(logs).groupBy("user_id", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), count(*PURCHASES).alias("purchases"), count("add_to_cart").alias("carts"), count("view", "click").alias("views"))


MEASURES = ("events", "purchases", "carts", "views")
FEATURES = [f"{m}_{d}" for m in MEASURES for d in RECENT_DAYS] + ["days_active", "days_since"]


def features(days: DataFrame, cut: dt.date) -> DataFrame:
    """Each user's features from the days before ``cut``; users without an event in that time have none."""
    age = F.date_diff(F.lit(cut), "day")
    recent = [F.log1p(F.sum(F.when(age <= d, F.col(m)).otherwise(0))).alias(f"{m}_{d}") for m in MEASURES for d in RECENT_DAYS]
    return days.where((age > 0) & (age <= 4 * RECENT_DAYS[-1])).groupBy("user_id").agg(
        *recent, F.log1p(F.count(F.lit(1))).alias("days_active"), F.log1p(F.min(age)).alias("days_since"))


def labelled(days: DataFrame, cut: dt.date) -> DataFrame:
    """:func:`features` before ``cut``, with whether the user purchased in the week from ``cut`` on."""
    bought = days.where((F.col("day") >= F.lit(cut)) & (F.col("day") < F.lit(cut + WEEK)) & (F.col("purchases") > 0)).select("user_id", F.lit(1.0).alias("label")).distinct()
    return features(days, cut).join(bought, "user_id", "left").fillna(0.0, ["label"])


def train(days: DataFrame, end: dt.date) -> PipelineModel:
    """A model of the last weeks before ``end``; no feature sees the week that it predicts."""
    samples = [labelled(days, end - (i + 1) * WEEK) for i in range(TRAINING_WEEKS)]
    rows = samples[0]
    for more in samples[1:]:
        rows = rows.unionByName(more)
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
             LogisticRegression(regParam=0.01, maxIter=50)]
    return Pipeline(stages=steps).fit(cut_lineage(rows))


def score(model: PipelineModel, users: DataFrame) -> DataFrame:
    """``users`` with ``purchase_probability``."""
    return model.transform(users).withColumn("purchase_probability", vector_to_array("probability")[1])


def all_days(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dt.date]:
    """Daily counts of the stored and the retained events, and the day after the newest record."""
    records = log_records(spark, tables_dir, ["timestamp", "value"])
    end = records.agg(F.to_date(F.max("timestamp"))).first()[0] + dt.timedelta(days=1)
    logs = read_stored_logs(spark, tables_dir).unionByName(decode_logs(records).select(*LOG_COLUMNS))
    return cut_lineage(day_counts(logs)), end


def purchase_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recent user's probability to purchase within the next seven days, to target offers."""
    days, end = all_days(spark, tables_dir)
    return score(train(days, end), features(days, end)).select(
        "user_id", "purchase_probability", F.expm1(f"purchases_{RECENT_DAYS[-1]}").cast("long").alias("recent_purchases"))
