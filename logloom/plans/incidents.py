"""Where errors concentrate, and whether a release or a place is to blame."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from logloom.functions.decode import decode_logs
from logloom.functions.payload import text_of_variant
from logloom.plans.topic import log_records
from logloom.schema import ERROR, WIRE_SCHEMA

VERSIONED_SCHEMA = StructType([*WIRE_SCHEMA.fields, StructField("app_version", VariantType())])
TRAITS = ["location", "device", "app_version"]


def hourly_errors(records: DataFrame, traits: list[str]) -> DataFrame:
    """Events and errors per UTC hour and combination of ``traits``, from distinct topic records."""
    rows = decode_logs(records, schema=VERSIONED_SCHEMA).where(F.col("event_time").isNotNull())
    rows = rows.withColumn("app_version", text_of_variant(F.col("app_version")))
    return rows.groupBy(F.date_trunc("hour", "event_time").alias("hour_start"), *traits).agg(
        F.count(F.lit(1)).alias("n_events"), F.count(F.when(F.col("action") == ERROR, 1)).alias("n_errors"))


def drill_down(counts: DataFrame, traits: list[str]) -> DataFrame:
    """Each hour's errors by every subset of ``traits``, compared with the whole hour.

    ``counts`` (:func:`hourly_errors`) has one row per hour and full combination, so
    the subsets are added up from far fewer rows than there are events.
    """
    subsets = [list(s) for n in range(len(traits) + 1) for s in itertools.combinations(traits, n)]
    by_subset = counts.groupingSets([["hour_start", *s] for s in subsets], "hour_start", *traits).agg(
        F.sum("n_events").alias("n_events"), F.sum("n_errors").alias("n_errors"),
        F.concat_ws(",", *(F.when(F.grouping(t) == 0, t) for t in traits)).alias("grouped_by"))
    whole = counts.groupBy("hour_start").agg((F.sum("n_errors") / F.sum("n_events")).alias("hour_share"))
    share: Column = F.col("n_errors") / F.col("n_events")
    return by_subset.where("n_errors > 0").join(whole, "hour_start").select(
        "hour_start", "grouped_by", *traits, "n_events", "n_errors", share.alias("error_share"), (share / F.col("hour_share")).alias("lift"))


def error_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, the locations, devices and app versions, alone or combined, in which errors concentrate."""
    return drill_down(hourly_errors(log_records(spark, tables_dir, ["value"]), TRAITS), TRAITS)


def compare_versions(counts: DataFrame) -> DataFrame:
    """Each version's errors, and those that other versions would have had in its hours and places.

    ``counts`` has hour_start, location, app_version, n_events and n_errors without
    nulls. Hours and places in which only one version was in use tell nothing.
    """
    cell = Window.partitionBy("hour_start", "location")
    other = lambda c: F.sum(c).over(cell) - F.col(c)
    met = counts.select("app_version", "n_events", "n_errors", other("n_events").alias("others"), other("n_errors").alias("other_errors")).where("others > 0")
    return met.groupBy("app_version").agg(
        F.sum("n_events").alias("n_records"), F.sum("n_errors").alias("n_errors"),
        F.sum(F.col("n_events") * F.col("other_errors") / F.col("others")).alias("expected_errors"),
    ).withColumn("ratio", F.when(F.col("expected_errors") > 0, F.col("n_errors") / F.col("expected_errors")))


def release_error_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether an app version fails more often than others do at the same hours and places."""
    counts = hourly_errors(log_records(spark, tables_dir, ["value"]), ["location", "app_version"])
    return compare_versions(counts.where("location is not null and app_version is not null"))
