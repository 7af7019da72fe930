"""Read stored tables: the Parquet log folder and the operational tables beside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.schema import LOG_SCHEMA
from logloom.session import use_utc


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def read_log_table(spark: SparkSession, path: str, refresh: bool = True) -> DataFrame:
    """The stored log rows under the fixed log schema.

    Another writer (the streaming ingest) keeps adding files, and Spark caches a
    folder's file list, so the list is refreshed first unless told otherwise.
    """
    use_utc(spark)
    if refresh:
        spark.catalog.refreshByPath(path)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_stored_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log table stored by earlier ingest runs (``log_archive``)."""
    return read_log_table(spark, table_path(tables_dir, "log_archive"))
