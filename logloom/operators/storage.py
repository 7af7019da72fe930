"""Writing the log table: appends, INT96 timestamps, date partitions, rewrites.

Rewrites (compaction, dedup) never touch the files a table points at. They
write a new version folder and then repoint the catalog table in one metadata
operation, so readers see the old version or the new one, never a mix, and the
old files stay for readers still scanning them.
"""

from __future__ import annotations

import contextlib
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.catalog import quote, register_table, table_location

INT96_CONF = "spark.sql.parquet.outputTimestampType"

# Target size of a compacted file, and the stored size of one log row used to
# turn it into a row count (measured on stored log Parquet: ~60-120 bytes).
TARGET_FILE_BYTES = 256 * 1024 * 1024
STORED_ROW_BYTES = 96


@contextlib.contextmanager
def timestamp_encoding(spark: SparkSession, encoding: str = "INT96"):
    """Write Parquet timestamps as ``encoding`` inside the block.

    This is a session setting (a writer option is ignored), so it is set and
    then restored. INT96 is what older Hive-era readers of the folder expect.
    """
    old = spark.conf.get(INT96_CONF)
    spark.conf.set(INT96_CONF, encoding)
    try:
        yield
    finally:
        spark.conf.set(INT96_CONF, old)


def append_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                   int96: bool = True) -> None:
    """Add ``df``'s rows to the Parquet folder ``path``, keeping what is there."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if int96:
        with timestamp_encoding(df.sparkSession):
            writer.parquet(path)
    else:
        writer.parquet(path)


def with_event_date(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Add ``event_date``, the UTC date of the event; null times give a null date."""
    return df.withColumn("event_date", F.to_date(time_col))


def overwrite_partitions(df: DataFrame, path: str, int96: bool = True) -> None:
    """Replace exactly the date partitions present in ``df``; others stay as they are."""
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        writer = df.write.mode("overwrite").partitionBy("event_date")
        if int96:
            with timestamp_encoding(spark):
                writer.parquet(path)
        else:
            writer.parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", old)


def stored_bytes(spark: SparkSession, location: str) -> int:
    """Bytes under a folder (or file), from the file system's metadata alone."""
    fs, p = _fs(spark, location)
    return int(fs.getContentSummary(p).getLength())


def file_count(rows: DataFrame, input_bytes: int, target_bytes: int) -> int:
    """How many files of about ``target_bytes`` to write ``rows`` to, one by each task.

    Well-packed files hold many more rows than their size tells, so the rows count as well.
    """
    return max(1, math.ceil(input_bytes / target_bytes), math.ceil(rows.count() / rows_per_file(target_bytes)))


def rows_per_file(target_bytes: int) -> int:
    return max(1, target_bytes // STORED_ROW_BYTES)


def rewrite_table(spark: SparkSession, table: str, rows: DataFrame, new_location: str,
                  target_bytes: int = TARGET_FILE_BYTES, int96: bool = True,
                  input_bytes: int | None = None) -> DataFrame:
    """Write ``rows`` as (unpartitioned) table ``table``'s next version and swap the table onto it.

    Files are sized to about ``target_bytes``: the stored size of the current
    version (or ``input_bytes``) and the number of rows fix the number of output
    partitions, and ``maxRecordsPerFile`` caps any that come out larger.
    """
    if spark.catalog.getTable(table) and [c for c in spark.catalog.listColumns(table) if c.isPartition]:
        raise ValueError(f"{table} is partitioned; rewrite its partitions with overwrite_partitions")
    if input_bytes is None:
        input_bytes = stored_bytes(spark, table_location(spark, table))
    writer = rows.repartition(file_count(rows, input_bytes, target_bytes)).write.mode("errorifexists").option(
        "maxRecordsPerFile", rows_per_file(target_bytes)
    )
    if int96:
        with timestamp_encoding(spark):
            writer.parquet(new_location)
    else:
        writer.parquet(new_location)
    spark.sql(f"ALTER TABLE {quote(table)} SET LOCATION '{new_location}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def compact_table(spark: SparkSession, table: str, new_location: str,
                  target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite a table grown by many small files into files of about ``target_bytes``."""
    spark.catalog.refreshTable(table)
    return rewrite_table(spark, table, spark.table(table), new_location, target_bytes)


def dedup_table(spark: SparkSession, table: str, new_location: str,
                target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Replace a table's rows by its distinct rows (nulls equal), returning copy counts."""
    spark.catalog.refreshTable(table)
    rows = spark.table(table)
    counts = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n_copies"))
    counts = counts.checkpoint(eager=True)
    rewrite_table(spark, table, counts.drop("n_copies"), new_location, target_bytes)
    return counts


__all__ = [
    "append_parquet", "compact_table", "dedup_table", "overwrite_partitions", "register_table",
    "rewrite_table", "table_location", "timestamp_encoding", "with_event_date",
]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def commit_folder(spark: SparkSession, staged: str, final: str) -> bool:
    """Move a fully written folder into place with one rename (atomic on HDFS and POSIX)."""
    fs, src = _fs(spark, staged)
    _, dst = _fs(spark, final)
    fs.mkdirs(dst.getParent())
    return bool(fs.rename(src, dst))


def begin_run(spark: SparkSession, folder: str) -> int:
    """The number of a new run, from 1, after all those noted in ``folder``."""
    fs, p = _fs(spark, folder)
    fs.mkdirs(p)
    run_no = len(fs.listStatus(p)) + 1
    fs.mkdirs(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, str(run_no)))
    return run_no


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, sorted; none if it doesn't exist."""
    fs, p = _fs(spark, path)
    return sorted(entry.getPath().getName() for entry in fs.listStatus(p)) if fs.exists(p) else []


def make_folder(spark: SparkSession, path: str) -> None:
    """Create an (empty) folder so a table can be declared over it before data lands."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)
