"""The warehouse over the stored folders: declarations, typed scans, schema checks.

A declaration (``table_declarations``) names a database, a table, its columns
and the folder holding its files. Applying declarations creates databases and
external tables over existing folders, never copying or moving files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, LongType, StringType, StructField, StructType, _parse_datatype_string,
)

from logloom.operators.catalog import quote

LISTING_SCHEMA = StructType([
    StructField("database", StringType()), StructField("table_name", StringType()),
    StructField("decl_id", LongType()), StructField("external", BooleanType()),
    StructField("location", StringType()),
])


def catalog_name(name: str) -> str:
    """A declared name as a catalog identifier.

    Names compare case-insensitively but every other character counts, so
    ``applog_db `` and ``applog_db`` are different databases. The session
    catalog only takes letters, digits and ``_``; any other character is
    written as ``_x`` and its code point in hex, which keeps names distinct.
    """
    out = []
    for ch in name.lower():
        out.append(ch if re.fullmatch(r"[a-z0-9_]", ch) else f"_x{ord(ch):x}")
    return "".join(out)


def winning_declarations(decls: DataFrame) -> DataFrame:
    """Declarations that take effect: the first, by decl_id, of each table name."""
    w = Window.partitionBy(F.lower("database"), F.lower("table_name")).orderBy("decl_id")
    return decls.withColumn("__n", F.row_number().over(w)).where(F.col("__n") == 1).drop("__n")


def rebase(location: str | None, location_map: dict[str, str]) -> str | None:
    """Map a declared location onto the folder that holds it here (longest prefix wins)."""
    if location is None:
        return None
    for prefix in sorted(location_map, key=len, reverse=True):
        if location.startswith(prefix):
            return location_map[prefix] + location[len(prefix):]
    return location


def apply_declarations(
    spark: SparkSession,
    decls: DataFrame,
    location_map: dict[str, str] | None = None,
    database_prefix: str = "",
    database_root: str | None = None,
) -> DataFrame:
    """Apply declarations in decl_id order and list the declared databases afterwards.

    ``location_map`` rebases declared folder prefixes (for example a cluster
    URI seen from another cluster); ``database_prefix`` places the databases in
    a namespace of their own; ``database_root`` holds managed tables' folders.
    Each table records its declaration in table properties, so the listing
    reports declared names and locations even where the catalog name differs.
    DDL runs on the driver by nature; the declarations are a small control
    table, one statement per declaration.
    """
    location_map = location_map or {}
    winners = winning_declarations(decls).orderBy("decl_id").collect()
    databases = []
    for d in winners:
        db = database_prefix + catalog_name(d.database)
        if db not in databases:
            databases.append(db)
            loc = f" LOCATION '{database_root}/{db}.db'" if database_root else ""
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(db)}{loc}")
        cols = ", ".join(f"`{c.name.lower()}` {c.type}" for c in d.columns)
        parts = ""
        if d.partition_columns:
            parts = " PARTITIONED BY (" + ", ".join(f"`{p.lower()}`" for p in d.partition_columns) + ")"
        where = rebase(d.location, location_map)
        loc = f" LOCATION '{where}'" if where is not None else ""
        props = {
            "decl_id": str(d.decl_id), "declared_database": d.database.lower(),
            "declared_table": d.table_name.lower(), "declared_location": d.location or "",
        }
        tbl = ", ".join(f"'{k}' = '{v.replace(chr(39), chr(92) + chr(39))}'" for k, v in props.items())
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {quote(db)}.{quote(catalog_name(d.table_name))} ({cols}) "
            f"USING {d.file_format.strip().upper()}{parts}{loc} TBLPROPERTIES ({tbl})"
        )
    return list_declared(spark, databases)


def list_declared(spark: SparkSession, databases: list[str]) -> DataFrame:
    """Tables of the given catalog databases with their declaration properties."""
    rows = []
    for db in databases:
        for t in spark.catalog.listTables(db):
            if t.isTemporary:
                continue
            props = {r.key: r.value for r in spark.sql(
                f"SHOW TBLPROPERTIES {quote(db)}.{quote(t.name)}").collect()}
            rows.append((
                props.get("declared_database", db), props.get("declared_table", t.name),
                int(props["decl_id"]) if "decl_id" in props else None,
                t.tableType == "EXTERNAL", props.get("declared_location") or None,
            ))
    return spark.createDataFrame(rows, LISTING_SCHEMA)


# -- declared schemas against stored files ----------------------------------------

def declared_schema(decl) -> StructType:
    return StructType([
        StructField(c.name.lower(), _parse_datatype_string(c.type.strip().lower())) for c in decl.columns
    ])


class DeclarationMismatch(ValueError):
    """A declared column type cannot read the values stored in the folder."""


def scan_declared(spark: SparkSession, decl, path: str) -> DataFrame:
    """Read a stored folder under a declaration, after checking it against the files.

    The stored schema comes from the Parquet footers. A declared type that
    differs from the stored one stops the job before any row is read, rather
    than returning changed or null values.
    """
    stored = {f.name.lower(): f.dataType for f in spark.read.parquet(path).schema.fields}
    want = declared_schema(decl)
    bad = [
        f"{f.name}: declared {f.dataType.simpleString()}, stored "
        f"{stored[f.name].simpleString() if f.name in stored else 'absent'}"
        for f in want.fields if stored.get(f.name) != f.dataType
    ]
    if bad:
        raise DeclarationMismatch(f"declaration {decl.decl_id} does not match {path}: " + "; ".join(bad))
    return spark.read.schema(want).parquet(path)


def schema_check(decls: DataFrame, location: str, stored: StructType) -> DataFrame:
    """Per declared column over ``location``: its declared and stored types and whether they match."""
    spark = decls.sparkSession
    stored_df = spark.createDataFrame(
        [(f.name.lower(), f.dataType.simpleString().upper()) for f in stored.fields],
        "stored_name string, stored_type string",
    )
    cols = decls.where(F.col("location") == location).select(
        "decl_id", F.posexplode("columns").alias("pos", "col")
    ).select(
        "decl_id", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("col.name").alias("column_name"), F.col("col.type").alias("declared_type"),
    )
    joined = cols.join(F.broadcast(stored_df), F.lower("column_name") == F.col("stored_name"), "left")
    return joined.select(
        "decl_id", "position", "column_name", "declared_type", "stored_type",
        F.coalesce(F.upper(F.trim("declared_type")) == F.upper(F.col("stored_type")), F.lit(False)).alias("matches"),
    )
