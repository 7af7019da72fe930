"""Stored-folder rewrites and catalog declarations."""

from __future__ import annotations

import glob
import tempfile

import pyarrow.parquet as pq
import pytest
from logloom.plans import warehouse
from logloom.sources.tables import read_stored_logs, table_path
from tests.helpers import bag


def writing_tasks(folder):
    """Numbers of the tasks that wrote the files of ``folder``, one for each file."""
    return sorted(f.rsplit("/part-", 1)[1][:5] for f in glob.glob(f"{folder}/*.parquet"))


def decls(spark, rows):
    schema = ("decl_id long, database string, table_name string, "
              "columns array<struct<name:string,type:string>>, file_format string, location string, "
              "external boolean, partition_columns array<string>, declared_at timestamp")
    return spark.createDataFrame(rows, schema)


def test_declarations_first_wins_case_insensitive(spark, sf):
    # Made-up declarations: names differing in case, a trailing space, a managed table.
    cols = [("event_time", "TIMESTAMP"), ("user_id", "STRING")]
    folder = tempfile.mkdtemp(prefix="decl-")
    rows = [
        (1, "Wh_Db", "Logs", cols, "PARQUET", f"{folder}/a", True, [], None),
        (2, "wh_db", "LOGS", cols, "parquet", f"{folder}/b", True, [], None),
        (3, "wh_db ", "logs", cols, "PARQUET", f"{folder}/c", True, [], None),
        (4, "wh_other", "daily", [("d", "DATE")], "PARQUET", None, False, [], None),
    ]
    out = warehouse.apply_declarations(spark, decls(spark, rows), database_prefix="t1_",
                                       database_root=f"{folder}/catalog")
    got = {(r.database, r.table_name): (r.decl_id, r.external, r.location) for r in out.collect()}
    assert got == {
        ("wh_db", "logs"): (1, True, f"{folder}/a"),
        ("wh_db ", "logs"): (3, True, f"{folder}/c"),
        ("wh_other", "daily"): (4, False, None),
    }


def test_scan_rejects_a_mismatched_declaration(spark, sf):
    folder = table_path(sf, "log_archive")
    good = [("event_time", "TIMESTAMP"), ("user_id", "STRING"), ("action", "STRING"),
            ("device", "STRING"), ("location", "STRING")]
    bad = [("event_time", "TIMESTAMP"), ("user_id", "INT")] + good[2:]
    d = decls(spark, [(1, "d", "t", good, "PARQUET", folder, True, [], None),
                      (2, "d", "t", bad, "PARQUET", folder, True, [], None)]).orderBy("decl_id").collect()
    assert bag(warehouse.scan_declared(spark, d[0], folder).collect()) == bag(read_stored_logs(spark, sf).collect())
    with pytest.raises(warehouse.DeclarationMismatch):
        warehouse.scan_declared(spark, d[1], folder)
