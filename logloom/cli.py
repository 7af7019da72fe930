"""Run one logloom job from the command line.

    python -m logloom.cli daily_action_activity --tables /data/applog --show 20
    spark-submit --py-files logloom.zip logloom/cli.py hourly_event_counts --tables DIR --out OUT

``--tables`` is the folder holding the input tables as ``<name>.parquet``.
With ``--out`` the result is written as Parquet (the folder must not exist);
otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from logloom.plans import (
    activity, approx, generate, ingest, live, merge, models, progress, storage, topic, users,
)

MODULES = (activity, users, topic, progress, ingest, storage, live, approx, generate, merge, models)


# Functions of the job shape that are building blocks, not jobs: readers of an
# input table or stream, and the stored-table declaration.
READERS = {"envelope_stream", "log_records", "read_commits", "read_envelopes", "stored_log_table"}


def jobs() -> dict:
    """Every public job of the form ``job(spark, tables_dir) -> DataFrame``, by name."""
    found = {}
    for mod in MODULES:
        for name, fn in vars(mod).items():
            if name in READERS or name.startswith("_"):
                continue
            if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
                params = list(getattr(fn, "__code__", None).co_varnames[:2]) if hasattr(fn, "__code__") else []
                if params == ["spark", "tables_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    registry = jobs()
    parser = argparse.ArgumentParser(description="Run a logloom job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("--tables", required=True, help="folder holding <name>.parquet input tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"logloom-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
