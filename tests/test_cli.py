"""The command-line runner finds every job and runs one."""

from __future__ import annotations

from logloom import cli


def test_runs_a_job_to_a_folder(spark, sf, tmp_path):
    out = str(tmp_path / "hourly")
    assert cli.main(["hourly_event_counts", "--tables", sf, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
