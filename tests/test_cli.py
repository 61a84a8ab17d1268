"""The command line lists the jobs and runs one."""

from __future__ import annotations

from meterline import cli


def test_run_writes_parquet(spark, sf0001, scratch):
    out = f"{scratch}/out"
    assert cli.main(["run", "hourly_pickup_counts", "--data", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == cli.jobs()["hourly_pickup_counts"](spark, sf0001).count()
