"""The command line runs named queries, write jobs and stream jobs."""

import os

from shopstream.__main__ import main


def test_query_to_parquet(spark, sf001, scratch):
    out = os.path.join(scratch, "curve")
    assert main(["query", "realtime_hour_dau", sf001, "--param", "date=2025-03-15", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 24


def test_write_and_stream_once(spark, sf001, scratch):
    target = os.path.join(scratch, "payments")
    assert main(["write", "append_payments", sf001, target, "--param", "date=2025-03-15"]) == 0
    assert spark.read.parquet(target).count() > 0
    out = os.path.join(scratch, "events")
    assert main(["stream", "events", sf001, out, "--trigger", "once"]) == 0
    assert spark.read.parquet(os.path.join(out, "events")).count() > 0
