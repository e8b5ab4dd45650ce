"""Records of deliveries against plain Python sets, on made-up positions."""

import random

import pytest

from shopstream.operators import delivery


def _gaps(positions):
    ordered = sorted(positions)
    return [(a + 1, b - 1, b - a - 1, 10 * a, 10 * b) for a, b in zip(ordered, ordered[1:]) if b > a + 1]


def test_later_deliveries_close_gaps(spark, scratch):
    rng = random.Random(2)
    got = set()
    for part in ([5, 32_766, 32_769, 900_000], [rng.randrange(0, 400) for _ in range(300)], [32_767, 32_768, 5, 6], []):
        got |= set(part)
        rows = spark.createDataFrame([(p, 10 * p) for p in part + part[:2]], "at long, ms long")
        record = delivery.record_deliveries(spark, scratch + "/record", delivery.delivered_runs(rows, "feed", "at", "ms"))
        found = delivery.missing_ranges(record).drop("source").collect()
        assert sorted(map(tuple, found)) == _gaps(got)
