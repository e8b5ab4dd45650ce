"""Table-writing jobs: partition rebuilds, idempotent appends, new versions."""

import datetime as dt
import os

from pyspark.sql import functions as F

from shopstream.plans import activity as A
from shopstream.plans import orders as O
from shopstream.plans import writes


def test_rebuild_dau_touches_only_given_days(spark, sf001, scratch):
    target = os.path.join(scratch, "dau")
    writes.rebuild_dau(spark, sf001, target)
    full = spark.read.parquet(target)
    before = full.where(F.col("log_date") != dt.date(2025, 3, 15)).count()
    writes.rebuild_dau(spark, sf001, target, "2025-03-15")
    again = spark.read.parquet(target)
    assert again.count() == A.dau_batch(spark, sf001).count()
    assert again.where(F.col("log_date") != dt.date(2025, 3, 15)).count() == before


def test_payments_append_is_idempotent(spark, sf001, scratch):
    target = os.path.join(scratch, "payments")
    writes.append_payments(spark, sf001, target, "2025-03-15")
    writes.append_payments(spark, sf001, target, "2025-03-15")
    writes.append_payments(spark, sf001, target, "2025-03-16")
    got = spark.read.parquet(target)
    assert got.where(F.col("pay_date") == dt.date(2025, 3, 15)).count() == \
        O.derive_payments(spark, sf001, "2025-03-15").count()


def test_mirror_versions(spark, sf001, scratch):
    root = os.path.join(scratch, "orders")
    first = writes.write_order_mirror(spark, sf001, root)
    second = writes.write_order_mirror(spark, sf001, root)
    assert first != second
    assert spark.read.parquet(second).count() == O.order_mirror_upsert(spark, sf001).count()


def test_device_history_by_day(spark, sf001, scratch):
    dau_path = os.path.join(scratch, "dau")
    writes.rebuild_dau(spark, sf001, dau_path)
    root = os.path.join(scratch, "history")
    for day in ("2025-03-01", "2025-03-02", "2025-03-02", "2025-03-03"):
        last = writes.update_device_history(spark, dau_path, root, day)
    got = spark.read.parquet(last)
    dau = spark.read.parquet(dau_path).where(F.col("log_date") <= dt.date(2025, 3, 3))
    assert got.count() == dau.select("mid").distinct().count()
    assert got.agg(F.sum("active_days")).first()[0] == dau.count()
