"""Serving-table metrics equal the raw-log metrics."""

from pyspark.sql import functions as F

from shopstream.operators import activity, orders, serving
from shopstream.operators.cdc import checked_orders, row_changes
from shopstream.operators.orders import order_stream_rows
from shopstream.sources.tables import read_table

DATE = "2025-03-15"


def test_dau_metrics_from_the_dau_table(spark, sf001):
    logs = read_table(spark, sf001, "app_logs")
    dau = activity.dau_table(logs)
    assert serving.dau_total(dau, DATE).first() == activity.dau_total(logs, DATE).first()
    assert sorted(serving.dau_by_hour(dau, DATE).collect()) == sorted(activity.dau_by_hour(logs, DATE).collect())
    assert sorted(serving.realtime_hour_dau(dau, DATE).collect()) == \
        sorted(activity.realtime_hour_dau(logs, DATE).collect())


def test_device_history_merges_day_by_day(spark, sf001):
    logs = read_table(spark, sf001, "app_logs")
    dau = activity.dau_table(logs)
    history = None
    for day in sorted(r.log_date for r in dau.select("log_date").distinct().collect())[:3]:
        history = serving.merge_device_history(history, dau.where(F.col("log_date") == day))
    rest = dau.where(F.col("log_date") > max(r.last_date for r in history.collect()))
    history = serving.merge_device_history(history, rest)
    want = activity.device_first_seen(logs).select("mid", "first_date", "last_date", "active_days")
    assert sorted(history.collect()) == sorted(want.collect())
    assert serving.new_devices(history, DATE).first()[0] == activity.new_devices(logs, DATE).first()[0]


def test_order_metrics_from_the_order_table(spark, sf001):
    entries = read_table(spark, sf001, "change_entries")
    ins = row_changes(entries, "order_info", ["INSERT"]).select("entry_id", "row_no", "after").distinct()
    table = order_stream_rows(checked_orders(ins))
    assert serving.order_amount_total(table, DATE).first() == orders.order_amount_total(entries, DATE).first()
    got = sorted(serving.realtime_hour_order_amount(table, DATE).collect())
    assert got == sorted(orders.realtime_hour_order_amount(entries, DATE).collect())
