"""Properties that hold on any input: hourly counts sum to the daily total,
redelivered copies change nothing, and within the lateness horizon the
streaming DAU keys do not depend on how the log is cut into micro-batches."""

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopstream import schemas
from shopstream.operators import activity, orders
from shopstream.sources.tables import read_table
from shopstream.streaming import devices

DATES = ["2025-03-01", "2025-03-15", "2025-03-30"]


@pytest.mark.parametrize("date", DATES)
def test_hours_sum_to_the_day(spark, sf001, date):
    logs = read_table(spark, sf001, "app_logs")
    entries = read_table(spark, sf001, "change_entries")
    total = activity.dau_total(logs, date).first().dau
    assert sum(r.dau for r in activity.dau_by_hour(logs, date).collect()) == total
    assert sum(r.today for r in activity.realtime_hour_dau(logs, date).collect()) == total
    assert activity.cumulative_dau(logs, date).collect()[-1].cumulative_dau == total
    amount = orders.order_amount_total(entries, date).first().order_amount
    assert sum(r.order_amount for r in orders.order_amount_by_hour(entries, date).collect()) == amount
    assert sum(r.today for r in orders.realtime_hour_order_amount(entries, date).collect()) == amount


def test_copies_change_nothing(spark, sf001):
    logs = read_table(spark, sf001, "app_logs")
    twice = logs.unionByName(logs)
    for fn in (activity.dau_table, activity.device_first_seen):
        assert sorted(fn(twice).collect()) == sorted(fn(logs).collect())
    assert activity.startup_count(twice, "2025-03-15").first() == activity.startup_count(logs, "2025-03-15").first()
    entries = read_table(spark, sf001, "change_entries")
    assert orders.order_amount_total(entries.unionByName(entries), "2025-03-15").first() == \
        orders.order_amount_total(entries, "2025-03-15").first()


def _write(folder, name, rows):
    pq.write_table(pa.table({"log_offset": pa.array([r[0] for r in rows], pa.int64()),
                             "collector": pa.array(["c"] * len(rows), pa.string()),
                             "received_ms": pa.array([r[1] for r in rows], pa.int64()),
                             "body": pa.array([r[2] for r in rows], pa.string())}),
                   os.path.join(folder, name))


@pytest.mark.parametrize("cuts", [[], [7], [3, 11, 12]])
def test_stream_keys_do_not_depend_on_batch_cuts(spark, scratch, cuts):
    # Made-up start-ups of 4 devices over two days, in arrival order.
    t0 = 1741996800000
    rows = []
    for i in range(16):
        body = json.dumps({"type": "startup", "mid": f"m{i % 4}", "area": f"a{i}"})
        rows.append((i, t0 + i * 3 * 3_600_000, body))
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    bounds = [0, *cuts, len(rows)]
    for n, (a, b) in enumerate(zip(bounds, bounds[1:])):
        _write(src, f"part-{n:03d}.parquet", rows[a:b])
    stream = spark.readStream.schema(schemas.APP_LOGS).option("maxFilesPerTrigger", 1).parquet(src)
    run = devices.start_dau_stream(stream, os.path.join(scratch, "out"), late_days=1).await_all()
    got = sorted((r.log_date, r.mid, r.area) for r in devices.read_dau_table(spark, run.outputs["dau"]).collect())
    batch = spark.createDataFrame([(o, "c", ms, b) for o, ms, b in rows], schemas.APP_LOGS)
    want = sorted((r.log_date, r.mid, r.area) for r in activity.dau_table(batch).collect())
    assert got == want
    assert len(got) == 8


@pytest.mark.parametrize("date", DATES)
def test_new_devices_by_hour_sum_to_new_devices(spark, sf001, date):
    logs = read_table(spark, sf001, "app_logs")
    total = activity.new_devices(logs, date).first().new_devices
    assert sum(r.new_devices for r in activity.new_devices_by_hour(logs, date).collect()) == total
