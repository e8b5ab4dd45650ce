"""Micro-batch behaviour of the stream jobs: several batches, restarts,
midnight, late rows and bounded state.  Each batch is one small file written
here; the device ids, log bodies, phone numbers and change images are made
up for the tests."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopstream import schemas
from shopstream.streaming import devices

JUNE = dt.datetime(2020, 6, 1, tzinfo=dt.timezone.utc)


def _ms(day, hh, mm):
    return int((JUNE + dt.timedelta(days=day - 1, hours=hh, minutes=mm)).timestamp() * 1000)


def _write_batch(folder, n, rows):
    table = pa.table({"log_offset": pa.array([r[0] for r in rows], pa.int64()),
                      "collector": pa.array(["c"] * len(rows), pa.string()),
                      "received_ms": pa.array([r[1] for r in rows], pa.int64()),
                      "body": pa.array([r[2] for r in rows], pa.string())})
    pq.write_table(table, os.path.join(folder, f"batch-{n:03d}.parquet"))


def _startup(mid):
    return json.dumps({"type": "startup", "mid": mid, "uid": "1", "os": "ios"})


BATCHES = [
    [("a", 1, 1, 0), ("a", 1, 1, 5)],
    [("a", 1, 12, 0), ("b", 1, 12, 0)],
    [("c", 1, 23, 59), ("c", 2, 0, 0)],
    [("b", 1, 3, 0), ("a", 2, 0, 10)],
    [("d", 1, 23, 50)],
    [("e", 3, 12, 0)],
    [("f", 3, 13, 0)],
    [("z", 1, 10, 0), ("g", 3, 2, 0), ("a", 2, 9, 0)],
]


def test_dau_by_hour_follows_the_dau_stream(spark, scratch):
    src = os.path.join(scratch, "src")
    out = os.path.join(scratch, "out")
    os.makedirs(src)
    offset = 0
    for n, batch in enumerate(BATCHES[:4]):
        rows = []
        for mid, day, hh, mm in batch:
            rows.append((offset, _ms(day, hh, mm), _startup(mid)))
            offset += 1
        _write_batch(src, n, rows)
    stream = spark.readStream.schema(schemas.APP_LOGS).option("maxFilesPerTrigger", 1).parquet(src)
    dau = devices.start_dau_stream(stream, os.path.join(out, "dau"), late_days=1).await_all()
    got = {(r.log_date.day, r.log_hour): r.dau for r in devices.read_dau_by_hour(spark, dau.outputs["batches"]).collect()}
    assert got == {(1, "01"): 1, (1, "12"): 1, (1, "23"): 1, (2, "00"): 2}


def test_late_days_are_repaired_once(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    os.makedirs(src)
    batches = [[(0, "a", 1, 9), (1, "b", 1, 5)], [(2, "c", 4, 1), (0, "a", 1, 9)], [(3, "a", 1, 2), (4, "d", 1, 3), (5, "c", 4, 2)]]
    for n, batch in enumerate(batches):
        _write_batch(src, n, [(offset, _ms(day, hour, 0), _startup(mid)) for offset, mid, day, hour in batch])
        os.utime(os.path.join(src, f"batch-{n:03d}.parquet"), (n + 1, n + 1))
    stream = spark.readStream.schema(schemas.APP_LOGS).option("maxFilesPerTrigger", 1).parquet(src)
    run = devices.start_dau_stream(stream, out, late_days=1).await_all()
    figures = devices.read_set_aside(spark, run.outputs["batches"], devices.BATCH_SCHEMA).orderBy("batch_id").collect()
    assert [(r.records, r.copies, r.startups, r.late, r.added) for r in figures] == [(2, 0, 2, 0, 2), (1, 1, 1, 0, 1), (3, 0, 3, 2, 0)]
    logs = spark.read.schema(schemas.APP_LOGS).parquet(src)
    assert devices.repair_late_days(logs, run.outputs) == [dt.date(2020, 6, 1)]
    assert devices.repair_late_days(logs, run.outputs) == []
    got = sorted((r.log_date.day, r.mid, r.log_offset, r.change) for r in devices.read_repaired_dau(spark, run.outputs).collect())
    assert got == [(1, "a", 3, "replaced"), (1, "b", 1, "kept"), (1, "d", 4, "added"), (4, "c", 2, "kept")]


def _jobs_so_far(spark):
    spark.range(1).count()
    return max(spark.sparkContext.statusTracker().getJobIdsForGroup())


def test_a_small_batch_takes_few_jobs_and_its_replay_counts_no_device_twice(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    os.makedirs(src)
    for n in range(4):
        _write_batch(src, n, [(2 * n + k, _ms(1, 9, n), _startup(f"{n}-{k}")) for k in range(2)])
        os.utime(os.path.join(src, f"batch-{n:03d}.parquet"), (n + 1, n + 1))

    def hours():
        stream = spark.readStream.schema(schemas.APP_LOGS).option("maxFilesPerTrigger", 1).parquet(src)
        run = devices.start_dau_stream(stream, out, late_days=1).await_all()
        return [(r.log_hour, r.dau) for r in devices.read_dau_by_hour(spark, run.outputs["batches"]).collect()]

    before = _jobs_so_far(spark)
    assert hours() == [("09", 8)]
    assert _jobs_so_far(spark) - before < 60
    # As after a stop between a batch's last output and its commit.
    for name in ("3", ".3.crc"):
        os.remove(os.path.join(out, "_checkpoints", "dau", "commits", name))
    assert hours() == [("09", 8)]


def test_small_batches_send_few_tables_ahead_and_copies_far_apart_count_once(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    os.makedirs(src)

    def figures(first, batches):
        for n, offsets in enumerate(batches, first):
            _write_batch(src, n, [(offset, _ms(1, 9, n), _startup(str(offset))) for offset in offsets])
            os.utime(os.path.join(src, f"batch-{n:03d}.parquet"), (n + 1, n + 1))
        stream = spark.readStream.schema(schemas.APP_LOGS).option("maxFilesPerTrigger", 1).parquet(src)
        run = devices.start_dau_stream(stream, out, late_days=1).await_all()
        found = devices.read_set_aside(spark, run.outputs["batches"], devices.BATCH_SCHEMA).orderBy("batch_id").collect()
        return [(r.records, r.copies, r.added) for r in found]

    before, threshold = _jobs_so_far(spark), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    near = [(2, 0, 2), (2, 0, 2), (1, 1, 1), (2, 0, 2)]
    assert figures(0, [(1, 2), (3, 4), (1, 5), (6, 7)]) == near
    assert _jobs_so_far(spark) - before < 40
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == threshold
    assert figures(4, [(2, 50_000_000), (50_000_000, 8)]) == [*near, (1, 1, 1), (1, 1, 1)]
