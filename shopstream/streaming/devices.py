"""The live table of active devices: one row per device and UTC day, from its first start-up."""

from __future__ import annotations

import datetime as dt
import json
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.time import utc_day_range_ms
from shopstream.operators.activity import first_per_device
from shopstream.operators.logs import parse_logs, valid_startups
from shopstream.schemas import DAU_COLUMNS
from shopstream.sources.sinks import partition_values
from shopstream.sources.tables import path_exists
from shopstream.streaming.jobs import AVAILABLE_NOW, StreamRun, append_batch
from shopstream.streaming.spans import (DELIVERED, delivered_bits, merged_bits, position_block, read_spans, with_delivered,
                                        write_span)

DAU_SCHEMA = ("log_date date, mid string, uid string, os string, appid string, area string, ch string, vs string, "
              "log_type string, log_hour string, log_hour_minute string, ts long")
DAU_TABLE = DAU_SCHEMA + ", log_offset long, batch_id int"
LATE_SCHEMA = "log_offset long, " + DAU_SCHEMA
REJECTS_SCHEMA = "log_offset long, reason string, body string"
#: Figures of a micro-batch; every record is rejected, an event or a start-up.
BATCH_SCHEMA = ("batch_id int, records long, copies long, rejected long, events long, startups long, late long, added long, "
                "newest_day date, hours array<struct<log_date: date, log_hour: string, dau: long>>")
#: A batch of so many rows, from so many blocks of offsets, is parsed by all tasks and then handled by one: starting more
#: would take most of its time.
SMALL_BATCH, NEAR_BLOCKS = 100_000, 1_000
#: One task needs no shuffles, nor plans that adapt to them, nor jobs that send one side of a join ahead.
_ONE_TASK = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
#: Devices already counted on the days that are still open.
_SEEN = "log_date date, mid string, log_offset long, log_hour string"


def device_records(logs: DataFrame) -> DataFrame:
    """Log records as the device job needs them: their ``kind``, the fields of start-ups, the body of rejects.

    ``kind`` is ``startup``, ``event``, or the reason to reject the record
    (``unparseable``, ``no_mid``).
    """
    kind = (F.when(~F.col("parsed"), "unparseable").when(~F.col("is_startup"), "event")
            .when(F.col("valid_startup"), "startup").otherwise("no_mid"))
    read = parse_logs(logs).withColumn("kind", kind)
    counted = F.col("kind") == "startup"
    return read.select("log_offset", "kind", *[F.when(counted, F.col(c)).alias(c) for c in DAU_COLUMNS],
                       F.when(F.col("kind").isin("unparseable", "no_mid"), F.col("body")).alias("body"))


def start_dau_stream(logs: DataFrame, out_dir: str, late_days: int | None = 1, trigger=None) -> StreamRun:
    """Keep the table of active devices from a stream of app logs.

    A start-up is late where its day lies more than ``late_days`` before the
    newest day of earlier batches; with None, none is.  Outputs below ``out_dir``:

    * ``dau`` -- the device table, by ``log_date`` (:func:`read_dau_table`);
    * ``late`` -- late start-ups, for :func:`repair_late_days`;
    * ``rejects`` -- bodies that are no JSON object, and start-ups without a device;
    * ``batches`` -- the figures of each batch, with the new totals of the
      hours that it changed (:func:`read_dau_by_hour`).

    Each ``log_offset`` counts once, however late a copy comes: a bitmap for
    every 32,768 offsets remembers them.  The devices of open days are kept
    beside the table.  Should a batch bring an earlier start-up of a device
    already counted, as when files are read out of order, its row is added and
    readers take the one with the smallest offset.  All of this lies in shared
    storage, and a replayed batch replaces what it wrote.
    """
    run = StreamRun(outputs={k: f"{out_dir}/{k}" for k in ("dau", "late", "rejects", "batches", "repairs")})
    offsets, devices = f"{out_dir}/_state/offsets", f"{out_dir}/_state/devices"
    # What the last batch left, read from its tables after a restart.
    newest: dict[int, dt.date | None] = {-1: None}
    totals: dict[tuple, int] = {}

    def recall(spark: SparkSession, before: int) -> None:
        if before not in newest:
            newest[before] = spark.read.schema(BATCH_SCHEMA).parquet(f"{run.outputs['batches']}/batch_id={before}").first().newest_day
            totals.update({(r.log_date, r.log_hour): r.dau for r in read_dau_by_hour(spark, run.outputs["batches"], before).collect()})

    def write(batch: DataFrame, n: int) -> None:
        spark = batch.sparkSession
        recall(spark, n - 1)
        kept = batch.persist()
        usual = {name: spark.conf.get(name) for name in _ONE_TASK}
        try:
            _configure(spark, _ONE_TASK)
            size = kept.agg(F.expr("count(*) AS n"), position_block(F.min("log_offset")).alias("first"),
                            position_block(F.max("log_offset")).alias("last")).first()
            delivered = read_spans(spark, offsets, DELIVERED, n)
            small = size.n <= SMALL_BATCH and (size.n == 0 or size.last - size.first < NEAR_BLOCKS)
            if small:
                batch = batch.coalesce(1)
                delivered = delivered.where(F.col("block").between(size.first, size.last)).coalesce(1)
            else:
                _configure(spark, usual)
            once = batch.groupBy(batch.columns).agg(F.count("*").alias("times"))
            rows = with_delivered(once, "log_offset", delivered).withColumn("late", _closed(newest[n - 1], late_days)).persist()
            try:
                _write_batch(spark, rows, n, small)
            finally:
                rows.unpersist()
        finally:
            _configure(spark, usual)
            kept.unpersist()

    def _write_batch(spark: SparkSession, rows: DataFrame, n: int, small: bool) -> None:
        counts = rows.groupBy("kind", "late", "delivered").agg(
            F.count("*").alias("n"), F.sum("times").alias("times"), F.max("log_date").alias("day"))
        fresh = rows.where("not delivered")
        rest = [c for c in DAU_COLUMNS if c not in ("log_date", "mid")] + ["log_offset"]
        firsts = fresh.where("kind = 'startup' and not late").groupBy("log_date", "mid").agg(
            F.min_by(F.struct(*rest), "log_offset").alias("first"))
        keys = firsts.select("log_date", "mid")
        seen = read_spans(spark, devices, _SEEN, n).join(F.broadcast(keys) if small else keys, ["log_date", "mid"], "left_semi")
        if small:
            seen = seen.repartition(1)
        known = seen.groupBy("log_date", "mid").agg(F.min(F.struct("log_offset", "log_hour")).alias("known"))
        new = (firsts.join(known, ["log_date", "mid"], "left").where("known is null or first.log_offset < known.log_offset")
               .select("log_date", "mid", "first.*", F.col("known.log_hour").alias("old_hour")).persist())
        try:
            # What does not depend on each other runs side by side: these are small jobs.
            with ThreadPoolExecutor() as pool:
                marked = pool.submit(write_span, delivered_bits(rows, "log_offset"), offsets, n, DELIVERED, merged_bits)
                found, moves = pool.map(DataFrame.collect, (counts, new.groupBy("log_date", "log_hour", "old_hour").count()))
                marked.result()
            size = lambda *kinds: sum(r.n for r in found if not r.delivered and (not kinds or r.kind in kinds))
            late = sum(r.n for r in found if not r.delivered and r.late)
            day = max((d for d in (newest[n - 1], *(r.day for r in found)) if d is not None), default=None)
            outputs = []
            if late:
                outputs.append(lambda: _write_few(fresh.where("late").select("log_offset", *DAU_COLUMNS), run.outputs["late"], n))
            if size("unparseable", "no_mid"):
                bad = fresh.where("kind in ('unparseable', 'no_mid')").select("log_offset", F.col("kind").alias("reason"), "body")
                outputs.append(lambda: _write_few(bad, run.outputs["rejects"], n))
            if moves:
                outputs.append(lambda: append_batch(new.select(*DAU_COLUMNS, "log_offset"), run.outputs["dau"], "log_date", "mid", n,
                                                    size=sum(r["count"] for r in moves)))
            outputs.append(lambda: write_span(new.select("log_date", "mid", "log_offset", "log_hour"), devices, n, _SEEN,
                                              lambda found: _open_devices(found, day, late_days), "mid"))
            touched = set()
            for r in moves:
                for hour, change in ((r.log_hour, r["count"]), (r.old_hour, -r["count"])):
                    if hour is not None:
                        totals[r.log_date, hour] = totals.get((r.log_date, hour), 0) + change
                        touched.add((r.log_date, hour))
            figures = {"records": size(), "copies": sum(r.times for r in found) - size(), "rejected": size("unparseable", "no_mid"),
                       "events": size("event"), "startups": size("startup"), "late": late,
                       "added": sum(r["count"] for r in moves if r.old_hour is None), "newest_day": day,
                       "hours": [{"log_date": d, "log_hour": h, "dau": totals[d, h]} for d, h in sorted(touched)]}
            row = F.from_json(F.lit(json.dumps(figures, default=str)), BATCH_SCHEMA)
            outputs.append(lambda: _write_few(spark.range(0, 1, 1, 1).select(row.alias("row")).select("row.*").drop("batch_id"),
                                              run.outputs["batches"], n))
            with ThreadPoolExecutor() as pool:
                list(pool.map(lambda output: output(), outputs))
        finally:
            new.unpersist()
        newest[n] = day

    run.queries.append(device_records(logs).writeStream.foreachBatch(write)
                       .option("checkpointLocation", f"{out_dir}/_checkpoints/dau").trigger(**(trigger or AVAILABLE_NOW)).start())
    return run


def _configure(spark: SparkSession, settings: dict[str, str]) -> None:
    for name, value in settings.items():
        spark.conf.set(name, value)


def _write_few(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.coalesce(1).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _closed(newest: dt.date | None, late_days: int | None):
    """Whether a start-up's day was closed by the newest day before its batch."""
    if newest is None or late_days is None:
        return F.lit(False)
    return F.coalesce(F.col("log_date") < F.lit(newest - dt.timedelta(late_days)), F.lit(False))


def _open_devices(rows: DataFrame, newest: dt.date | None, late_days: int | None) -> DataFrame:
    """The first start-up of each device on the days that later batches may still add to."""
    first = rows.where(~_closed(newest, late_days)).groupBy("log_date", "mid").agg(
        F.min(F.struct("log_offset", "log_hour")).alias("first"))
    return first.select("log_date", "mid", "first.*")


def read_dau_table(spark: SparkSession, path: str, with_batch: bool = False) -> DataFrame:
    """The device table of :func:`start_dau_stream`: per device and day the start-up with the smallest offset.

    With ``with_batch``, also its ``log_offset`` and ``batch_id``.  A filter on
    ``log_date`` reads only those days.
    """
    columns = [*DAU_COLUMNS, "log_offset", "batch_id"]
    rows = spark.read.schema(DAU_TABLE).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], DAU_TABLE)
    first = F.min_by(F.struct(*columns[2:]), F.struct("log_offset", "batch_id")).alias("first")
    table = rows.groupBy("log_date", "mid").agg(first).select("log_date", "mid", "first.*")
    return table.select(columns if with_batch else columns[:-2])


def read_dau_by_hour(spark: SparkSession, path: str, last: int | None = None) -> DataFrame:
    """Devices per day and hour from the ``batches`` output, as the last batch that changed them left them.

    With ``last``, as they were after that batch.
    """
    figures = read_set_aside(spark, path, BATCH_SCHEMA)
    rows = (figures if last is None else figures.where(F.col("batch_id") <= last)).select("batch_id", F.inline("hours"))
    return rows.groupBy("log_date", "log_hour").agg(F.max_by("dau", "batch_id").alias("dau")).where("dau > 0")


def read_set_aside(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The ``late``, ``rejects`` or ``batches`` output with the ``batch_id`` of each row; empty if none was written."""
    if "batch_id" not in schema:
        schema += ", batch_id int"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def repair_late_days(logs: DataFrame, outputs: dict[str, str]) -> list[dt.date]:
    """Rebuild the days on which start-ups came too late for the stream, and name them.

    ``logs`` is the archive of all logs, of which only those days are read;
    ``outputs`` are those of :func:`start_dau_stream`.  The rebuilt days go to
    ``repairs``, under the last batch whose late start-ups they include, so a
    second repair finds nothing to do.  :func:`read_repaired_dau` puts them in
    place of the streamed ones.
    """
    spark = logs.sparkSession
    done = max(map(int, partition_values(spark, outputs["repairs"], "batch_id")), default=-1)
    late = read_set_aside(spark, outputs["late"], LATE_SCHEMA).where(F.col("batch_id") > done)
    touched = late.groupBy("log_date").agg(F.max("batch_id").alias("batch_id")).collect()
    if touched:
        days = sorted(r.log_date for r in touched)
        received = reduce(or_, (F.col("received_ms").between(start, end - 1) for start, end in map(utc_day_range_ms, days)))
        rows = first_per_device(valid_startups(logs.where(received)), columns=(*DAU_COLUMNS, "log_offset"))
        (rows.repartition("log_date", F.pmod(F.hash("mid"), F.lit(8))).write.mode("overwrite").partitionBy("log_date")
         .parquet(f"{outputs['repairs']}/batch_id={max(r.batch_id for r in touched)}"))
    return sorted(r.log_date for r in touched)


def read_repaired_dau(spark: SparkSession, outputs: dict[str, str]) -> DataFrame:
    """The device table with its repaired days, each row's ``log_offset`` and its ``change``.

    ``change`` is ``added`` where the stream lacked the device on that day,
    ``replaced`` where it had another start-up of it, else ``kept``.
    """
    streamed = read_dau_table(spark, outputs["dau"], with_batch=True).drop("batch_id")
    repairs = read_set_aside(spark, outputs["repairs"], DAU_TABLE)
    newest = repairs.groupBy("log_date").agg(F.max("batch_id").alias("batch_id"))
    old = streamed.select("log_date", "mid", F.col("log_offset").alias("old_offset"))
    change = (F.when(F.col("old_offset").isNull(), "added").when(F.col("old_offset") != F.col("log_offset"), "replaced")
              .otherwise("kept"))
    repaired = repairs.join(newest, ["log_date", "batch_id"], "left_semi").join(old, ["log_date", "mid"], "left")
    untouched = streamed.join(newest, "log_date", "left_anti").withColumn("change", F.lit("kept"))
    return untouched.unionByName(repaired.withColumn("change", change).drop("batch_id", "old_offset"))
