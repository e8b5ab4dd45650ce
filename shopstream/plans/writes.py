"""Batch jobs that write query results to tables.

Every write is idempotent: re-running a job for the same input replaces what
that run wrote (its partitions or its version) and nothing else.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shopstream.functions.time import as_date
from shopstream.operators import activity, orders
from shopstream.operators.logs import on_dates
from shopstream.operators.serving import merge_device_history
from shopstream.plans.sales import sale_detail_frame
from shopstream.sources.sinks import _versions, rebuild_partitions, write_new_version
from shopstream.sources.tables import read_table
from shopstream.streaming.devices import DAU_SCHEMA


def rebuild_dau(spark: SparkSession, base_dir: str, target: str, first=None, last=None) -> None:
    """Rebuild the DAU table at ``target`` from the whole log, for the days
    ``first`` .. ``last`` (all days when not given).  Only those ``log_date``
    partitions are overwritten, and a folder written by the DAU stream is
    refused, so a repair never touches the live stream's output."""
    logs = read_table(spark, base_dir, "app_logs")
    if first is not None:
        last = first if last is None else last
        logs = on_dates(logs, first, last)
    dau = activity.dau_table(logs)
    if first is not None:
        dau = dau.where(F.col("log_date").between(F.lit(as_date(first)), F.lit(as_date(last))))
    rebuild_partitions(dau, target, "log_date")


def write_sale_detail(spark: SparkSession, base_dir: str, target: str) -> None:
    """Write the sale-detail table partitioned by ``dt`` (days present are replaced)."""
    rebuild_partitions(sale_detail_frame(spark, base_dir), target, "dt")


def append_payments(spark: SparkSession, base_dir: str, target: str, date) -> None:
    """Add the payments of ``date`` to the payment table, partitioned by
    ``pay_date``; running the same day again replaces that day's rows."""
    pays = orders.derive_payments(read_table(spark, base_dir, "order_info"), date)
    rebuild_partitions(pays.withColumn("pay_date", F.lit(as_date(date))), target, "pay_date")


def write_order_mirror(spark: SparkSession, base_dir: str, root: str) -> str:
    """Write the current order table (feed applied by id) as a new version under ``root``."""
    mirror = orders.order_mirror_upsert(read_table(spark, base_dir, "order_info"),
                                        read_table(spark, base_dir, "change_entries"))
    return write_new_version(mirror, root)


def write_user_mirror(spark: SparkSession, base_dir: str, root: str) -> str:
    """Write the current user table (feed applied by id) as a new version under ``root``."""
    mirror = orders.user_mirror_upsert(read_table(spark, base_dir, "user_info"),
                                       read_table(spark, base_dir, "change_entries"))
    return write_new_version(mirror, root)


def update_device_history(spark: SparkSession, dau_path: str, root: str, day) -> str:
    """Fold one day of the DAU table into the device history kept under
    ``root`` as versions ``v=<days since 1970>``.  The day's version is built
    from the newest earlier version, so re-running a day rebuilds the same
    version and days are merged once each; reading only the day's DAU
    partition keeps the daily cost proportional to that day's devices."""
    import datetime as _dt


    d = as_date(day)
    version = (d - _dt.date(1970, 1, 1)).days
    older = [v for v in _versions(spark, root) if v < version]
    history = spark.read.parquet(f"{root.rstrip('/')}/v={older[-1]}") if older else None
    dau = spark.read.schema(DAU_SCHEMA).parquet(dau_path).where(F.col("log_date") == F.lit(d))
    target = f"{root.rstrip('/')}/v={version}"
    merge_device_history(history, dau).write.mode("overwrite").parquet(target)
    return target
