"""Dashboard metrics served from the maintained tables.

The dashboard polls every few seconds, so its queries read the DAU table and
the order table (kept by the stream jobs or the batch rebuilds), both
partitioned by date: a date filter prunes to one or two partitions instead of
scanning the raw log.  Results equal the raw-log queries of
:mod:`shopstream.operators.activity` and :mod:`shopstream.operators.orders`.

Both tables hold one row per device-day (DAU) or per order: ``log_date,
mid, log_hour, ...`` and ``create_date, create_hour, total_amount, ...``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.time import as_date
from shopstream.operators.activity import hour_spine_fill

AMOUNT = "decimal(20,2)"


def _on(df: DataFrame, col: str, *dates) -> DataFrame:
    return df.where(F.col(col).isin([as_date(d) for d in dates]))


def dau_total(dau: DataFrame, date) -> DataFrame:
    """One row: devices active on ``date`` (rows of that DAU partition)."""
    return _on(dau, "log_date", date).agg(F.count(F.lit(1)).alias("dau"))


def dau_by_hour(dau: DataFrame, date) -> DataFrame:
    """Devices of ``date`` by the hour of their first start-up."""
    return _on(dau, "log_date", date).groupBy(F.col("log_hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("dau"))


def realtime_hour_dau(dau: DataFrame, date) -> DataFrame:
    """24-hour curve of ``date`` against the day before, from two DAU partitions."""
    d = as_date(date)
    y = d - timedelta(days=1)
    agg = _on(dau, "log_date", d, y).groupBy(F.col("log_hour").alias("hour")).agg(
        F.count_if(F.col("log_date") == F.lit(d)).alias("today"),
        F.count_if(F.col("log_date") == F.lit(y)).alias("yesterday"))
    return hour_spine_fill(agg, ["today", "yesterday"], zero=0)


def new_devices(history: DataFrame, date) -> DataFrame:
    """One row: devices whose first active day in the device history is ``date``."""
    return history.agg(F.count_if(F.col("first_date") == F.lit(as_date(date))).alias("new_devices"))


def order_amount_total(orders: DataFrame, date) -> DataFrame:
    """One row: amount of orders created on ``date`` (one order-table partition)."""
    return _on(orders, "create_date", date).agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(AMOUNT).alias("order_amount"))


def realtime_hour_order_amount(orders: DataFrame, date) -> DataFrame:
    """24-hour order amount curve of ``date`` against the day before."""
    d = as_date(date)
    y = d - timedelta(days=1)
    agg = _on(orders, "create_date", d, y).groupBy(F.col("create_hour").alias("hour")).agg(
        F.sum(F.when(F.col("create_date") == F.lit(d), F.col("total_amount"))).alias("today"),
        F.sum(F.when(F.col("create_date") == F.lit(y), F.col("total_amount"))).alias("yesterday"))
    filled = hour_spine_fill(agg, ["today", "yesterday"], zero=0)
    return filled.select("hour", *[F.coalesce(c, F.lit(0)).cast(AMOUNT).alias(c) for c in ("today", "yesterday")])


def merge_device_history(history: DataFrame | None, dau: DataFrame) -> DataFrame:
    """Fold new DAU rows into the device history (``mid, first_date,
    last_date, active_days``).  Only the new days' rows are read each time;
    the history has one row per device, so the merge is one aggregation keyed
    by device.  Re-merging a day already in the history must be avoided by
    the caller (merge each day once)."""
    new = dau.groupBy("mid").agg(F.min("log_date").alias("first_date"), F.max("log_date").alias("last_date"),
                                 F.count_distinct("log_date").alias("active_days"))
    if history is None:
        return new
    both = history.select("mid", "first_date", "last_date", "active_days").unionByName(new)
    return both.groupBy("mid").agg(F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
                                   F.sum("active_days").cast("long").alias("active_days"))


def hourly_numbers(dau: DataFrame, orders: DataFrame) -> DataFrame:
    """Active devices, new devices and order amount for every hour of every date in either table.

    Returns ``date, hour, dau, new_devices, order_amount``, 24 rows per date.
    """
    first = dau.groupBy("mid").agg(F.min("log_date").alias("_first"))
    devices = dau.join(first, "mid").groupBy(F.col("log_date").alias("date"), F.col("log_hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("dau"), F.count_if(F.col("log_date") == F.col("_first")).alias("new_devices"))
    amounts = orders.groupBy(F.col("create_date").alias("date"), F.col("create_hour").alias("hour")).agg(
        F.sum("total_amount").alias("order_amount"))
    found = devices.join(amounts, ["date", "hour"], "full_outer")
    every = F.explode(F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.lpad(h.cast("string"), 2, "0")))
    zero = lambda c, kind: F.coalesce(c, F.lit(0)).cast(kind).alias(c)
    return (found.select("date").distinct().select("date", every.alias("hour")).join(found, ["date", "hour"], "left")
            .select("date", "hour", zero("dau", "long"), zero("new_devices", "long"), zero("order_amount", AMOUNT)))
