"""The order table at any moment, from stored versions of what the change feed had done by then.

A version keeps the last change of every order, deletes included, so an old
entry that is delivered again never revives an order.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators.cdc import ORDER_TABLE, feed_changes, typed_order
from shopstream.schemas import ORDER_INFO
from shopstream.sources.sinks import child_names

VERSION = f"id long, entry_id long, row_no int, event_type string, row {ORDER_INFO.simpleString()}"


def _versions(spark: SparkSession, root: str) -> list[tuple[int, int, str]]:
    """The stored versions: the time and the newest entry that each reflects, and its folder."""
    found = [(m, name) for name in child_names(spark, root) if (m := re.match(r"upto=(-?\d+),entry=(-?\d+)$", name))]
    return sorted((int(m[1]), int(m[2]), f"{root}/{name}") for m, name in found
                  if "_SUCCESS" in child_names(spark, f"{root}/{name}"))


def write_order_version(entries: DataFrame, root: str, upto_ms: int) -> DataFrame:
    """Store and return the last change of every order up to ``upto_ms``, as a new version below ``root``.

    Only changes that the newest version before does not reflect are read and folded in.
    """
    spark = entries.sparkSession
    newest_entry = entries.agg(F.max("entry_id")).first()[0] or 0
    before = [v for v in _versions(spark, root) if v[0] <= upto_ms]
    new = entries.where(F.col("execute_ms") <= upto_ms)
    if before:
        new = new.where((F.col("execute_ms") > before[-1][0]) | (F.col("entry_id") > before[-1][1]))
    last = feed_changes(new, ORDER_TABLE).where("id is not null").groupBy("id").agg(
        F.max(F.struct("entry_id", "row_no")).alias("at"),
        F.max_by(F.struct("event_type", "after"), F.struct("entry_id", "row_no")).alias("last"))
    changes = last.select("id", "at.*", "last.event_type", F.struct(*typed_order(F.col("last.after"))).alias("row"))
    if before:
        both = changes.unionByName(spark.read.schema(VERSION).parquet(before[-1][2]))
        changes = both.groupBy("id").agg(F.max_by(F.struct(*both.columns[1:]), F.struct("entry_id", "row_no")).alias("v")).select(
            "id", "v.*")
    path = f"{root}/upto={upto_ms},entry={newest_entry}"
    if path not in [v[2] for v in before]:
        changes.write.parquet(path)
    return spark.read.schema(VERSION).parquet(path)


def orders_as_of(orders: DataFrame, version: DataFrame, entries: DataFrame, as_of_ms: int) -> DataFrame:
    """The orders that existed at ``as_of_ms``, which ``version`` reflects.

    An order's last change by then decides.  One that only changed later was as
    its first later change found it, and an order without changes is as stored.
    """
    later = feed_changes(entries.where(F.col("execute_ms") > as_of_ms), ORDER_TABLE).where("id is not null")
    found = later.groupBy("id").agg(
        F.min_by(F.struct("event_type", "before"), F.struct("entry_id", "row_no")).alias("next"))
    changed = version.select("id", "event_type", "row").join(found, "id", "full_outer")
    was = F.when(F.col("event_type").isNotNull(), F.when(F.col("event_type") != "DELETE", F.col("row"))).when(
        F.col("next.event_type") != "INSERT", F.struct(*typed_order(F.col("next.before"))))
    there = changed.select(F.col("id").alias("key"), was.alias("was")).where("was is not null")
    columns = [F.col("was")[c].alias(c) for c in ORDER_INFO.fieldNames() if c != "id"]
    return there.select(F.col("key").alias("id"), *columns).unionByName(
        orders.select(ORDER_INFO.fieldNames()).join(changed, "id", "left_anti"))
