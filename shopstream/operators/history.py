"""The change feed as history: audits of stored orders and values as they were at an earlier point."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.cdc import image_has, image_text, image_value
from shopstream.functions.text import decimal_amount, whole_number
from shopstream.functions.time import parse_wall_clock
from shopstream.operators.cdc import ORDER_TABLE, USER_TABLE, feed_changes, last_change_per_id, row_changes
from shopstream.schemas import ORDER_INFO

#: Feed positions in one block of a user's history.
BLOCK_ENTRIES = 1 << 20


def _differs(image: Column, stored: Column, field) -> Column:
    """Whether a feed value is another than the stored one; columns the image lacks never differ."""
    kind = field.dataType.simpleString()
    if kind == "string":
        text = image_text(image, field.name)
        same = text.eqNullSafe(stored)
    else:
        text = image_value(image, field.name)
        value = parse_wall_clock(text) if kind == "timestamp_ntz" else decimal_amount(text, 38, 18)
        same = F.when(text.isNull(), stored.isNull()).otherwise(F.coalesce(value == stored, F.lit(False)))
    return image_has(image, field.name) & ~same


def order_reconciliation(orders: DataFrame, entries: DataFrame) -> DataFrame:
    """Orders whose stored row is not the state the feed ends in: ``order_id, problem, differing``.

    ``problem`` is ``missing``, ``deleted`` (but still stored), ``not_in_feed``
    or ``different``, and ``differing`` then names the columns.  Text is
    compared exactly and numbers by value; a value that does not fit its
    column's type differs.
    """
    last = last_change_per_id(feed_changes(entries, ORDER_TABLE), ["event_type", "after"])
    fields = sorted((f for f in ORDER_INFO.fields if f.name != "id"), key=lambda f: f.name)
    j = orders.withColumn("_stored", F.lit(True)).join(last, "id", "full_outer")
    names = F.array_compact(F.array(*[
        F.when(_differs(F.col("after"), orders[f.name], f), F.lit(f.name)) for f in fields]))
    gone, stored = F.col("event_type") == "DELETE", F.col("_stored").isNotNull()
    both = stored & F.col("event_type").isNotNull() & ~gone
    found = j.select(F.col("id").alias("order_id"), F.when(both, names).otherwise(F.array().cast("array<string>"))
                     .alias("differing"), F.when(F.col("event_type").isNull(), "not_in_feed")
                     .when(gone & stored, "deleted").when(~gone & ~stored, "missing").when(both, "different")
                     .alias("problem"))
    return (found.where(F.col("problem").isNotNull() & ((F.col("problem") != "different") | (F.size("differing") > 0)))
            .select("order_id", "problem", "differing"))


def order_user_level_then(entries: DataFrame, users: DataFrame, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """Each inserted order with the level its user had at that point of the feed.

    Returns ``order_id, user_id, total_amount, user_level``.  The level is the
    user's last one before the order, else the one that the user's first update
    replaced, else the one in ``users``.  The feed is searched in blocks of
    ``block_entries`` positions, so a user with a large share of the orders is
    spread over many tasks; a table with one row per user and block links them.
    """
    a = F.col("after")
    position = F.struct("entry_id", "row_no")
    inserts = row_changes(entries, ORDER_TABLE, ["INSERT"]).select(
        "entry_id", "row_no", whole_number(image_value(a, "id")).alias("order_id"),
        whole_number(image_value(a, "user_id")).alias("user_id"),
        decimal_amount(image_value(a, "total_amount"), 10, 2).alias("total_amount"))
    orders = (inserts.where("order_id is not null").groupBy("order_id")
              .agg(F.min_by(F.struct("entry_id", "row_no", "user_id", "total_amount"), position).alias("o"))
              .select("order_id", "o.*"))
    changes = row_changes(entries, USER_TABLE, ["INSERT", "UPDATE"]).select(
        "entry_id", "row_no", "event_type", whole_number(image_value(a, "id")).alias("user_id"),
        F.struct(image_value(a, "user_level").alias("level")).alias("now"),
        F.struct(image_value(F.col("before"), "user_level").alias("level")).alias("was")).where("user_id is not null")

    in_block = F.floor(F.col("entry_id") / block_entries)
    both = orders.withColumn("_block", in_block).unionByName(
        changes.select("entry_id", "row_no", "user_id", "now").withColumn("_block", in_block), allowMissingColumns=True)
    so_far = Window.partitionBy("user_id", "_block").orderBy("entry_id", "row_no")
    located = both.withColumn("_in_block", F.last("now", ignorenulls=True).over(so_far)).where("order_id is not null")

    ends = both.groupBy("user_id", "_block").agg(F.max_by("now", F.when(F.col("now").isNotNull(), position)).alias("_end"))
    earlier = Window.partitionBy("user_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("user_id", "_block", F.last("_end", ignorenulls=True).over(earlier).alias("_earlier"))
    first = changes.where("event_type = 'UPDATE'").groupBy("user_id").agg(F.min_by("was", position).alias("_replaced"))
    stored = users.select(F.col("id").alias("user_id"), F.struct(F.col("user_level").alias("level")).alias("_stored"))
    return (located.join(ends, ["user_id", "_block"], "left").join(first, "user_id", "left").join(stored, "user_id", "left")
            .select("order_id", "user_id", "total_amount",
                    F.coalesce("_in_block", "_earlier", "_replaced", "_stored")["level"].alias("user_level")))
