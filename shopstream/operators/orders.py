"""Orders: amount metrics from the change feed and table maintenance.

The order amount counts every inserted order row by its creation time,
whatever its status; later updates and deletes never change it.  Sums stay
in decimal end to end.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.cdc import image_value
from shopstream.functions.text import mask_phone, whole_number
from shopstream.functions.time import as_date, day_range_ntz, order_time_parts, parse_wall_clock
from shopstream.operators.activity import day_over_day, hour_spine_fill
from shopstream.operators.logs import valid_startups
from shopstream.operators.cdc import (ORDER_TABLE, USER_TABLE, feed_changes, last_change_per_id,
                                      order_insert_facts, row_changes, typed_order, typed_user)
from shopstream.schemas import ORDER_INFO, USER_INFO

AMOUNT = "decimal(20,2)"


def _sum_amount(col: str = "total_amount"):
    return F.coalesce(F.sum(col), F.lit(0)).cast(AMOUNT)


def order_amount_total(entries: DataFrame, date) -> DataFrame:
    """One row: the amount of order inserts created on ``date`` (0.00 if none)."""
    start, end = day_range_ntz(date)
    f = order_insert_facts(entries)
    f = f.where((F.col("create_time") >= F.lit(start)) & (F.col("create_time") < F.lit(end)))
    return f.agg(_sum_amount().alias("order_amount"))


def order_amount_by_hour(entries: DataFrame, date) -> DataFrame:
    """Inserted order amount of ``date`` per creation hour; empty hours absent."""
    start, end = day_range_ntz(date)
    f = order_insert_facts(entries)
    f = f.where((F.col("create_time") >= F.lit(start)) & (F.col("create_time") < F.lit(end)))
    return (f.groupBy(F.date_format("create_time", "HH").alias("hour"))
             .agg(_sum_amount().alias("order_amount")))


def realtime_hour_order_amount(entries: DataFrame, date) -> DataFrame:
    """Dashboard curve: hourly amount of ``date`` and of the day before, 24 rows."""
    d = as_date(date)
    start, _ = day_range_ntz(d - timedelta(days=1))
    _, end = day_range_ntz(d)
    f = order_insert_facts(entries)
    f = f.where((F.col("create_time") >= F.lit(start)) & (F.col("create_time") < F.lit(end)))
    zero = F.lit(0).cast(AMOUNT)
    day = F.to_date("create_time")
    agg = f.groupBy(F.date_format("create_time", "HH").alias("hour")).agg(
        F.sum(F.when(day == F.lit(d), F.col("total_amount"))).alias("today"),
        F.sum(F.when(day == F.lit(d - timedelta(days=1)), F.col("total_amount"))).alias("yesterday"))
    filled = hour_spine_fill(agg, ["today", "yesterday"], zero=0)
    return filled.select("hour", F.coalesce("today", zero).cast(AMOUNT).alias("today"),
                         F.coalesce("yesterday", zero).cast(AMOUNT).alias("yesterday"))


def daily_order_amount(entries: DataFrame) -> DataFrame:
    """Inserted order count and amount per creation date."""
    f = order_insert_facts(entries).where(F.col("create_time").isNotNull())
    return f.groupBy(F.to_date("create_time").alias("create_date")).agg(
        F.count(F.lit(1)).alias("orders"), _sum_amount().alias("order_amount"))


def order_amount_day_over_day(entries: DataFrame) -> DataFrame:
    """Daily order amount with the previous calendar day's amount and the change rate."""
    daily = daily_order_amount(entries).select("create_date", "order_amount")
    return day_over_day(daily, "create_date", "order_amount", "prev_amount", zero_prev_is_null=True)


def order_count_by_status(entries: DataFrame) -> DataFrame:
    """Inserted orders and amount per creation date and initial status."""
    f = order_insert_facts(entries).where(F.col("create_time").isNotNull())
    return f.groupBy(F.to_date("create_time").alias("create_date"), "order_status").agg(
        F.count(F.lit(1)).alias("orders"), _sum_amount().alias("order_amount"))


def dedup_provinces(province: DataFrame, region: DataFrame) -> DataFrame:
    """One row per non-null province id with its name and region name.

    The province and region tables have no key; a repeated province keeps the
    smallest of its (name, region) pairs, a repeated region its smallest name.
    """
    p = (province.where(F.col("id").isNotNull()).groupBy("id")
         .agg(F.min(F.struct("name", "region_id")).alias("_p"))
         .select("id", F.col("_p.name").alias("province_name"), F.col("_p.region_id").alias("region_id")))
    r = (region.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("region_id"))
         .agg(F.min("region_name").alias("region_name")))
    return p.join(r, "region_id", "left").select("id", "province_name", "region_name")


def province_order_amount(entries: DataFrame, province: DataFrame, region: DataFrame) -> DataFrame:
    """Inserted orders and amount per creation date and province, with names."""
    f = order_insert_facts(entries).where(F.col("create_time").isNotNull())
    agg = f.groupBy(F.to_date("create_time").alias("create_date"), "province_id").agg(
        F.count(F.lit(1)).alias("orders"), _sum_amount().alias("order_amount"))
    names = dedup_provinces(province, region)
    joined = agg.join(names, agg["province_id"] == names["id"], "left")
    return joined.select("create_date", "province_id", "province_name", "region_name", "orders",
                         "order_amount")


def order_phone_mask(orders: DataFrame) -> DataFrame:
    """Every stored order's id with its masked contact phone."""
    return orders.select("id", mask_phone(F.col("consignee_tel")).alias("masked_tel"))


def derive_payments(orders: DataFrame, date) -> DataFrame:
    """Payment rows of ``date``: orders in status ``'2'`` created or operated on
    that date.  The payment time is the operate time, else the create time.
    Both date tests are plain ranges, so the Parquet scan can skip data."""
    start, end = day_range_ntz(date)

    def on_day(c):
        return (F.col(c) >= F.lit(start)) & (F.col(c) < F.lit(end))

    paid = orders.where((F.col("order_status") == "2") & (on_day("create_time") | on_day("operate_time")))
    return paid.select(F.col("id").alias("order_id"), "out_trade_no", "user_id",
                       F.col("total_amount").cast("decimal(16,2)").alias("total_amount"),
                       payment_time(F.col("operate_time"), F.col("create_time")).alias("payment_time"))


def payment_time(operate_time, create_time):
    """The time of a payment: the order's operate time, or else its create time."""
    return F.coalesce(operate_time, create_time)


def first_order_flag(orders: DataFrame) -> DataFrame:
    """``is_first`` = 1 for each user's first order by (create_time nulls last, id).

    The first order per user comes from a min aggregate (partial aggregation
    keeps a heavy user from making a hot task); it is joined back on the order
    id, which is unique, so the join is evenly spread as well.
    """
    key = F.struct(F.col("create_time").isNull().alias("n"), F.col("create_time").alias("t"),
                   F.col("id").alias("id"))
    firsts = (orders.where(F.col("user_id").isNotNull()).groupBy("user_id")
              .agg(F.min(key)["id"].alias("_first_id")))
    joined = orders.join(firsts.select("_first_id"), orders["id"] == F.col("_first_id"), "left")
    return joined.select("id", "user_id",
                         F.when(F.col("_first_id").isNotNull(), 1).otherwise(0).alias("is_first"))


def advance_order_status(orders: DataFrame, entries: DataFrame) -> DataFrame:
    """Daily order update: an order with a status update in the feed moves one
    status forward (below 5 only) and takes the operate time of its last update."""
    c = row_changes(entries, ORDER_TABLE, ["UPDATE"]).select(
        "entry_id", "row_no", whole_number(image_value(F.col("after"), "id")).alias("id"),
        parse_wall_clock(image_value(F.col("after"), "operate_time")).alias("new_operate_time"))
    last = last_change_per_id(c, ["new_operate_time"]).withColumn("_has_change", F.lit(True))
    j = orders.join(last, "id", "left")
    status = whole_number(F.col("order_status"), "int")
    advance = F.coalesce(F.col("_has_change"), F.lit(False)) & F.coalesce(status < 5, F.lit(False))
    return j.select(
        "id",
        F.when(advance, (status + 1).cast("string")).otherwise(F.col("order_status")).alias("order_status"),
        F.when(advance, F.col("new_operate_time")).otherwise(F.col("operate_time")).alias("operate_time"),
        advance.alias("changed"))


def apply_user_changes(users: DataFrame, entries: DataFrame) -> DataFrame:
    """Apply the feed's user updates: the last update per user sets the level
    and, unless its gender is null, the gender."""
    a = F.col("after")
    c = row_changes(entries, USER_TABLE, ["UPDATE"]).select(
        "entry_id", "row_no", whole_number(image_value(a, "id")).alias("id"),
        image_value(a, "user_level").alias("new_level"), image_value(a, "gender").alias("new_gender"))
    last = last_change_per_id(c, ["new_level", "new_gender"]).withColumn("_has_change", F.lit(True))
    j = users.join(last, "id", "left")
    changed = F.coalesce(F.col("_has_change"), F.lit(False))
    return j.select("id",
                    F.when(changed, F.col("new_level")).otherwise(F.col("user_level")).alias("user_level"),
                    F.coalesce(F.col("new_gender"), F.col("gender")).alias("gender"))


def apply_last_changes(base: DataFrame, last: DataFrame, schema) -> DataFrame:
    """``base`` with the last change per id (``id, event_type, row``) applied: a
    delete removes the row, any other change puts ``row`` in its place."""
    j = base.join(last, "id", "full_outer").where(~F.col("event_type").eqNullSafe("DELETE"))
    changed = F.col("event_type").isNotNull()
    return j.select("id", *[F.when(changed, F.col("row")[c]).otherwise(base[c]).alias(c)
                            for c in schema.fieldNames() if c != "id"])


def last_rows(entries: DataFrame, table: str, typed) -> DataFrame:
    """The last change per id in the feed, ``id, event_type, row, entry_id, row_no``, its row typed."""
    last = last_change_per_id(feed_changes(entries, table).select("*", F.col("entry_id").alias("_e"),
                                                                  F.col("row_no").alias("_r")),
                              ["event_type", "after", "_e", "_r"])
    return last.select("id", "event_type", F.struct(*typed(F.col("after"))).alias("row"),
                       F.col("_e").alias("entry_id"), F.col("_r").alias("row_no"))


def order_mirror_upsert(orders: DataFrame, entries: DataFrame) -> DataFrame:
    """Current copy of ``order_info``: the last insert, update or delete per id
    in the feed wins; other orders keep their row."""
    return apply_last_changes(orders, last_rows(entries, ORDER_TABLE, typed_order), ORDER_INFO)


def user_mirror_upsert(users: DataFrame, entries: DataFrame) -> DataFrame:
    """Current copy of ``user_info``, by the same rule as :func:`order_mirror_upsert`."""
    return apply_last_changes(users, last_rows(entries, USER_TABLE, typed_user), USER_INFO)


def order_stream_rows(orders: DataFrame) -> DataFrame:
    """Typed orders as the order table keeps them: masked phone, creation date, hour and minute."""
    masked = orders.withColumn("consignee_tel", mask_phone(F.col("consignee_tel")))
    parts = order_time_parts(F.col("create_time"))
    return masked.select("entry_id", "row_no", *ORDER_INFO.fieldNames(), *[c.alias(n) for n, c in parts.items()])


def daily_buyer_conversion(logs: DataFrame, entries: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per day: active users (distinct ``uid`` of valid start-ups, read as a
    whole number), how many of them had an order inserted that day (by
    creation date, as ``user_id``), and the share.

    Both sides are reduced to distinct (day, user) pairs before the join, so
    a heavy user is one row per day on each side.
    """
    users = (valid_startups(logs, tz)
             .select("log_date", whole_number(F.col("uid")).alias("user_id"))
             .where(F.col("user_id").isNotNull()).distinct())
    r = row_changes(entries, ORDER_TABLE, ["INSERT"])
    buyers = (r.select(parse_wall_clock(image_value(F.col("after"), "create_time")).alias("ct"),
                       whole_number(image_value(F.col("after"), "user_id")).alias("user_id"))
               .where(F.col("ct").isNotNull() & F.col("user_id").isNotNull())
               .select(F.to_date("ct").alias("log_date"), "user_id").distinct()
               .withColumn("_buyer", F.lit(True)))
    j = users.join(buyers, ["log_date", "user_id"], "left")
    per = j.groupBy(F.col("log_date").alias("day")).agg(
        F.count(F.lit(1)).alias("active_users"), F.count("_buyer").alias("buyers"))
    return per.select("day", "active_users", "buyers",
                      (F.col("buyers") / F.col("active_users")).alias("conversion"))
