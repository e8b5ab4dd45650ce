"""Change feed: entry filters, row explosion and typed order inserts.

An entry re-read from the database log repeats whole with the same
``entry_id``.  Every result here counts each entry once: rows are projected to
the few typed columns a result needs and then de-duplicated, so the shuffle
carries small rows rather than whole change images.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.cdc import columns_to_map, image_value
from shopstream.functions.text import DECIMAL_NUMBER, decimal_amount, snake_to_camel, whole_number
from shopstream.functions.time import parse_wall_clock, utc_date
from shopstream.schemas import ORDER_INFO, USER_INFO

ROWDATA = "ROWDATA"
ORDER_TABLE = "order_info"
USER_TABLE = "user_info"
WHITE_SPACE = " \t\n\x0b\f\r"


def rowdata(entries: DataFrame) -> DataFrame:
    """Keep ``ROWDATA`` entries only (drops transaction markers)."""
    return entries.where(F.col("entry_type") == ROWDATA)


def on_table(entries: DataFrame, table: str, event_types=None) -> DataFrame:
    """Keep row changes of ``table`` with one of ``event_types``; other
    tables, DDL and transaction entries drop out.  Both predicates are plain
    column comparisons, so they reach the Parquet scan."""
    e = rowdata(entries).where(F.col("table_name") == table)
    if event_types:
        e = e.where(F.col("event_type").isin(list(event_types)))
    return e


def explode_rows(entries: DataFrame) -> DataFrame:
    """One output per changed row: ``entry_id, execute_ms, table_name,
    event_type, row_no`` (0-based position) and the ``before``/``after`` images."""
    x = entries.select("entry_id", "execute_ms", "table_name", "event_type",
                       F.posexplode("rows").alias("row_no", "_row"))
    return x.select("entry_id", "execute_ms", "table_name", "event_type", "row_no",
                    F.col("_row.before_columns").alias("before"),
                    F.col("_row.after_columns").alias("after"))


def row_changes(entries: DataFrame, table: str, event_types=None) -> DataFrame:
    """Exploded row changes of ``table``; see :func:`on_table` and :func:`explode_rows`."""
    return explode_rows(on_table(entries, table, event_types))


def _typed(image: Column, schema, trimmed: bool = False) -> list[Column]:
    cols = []
    for field in schema.fields:
        text = image_value(image, field.name)
        t = field.dataType.simpleString()
        if trimmed and t != "string":
            text = F.trim(text, F.lit(WHITE_SPACE))
        if t in ("bigint", "int"):
            c = whole_number(text, t)
        elif t.startswith("decimal"):
            c = decimal_amount(text, field.dataType.precision, field.dataType.scale)
        elif t == "timestamp_ntz":
            c = parse_wall_clock(text)
        elif t == "date":
            c = parse_wall_clock(text).cast("date")
        else:
            c = text
        cols.append(c.alias(field.name))
    return cols


def typed_order(image: Column) -> list[Column]:
    """An order image's columns typed as in ``order_info`` (unparseable -> NULL)."""
    return _typed(image, ORDER_INFO)


def typed_user(image: Column) -> list[Column]:
    """A user image's columns typed as in ``user_info``."""
    return _typed(image, USER_INFO)


def order_insert_facts(entries: DataFrame) -> DataFrame:
    """Inserted order rows reduced to what the amount metrics need:
    ``entry_id, row_no, id, create_time, total_amount, order_status,
    province_id`` -- one row per (entry_id, row_no).  Amounts are parsed as
    ``DECIMAL(18,2)``; an unparseable amount is NULL and adds nothing."""
    r = row_changes(entries, ORDER_TABLE, ["INSERT"])
    a = F.col("after")
    return r.select(
        "entry_id", "row_no",
        whole_number(image_value(a, "id")).alias("id"),
        parse_wall_clock(image_value(a, "create_time")).alias("create_time"),
        decimal_amount(image_value(a, "total_amount"), 18, 2).alias("total_amount"),
        image_value(a, "order_status").alias("order_status"),
        whole_number(image_value(a, "province_id"), "int").alias("province_id"),
    ).distinct()


def cdc_entry_counts(entries: DataFrame) -> DataFrame:
    """Entries and changed rows per UTC day, table, entry type and change type."""
    e = entries.select("entry_id", utc_date(F.col("execute_ms")).alias("day"), "table_name",
                       "entry_type", "event_type",
                       F.coalesce(F.size("rows"), F.lit(0)).alias("_n")).distinct()
    return e.groupBy("day", "table_name", "entry_type", "event_type").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("_n").cast("long").alias("row_changes"))


def cdc_order_relay(entries: DataFrame) -> DataFrame:
    """Order messages: one flat camelCase record per inserted order row."""
    r = row_changes(entries, ORDER_TABLE, ["INSERT"]).select("entry_id", "row_no", "after").distinct()
    return r.select("entry_id", "row_no", columns_to_map(F.col("after"), camel_case=True).alias("fields"))


def order_rejects(entries: DataFrame) -> DataFrame:
    """Inserted order rows that cannot be typed, with the first failing reason:
    ``no_id``, ``bad_create_time`` or ``bad_amount``.  No values are shown."""
    a = F.col("after")
    amount_text = image_value(a, "total_amount")
    reason = (F.when(whole_number(image_value(a, "id")).isNull(), F.lit("no_id"))
               .when(parse_wall_clock(image_value(a, "create_time")).isNull(), F.lit("bad_create_time"))
               .when(amount_text.isNotNull() & ~amount_text.rlike(DECIMAL_NUMBER), F.lit("bad_amount")))
    r = row_changes(entries, ORDER_TABLE, ["INSERT"])
    return r.select("entry_id", "row_no", reason.alias("reason")).where(F.col("reason").isNotNull()).distinct()


def order_message_rows(messages: DataFrame) -> DataFrame:
    """Published order messages (``entry_id, row_no, value``) as change images again:
    ``entry_id, row_no, after``.  A message that is no JSON object has an empty image."""
    read = messages.select("entry_id", "row_no", F.from_json("value", "map<string,string>").alias("_m"))
    columns = [F.struct(F.lit(f.name).alias("name"), F.col("_m")[snake_to_camel(F.lit(f.name))].alias("value"),
                        F.lit(False).alias("is_null")) for f in ORDER_INFO.fields]
    return read.select("entry_id", "row_no", F.array(*columns).alias("after"))


def checked_orders(rows: DataFrame) -> DataFrame:
    """Inserted order images (``entry_id, row_no, after``) as typed orders, with the ``reason`` to reject them.

    White space around numbers and times does not count.  ``reason`` says why
    the order table cannot take the row (``no_id``, ``bad_create_time``,
    ``bad_amount``, also for an amount that is too large) and is NULL where it can.
    """
    a = F.col("after")
    created, amount = (F.trim(image_value(a, c), F.lit(WHITE_SPACE)) for c in ("create_time", "total_amount"))
    # Read only once: Spark does not copy expressions through a generator into the filters on its output.
    typed = rows.select("entry_id", "row_no", F.inline(F.array(F.struct(
        *_typed(a, ORDER_INFO, trimmed=True), created.alias("_created"), amount.alias("_amount")))))
    reason = (F.when(F.col("id").isNull(), F.lit("no_id"))
              .when(~F.coalesce(F.col("_created").rlike(r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$") & F.col("create_time").isNotNull(), F.lit(False)),
                    F.lit("bad_create_time"))
              .when(F.col("_amount").isNotNull() & F.col("total_amount").isNull(), F.lit("bad_amount")))
    return typed.withColumn("reason", reason).drop("_created", "_amount")


def feed_changes(entries: DataFrame, table: str) -> DataFrame:
    """Insert, update and delete rows of ``table`` with their key: ``id`` comes
    from the after image, or the before image for a delete."""
    r = row_changes(entries, table, ["INSERT", "UPDATE", "DELETE"])
    image = F.when(F.col("event_type") == "DELETE", F.col("before")).otherwise(F.col("after"))
    return r.select("entry_id", "row_no", "execute_ms", "event_type", "before", "after",
                    whole_number(image_value(image, "id")).alias("id"))


def last_change_per_id(changes: DataFrame, value_cols) -> DataFrame:
    """The last change per non-null ``id`` by ``(entry_id, row_no)``.  Copies of
    an entry are identical, so no de-duplication is needed before the max-by."""
    last = F.max_by(F.struct(*value_cols), F.struct("entry_id", "row_no")).alias("_last")
    return changes.where(F.col("id").isNotNull()).groupBy("id").agg(last).select("id", "_last.*")


def order_status_timeline(entries: DataFrame) -> DataFrame:
    """Every status change of every order, numbered in feed order."""
    c = feed_changes(entries, ORDER_TABLE)
    status = F.when(F.col("event_type") == "DELETE", F.lit(None).cast("string")) \
        .otherwise(image_value(F.col("after"), "order_status"))
    rows = c.select(F.col("id").alias("order_id"), "entry_id", "row_no",
                    F.col("event_type").alias("change"), status.alias("status"),
                    F.col("execute_ms").alias("changed_ms")).distinct()
    w = Window.partitionBy("order_id").orderBy("entry_id", "row_no")
    return rows.select("order_id", F.row_number().over(w).alias("seq"), "change", "status",
                       "changed_ms")


def deleted_orders(entries: DataFrame) -> DataFrame:
    """Orders deleted in the database, with the state of their last delete's before image."""
    c = feed_changes(entries, ORDER_TABLE).where(F.col("event_type") == "DELETE")
    b = F.col("before")
    c = c.select("id", "entry_id", "row_no",
                 image_value(b, "order_status").alias("order_status"),
                 decimal_amount(image_value(b, "total_amount"), 10, 2).alias("total_amount"),
                 whole_number(image_value(b, "user_id")).alias("user_id"),
                 F.col("execute_ms").alias("deleted_ms"))
    return last_change_per_id(c, ["order_status", "total_amount", "user_id", "deleted_ms"])
