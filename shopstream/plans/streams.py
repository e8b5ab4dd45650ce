"""Named queries that run a micro-batch job over a table and return its output.

Each query reads its table as a stream of files (one micro-batch per file
group), runs the job to completion with an ``availableNow`` trigger in a
fresh folder below the session's checkpoint folder, and returns what the job
wrote.  The same jobs run continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.operators import serving
from shopstream.plans.activity import PARSE_EVENT_LOGS_SQL, PARSED_LOGS_SQL
from shopstream.plans.orders import (CDC_ORDER_RELAY_SQL, ORDER_FIELDS_SQL, ORDER_INSERTS_SQL, _typed_sql,
                                     changes_sql, image_sql)
from shopstream.plans.params import DEFAULT_LATE_DAYS
from shopstream.session import new_run_dir
from shopstream.sources.streams import posted_logs, table_stream
from shopstream.streaming import devices, jobs

def _logs(spark, base_dir, max_files_per_trigger=None):
    return table_stream(spark, base_dir, "app_logs", max_files_per_trigger)


def _entries(spark, base_dir, max_files_per_trigger=None):
    return table_stream(spark, base_dir, "change_entries", max_files_per_trigger)


def run_dau_stream(spark: SparkSession, base_dir: str, late_days: int = DEFAULT_LATE_DAYS,
                   max_files_per_trigger: int | None = None) -> jobs.StreamRun:
    """Run the DAU job over ``app_logs`` to completion."""
    out = new_run_dir(spark, "dau_stream")
    return devices.start_dau_stream(_logs(spark, base_dir, max_files_per_trigger), out, late_days).await_all()


def dau_stream(spark: SparkSession, base_dir: str, late_days: int = DEFAULT_LATE_DAYS) -> DataFrame:
    """The DAU table the streaming job appends: first start-up per device and UTC day."""
    run = run_dau_stream(spark, base_dir, late_days)
    return devices.read_dau_table(spark, run.outputs["dau"])


def stream_dau_by_hour(spark: SparkSession, base_dir: str, late_days: int = DEFAULT_LATE_DAYS) -> DataFrame:
    """Newly active devices per day and hour, as last updated by the stream."""
    return devices.read_dau_by_hour(spark, run_dau_stream(spark, base_dir, late_days).outputs["batches"])


def event_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The event table the streaming job appends, one row per log offset."""
    out = new_run_dir(spark, "event_stream")
    run = jobs.start_event_stream(_logs(spark, base_dir), out).await_all()
    return spark.read.schema(jobs.EVENT_SCHEMA).parquet(run.outputs["events"]) \
        .select(*jobs.EVENT_SCHEMA.fieldNames())


def stream_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per kind in ten-minute arrival windows, as last updated by the stream."""
    out = new_run_dir(spark, "stream_event_counts")
    ev = jobs.start_event_stream(_logs(spark, base_dir), f"{out}/events").await_all()
    run = jobs.start_event_counts(spark, ev.outputs["events"], f"{out}/counts").await_all()
    schema = T.StructType([T.StructField("window_start", T.TimestampType()),
                           T.StructField("evid", T.StringType()), T.StructField("events", T.LongType())])
    return jobs.latest_rows(spark, run.outputs["counts"], schema, ["window_start", "evid"])


def log_collect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stamped and routed logs as written to the two topic outputs."""
    out = new_run_dir(spark, "log_collect")
    run = jobs.start_log_collect(_logs(spark, base_dir), out).await_all()
    routed = spark.read.schema(jobs.ROUTED_SCHEMA).parquet(run.outputs["routed"])
    return routed.select("log_offset", "topic", "ts", "log_date", "value")


def order_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order table the streaming job appends: typed, masked, one row per order id."""
    out = new_run_dir(spark, "order_stream")
    run = jobs.start_order_stream(_entries(spark, base_dir), out).await_all()
    return jobs.read_order_table(spark, run.outputs["orders"])


def stream_order_amount_by_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count and amount per creation minute, as last updated by the stream."""
    out = new_run_dir(spark, "stream_order_amount_by_minute")
    facts = jobs.start_order_facts(_entries(spark, base_dir), f"{out}/facts").await_all()
    run = jobs.start_minute_windows(spark, facts.outputs["inserts"], f"{out}/windows").await_all()
    schema = T.StructType([T.StructField("window_start", T.TimestampNTZType()),
                           T.StructField("orders", T.LongType()),
                           T.StructField("order_amount", T.DecimalType(20, 2))])
    return jobs.latest_rows(spark, run.outputs["counts"], schema, ["window_start"])


def order_relay_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The JSON order messages the relay job publishes to the order topic."""
    out = new_run_dir(spark, "order_relay")
    run = jobs.start_order_relay(_entries(spark, base_dir), out).await_all()
    return spark.read.schema(jobs.ORDER_MESSAGE_SCHEMA).parquet(run.outputs["topic"]).select("entry_id", "row_no", "value")


def cdc_order_relay(spark: SparkSession, base_dir: str) -> DataFrame:
    """The published order messages as one flat camelCase record per inserted order row."""
    return order_relay_messages(spark, base_dir).select(
        "entry_id", "row_no", F.from_json("value", "map<string,string>").alias("fields"))


def order_stream_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders of the shop and of its older system that the streaming order table cannot take, and why."""
    rejects = None
    for source, table in (("change", "change_entries"), ("import", "import_entries")):
        run = jobs.start_order_stream(table_stream(spark, base_dir, table), new_run_dir(spark, "order_stream")).await_all()
        found = spark.read.schema("entry_id long, row_no int, reason string").parquet(run.outputs["rejects"]).select(
            F.lit(source).alias("source"), "entry_id", "row_no", "reason")
        rejects = found if rejects is None else rejects.unionByName(found)
    return rejects


def dashboard_from_posts(spark: SparkSession, posts: DataFrame, entries: DataFrame) -> DataFrame:
    """Run every stage once over what has arrived and return the dashboard's hourly numbers.

    ``posts`` is a stream of log posts and ``entries`` one of order changes.
    Both are published to topics; the device and order tables are filled from
    the topics, and the numbers come from these two tables alone.
    """
    out = new_run_dir(spark, "dashboard")
    logs = jobs.start_log_collect(posted_logs(posts), f"{out}/logs").await_all()
    relay = jobs.start_order_relay(entries, f"{out}/relay").await_all()
    dau = devices.start_dau_stream(jobs.startup_topic(spark, logs.outputs["routed"]), f"{out}/dau",
                                late_days=None).await_all()
    messages = spark.readStream.schema(jobs.ORDER_MESSAGE_SCHEMA).parquet(relay.outputs["topic"])
    orders = jobs.start_order_topic_stream(messages, f"{out}/orders").await_all()
    return serving.hourly_numbers(devices.read_dau_table(spark, dau.outputs["dau"]),
                                  jobs.read_order_table(spark, orders.outputs["orders"]))


def _stream_sql():
    """SQL statements of the stream results (for a stream read in order, with
    nothing beyond the lateness horizon)."""
    dau = "WITH" + PARSED_LOGS_SQL + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY log_offset) AS rn FROM startups)
SELECT log_date, mid, uid, os, appid, area, ch, vs, log_type, log_hour, log_hour_minute, ts FROM ranked WHERE rn = 1"""
    by_hour = f"SELECT log_date, log_hour, count(*) AS dau FROM ({dau}) d GROUP BY log_date, log_hour"
    event_counts = "WITH" + PARSED_LOGS_SQL + """,
ev AS (SELECT DISTINCT log_offset, received_ms, body->>'$.evid' AS evid FROM recs WHERE is_object AND NOT is_startup)
SELECT time_bucket(INTERVAL 10 MINUTE, epoch_ms(received_ms)) AS window_start, evid, count(*) AS events
FROM ev GROUP BY ALL"""
    collect = "WITH" + PARSED_LOGS_SQL + """
SELECT DISTINCT log_offset, CASE WHEN is_startup THEN 'startup' ELSE 'event' END AS topic, received_ms AS ts,
       log_date, CAST(json_merge_patch(json_merge_patch(body, '{"ts":null}'), json_object('ts', received_ms)) AS VARCHAR) AS value
FROM recs WHERE is_object"""
    fields = _typed_sql("r.after_columns", ORDER_FIELDS_SQL)
    orders = f"""
WITH t AS (SELECT DISTINCT entry_id, row_no, {fields},
                  {image_sql('r.after_columns', 'total_amount')} AS amount_text
           FROM {changes_sql('order_info', "'INSERT'")}),
ok AS (SELECT * FROM t WHERE id IS NOT NULL AND create_time IS NOT NULL
       AND (amount_text IS NULL OR total_amount IS NOT NULL)),
first AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY entry_id, row_no) AS rn FROM ok)
SELECT id, consignee, CASE WHEN consignee_tel IS NULL THEN NULL ELSE substring(consignee_tel, 1, 4) || repeat('*', 14) END AS consignee_tel,
       total_amount, order_status, user_id, payment_way, delivery_address, order_comment, out_trade_no, trade_body,
       create_time, operate_time, expire_time, tracking_no, parent_order_id, img_url, province_id,
       CAST(create_time AS DATE) AS create_date, strftime(create_time, '%H') AS create_hour,
       strftime(create_time, '%H:%M') AS create_hour_minute
FROM first WHERE rn = 1"""
    minutes = "WITH" + ORDER_INSERTS_SQL + """
SELECT date_trunc('minute', create_time) AS window_start, count(*) AS orders,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS order_amount
FROM inserts WHERE create_time IS NOT NULL GROUP BY 1"""
    return dau, by_hour, PARSE_EVENT_LOGS_SQL, event_counts, collect, orders, minutes


(DAU_STREAM_SQL, STREAM_DAU_BY_HOUR_SQL, EVENT_STREAM_SQL, STREAM_EVENT_COUNTS_SQL, LOG_COLLECT_SQL,
 ORDER_STREAM_SQL, STREAM_ORDER_AMOUNT_BY_MINUTE_SQL) = _stream_sql()


ORDER_RELAY_MESSAGES_SQL = ("SELECT entry_id, row_no, CAST(to_json(fields) AS VARCHAR) AS value FROM ("
                            + CDC_ORDER_RELAY_SQL + ") m")
