"""Sources and sinks: typed loads, versioned tables, partition rebuilds."""

import os

from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.sources import (business_table_load, latest_version_path, read_table, rebuild_partitions,
                                write_new_version)
from shopstream.sources.tables import conform


def test_business_table_load_conforms_and_truncates(spark, scratch):
    raw = spark.createDataFrame([("1", "North"), ("2", "East")], "id string, region_name string")
    target = os.path.join(scratch, "base_region")
    business_table_load(raw, "base_region", target)
    business_table_load(raw, "base_region", target, mode="append")
    assert spark.read.parquet(target).count() == 4
    business_table_load(raw.limit(1), "base_region", target, mode="append", truncate=True)
    assert spark.read.parquet(target).count() == 1


def test_conform_casts_and_fills(spark):
    raw = spark.createDataFrame([("5", "x", "not a number")], "id string, name string, category1_id string")
    got = conform(raw, "base_category2").first()
    assert (got.id, got.name, got.category1_id) == (5, "x", None)
    assert conform(raw, "base_category2").schema == schemas.BASE_CATEGORY2


def test_versions_are_never_written_in_place(spark, scratch):
    root = os.path.join(scratch, "orders")
    first = write_new_version(spark.range(3), root)
    second = write_new_version(spark.range(5), root)
    assert first != second
    assert latest_version_path(spark, root) == second
    assert spark.read.parquet(first).count() == 3


def test_rebuild_only_touches_given_partitions(spark, scratch):
    path = os.path.join(scratch, "dau")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "d int, v string")
    rebuild_partitions(df, path, "d")
    rebuild_partitions(spark.createDataFrame([(2, "c")], "d int, v string"), path, "d")
    assert sorted((r.d, r.v) for r in spark.read.parquet(path).collect()) == [(1, "a"), (2, "c")]


def test_read_table_uses_declared_schema(spark, sf001):
    assert read_table(spark, sf001, "order_info").schema == schemas.ORDER_INFO
    assert read_table(spark, sf001, "app_logs").where(F.col("log_offset").isNull()).count() == 0


def test_log_ingest_decodes_form_bodies(spark, scratch):
    path = os.path.join(scratch, "landed.txt")
    # Request bodies made up for the test.
    with open(path, "w") as f:
        f.write('log=%7B%22type%22%3A%22startup%22%2C%22mid%22%3A%22m%201%22%7D\n{"type":"event"}\nlog=%zz\n')
    from shopstream.sources import log_ingest
    got = [r.body for r in log_ingest(spark, path).collect()]
    assert got == ['{"type":"startup","mid":"m 1"}', '{"type":"event"}', None]


def test_keyed_upsert_last_row_wins(spark):
    from shopstream.sources import keyed_upsert
    old = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    new = spark.createDataFrame([(2, "x", 1), (2, "y", 2), (3, "z", 1)], "id int, v string, seq int")
    got = keyed_upsert(old, new.select("id", "v", "seq"), "id", ["seq"]).select("id", "v")
    assert sorted(tuple(r) for r in got.collect()) == [(1, "a"), (2, "y"), (3, "z")]


def test_batch_rebuild_refuses_stream_output(spark, scratch):
    import pytest
    path = os.path.join(scratch, "dau")
    spark.createDataFrame([(1, 7, "a")], "log_date int, batch_id long, v string") \
        .write.partitionBy("log_date", "batch_id").parquet(path)
    with pytest.raises(ValueError):
        rebuild_partitions(spark.createDataFrame([(1, "b")], "log_date int, v string"), path, "log_date")


def test_file_topics_round_trip(spark, scratch):
    from shopstream.sources import topic_sink, topic_source
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w") as f:
        f.write('{"type":"startup"}\n{"type":"event"}\n')
    stream = topic_source(spark, "logs", fmt="text", path=src)
    routed = stream.select(F.when(F.get_json_object("value", "$.type") == "startup", "startup")
                           .otherwise("event").alias("topic"), "value")
    out = os.path.join(scratch, "topics")
    topic_sink(routed, out, os.path.join(scratch, "ck")).awaitTermination()
    got = sorted((r.topic, r.value) for r in spark.read.parquet(out).collect())
    assert got == [("event", '{"type":"event"}'), ("startup", '{"type":"startup"}')]


def test_date_filter_prunes_dau_partitions(spark, scratch):
    from shopstream.sources import serving_scan
    from shopstream.streaming.devices import DAU_TABLE
    path = os.path.join(scratch, "dau")
    import datetime as dt
    rows = [(dt.date(2025, 3, d), "m", None, None, None, None, None, None, "startup", "01", "01:00", 0, 7, 1)
            for d in (14, 15)]
    spark.createDataFrame(rows, DAU_TABLE).write.partitionBy("log_date", "batch_id").parquet(path)
    df = serving_scan(spark, path, DAU_TABLE).where(F.col("log_date") == dt.date(2025, 3, 15))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(log_date" in plan and df.count() == 1
