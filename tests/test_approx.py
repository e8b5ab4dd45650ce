"""Sketch estimates of distinct devices: exact for small groups, within 5% for
large ones (checked against a brute-force distinct count).  The device ids are
made up for the test."""


from pyspark.sql import functions as F

from shopstream.operators import activity

T0 = 1741996800000


def test_sketch_counts(spark):
    n_big = 60_000
    rows = spark.range(n_big * 2).select(
        F.col("id").alias("log_offset"), F.lit("c").alias("collector"),
        (F.lit(T0) + F.when(F.col("id") < 200, F.lit(3600_000)).otherwise(F.lit(0))).alias("received_ms"),
        F.to_json(F.struct(F.lit("startup").alias("type"),
                           F.concat(F.lit("mid_"), (F.col("id") % n_big).cast("string")).alias("mid"),
                           F.lit("beijing").alias("area"))).alias("body"))
    logs = rows
    est = {r.log_hour: r.devices for r in activity.approx_hourly_active_devices(logs).collect()}
    exact = {r.log_hour: r.n for r in activity.valid_startups(logs).groupBy("log_hour")
             .agg(F.count_distinct("mid").alias("n")).collect()}
    assert est["01"] == exact["01"] == 200
    assert abs(est["00"] - exact["00"]) <= 0.05 * exact["00"]
