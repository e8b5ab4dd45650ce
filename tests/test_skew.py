"""A device holding a third of all records: results stay exact and the plan
reduces it map-side (a partial aggregate below the shuffle) instead of
sending its raw rows to one task.  The device ids are made up for the test."""

from pyspark.sql import functions as F

from shopstream.operators import activity

T0 = 1741996800000


def _skewed_logs(spark, n=30_000):
    ids = spark.range(n)
    mid = F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("m"), (F.col("id") % 997).cast("string")))
    body = F.to_json(F.struct(F.lit("startup").alias("type"), mid.alias("mid"),
                              (F.col("id") % 7).cast("string").alias("area")))
    return ids.select(F.col("id").alias("log_offset"), F.lit("c").alias("collector"),
                      (F.lit(T0) + F.col("id") * 1000).alias("received_ms"), body.alias("body"))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_device_first_startup_is_exact_and_pre_aggregated(spark):
    logs = _skewed_logs(spark)
    dau = activity.dau_table(logs)
    hot = dau.where(F.col("mid") == "hot").orderBy("log_date").collect()
    assert [r.ts for r in hot] == [T0]
    assert dau.count() == logs.select(F.get_json_object("body", "$.mid").alias("m"),
                                      F.floor(F.col("received_ms") / 86_400_000).alias("d")).distinct().count()
    plan = _plan(dau)
    assert plan.index("partial_min_by") > plan.index("Exchange hashpartitioning")


def test_hot_device_counts(spark):
    logs = _skewed_logs(spark)
    rep = activity.hot_device_report(logs, 0.2).collect()
    assert [(r.mid, r.records) for r in rep] == [("hot", 10_000)]
    plan = _plan(activity.hot_device_report(logs, 0.2))
    assert plan.index("partial_count") > plan.index("Exchange hashpartitioning")
