"""Active devices over any period, estimated from one stored summary per hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.time import utc_hour
from shopstream.operators.logs import valid_startups

#: A summary is exact up to 2**14 devices and has a standard error of 0.8% beyond.
PRECISION = 14
WEEK, MONTH = 7, 30


def hourly_summaries(logs: DataFrame) -> DataFrame:
    """``day, hour, devices``: a theta sketch of the devices that started the app in each hour."""
    return valid_startups(logs).groupBy(F.col("log_date").alias("day"), utc_hour(F.col("ts")).alias("hour")).agg(
        F.theta_sketch_agg("mid", PRECISION).alias("devices"))


def _estimate(sketch: Column) -> Column:
    return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")


def rolling_devices(summaries: DataFrame) -> DataFrame:
    """Per calendar day the devices of the day, of the week and of the month that end with it.

    ``kept_devices`` are those of the week that were also there in the week before.
    """
    daily = summaries.groupBy("day").agg(F.theta_union_agg("devices", PRECISION).alias("devices"))
    ends = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    spine = ends.select(F.explode(F.sequence("first", "last")).alias("day")).where("day is not null")
    # Each day's summary goes to the days whose month it is in.
    sent = daily.select(F.explode(F.sequence(F.lit(0), F.lit(MONTH - 1))).alias("ago"), "day", "devices")
    sent = sent.select(F.date_add("day", F.col("ago")).alias("day"), "ago", "devices")
    part = lambda low, high: F.theta_union_agg(F.when(F.col("ago").between(low, high), F.col("devices")), PRECISION)
    found = sent.groupBy("day").agg(part(0, 0).alias("d"), part(0, WEEK - 1).alias("w"), part(WEEK, 2 * WEEK - 1).alias("before"),
                                    part(0, MONTH - 1).alias("m"))
    return spine.join(found, "day", "left").select(
        "day", _estimate(F.col("d")).alias("day_devices"), _estimate(F.col("w")).alias("week_devices"),
        _estimate(F.col("m")).alias("month_devices"), _estimate(F.theta_intersection("w", "before")).alias("kept_devices"))


def device_days(logs: DataFrame) -> DataFrame:
    """The days of each device, ``day, mid``, with its active days before and after."""
    days = valid_startups(logs).select(F.col("log_date").alias("day"), "mid").distinct()
    own = Window.partitionBy("mid").orderBy("day")
    return days.select("day", "mid", F.lag("day").over(own).alias("previous"), F.lead("day").over(own).alias("following"))


def device_growth(history: DataFrame) -> DataFrame:
    """Per calendar day the devices that are new, stayed or returned, and those lost since the day before."""
    gap = F.date_diff("day", "previous")
    counts = history.groupBy("day").agg(
        F.count("*").alias("active"), F.count_if(F.col("previous").isNull()).alias("new_devices"),
        F.count_if(gap == 1).alias("stayed"), F.count_if(gap > 1).alias("returned"),
        F.count_if(F.coalesce(F.date_diff("following", "day") > 1, F.lit(True))).alias("left"))
    lost = counts.select(F.date_add("day", 1).alias("day"), F.col("left").alias("lost"))
    ends = counts.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    spine = ends.select(F.explode(F.sequence("first", "last")).alias("day")).where("day is not null")
    return spine.join(counts.drop("left"), "day", "left").join(lost, "day", "left").fillna(0)
