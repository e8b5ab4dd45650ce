"""Device activity: daily active devices and their breakdowns.

A device is active on a UTC day when it has a valid start-up that day (see
:func:`shopstream.operators.logs.valid_startups`).  Where a device must be
counted once per day, the start-up that represents it is its earliest one by
``(ts, log_offset)``; that choice is made with a min-by aggregate, which
reduces every map partition to one row per device and day before the shuffle,
so a device sending a large share of all records does not create a hot task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.time import as_date, utc_hour
from shopstream.operators.logs import on_date, on_dates, parse_logs, valid_startups
from shopstream.schemas import DAU_COLUMNS


def first_per_device(startups: DataFrame, keys=("log_date", "mid"),
                     columns=DAU_COLUMNS) -> DataFrame:
    """One row per ``keys`` group: the start-up with the smallest ``(ts, log_offset)``."""
    rest = [c for c in columns if c not in keys]
    best = F.min_by(F.struct(*rest), F.struct("ts", "log_offset")).alias("_first")
    return startups.groupBy(*keys).agg(best).select(*keys, "_first.*").select(*columns)


def dau_table(logs: DataFrame, tz: str = "UTC") -> DataFrame:
    """The DAU table over the whole log: one row per (log_date, mid) from the
    device's earliest valid start-up of the day, with no lateness limit."""
    return first_per_device(valid_startups(logs, tz))


def seen_devices(logs: DataFrame, date, tz: str = "UTC") -> DataFrame:
    """Distinct devices with a valid start-up on ``date``."""
    d = as_date(date)
    return (valid_startups(on_date(logs, d, tz), tz).where(F.col("log_date") == F.lit(d))
            .select("mid").distinct())


def unseen_devices(logs: DataFrame, date, cut: int, tz: str = "UTC") -> DataFrame:
    """Incremental step: valid start-ups of ``date`` at offsets ``>= cut`` from
    devices with no valid start-up of that date below ``cut``.

    The seen set is a per-day set that grows with the number of active
    devices, so the anti join is left to the planner (broadcast only when the
    measured side is small, otherwise a shuffled anti join).
    """
    d = as_date(date)
    day = valid_startups(on_date(logs, d, tz), tz).where(F.col("log_date") == F.lit(d))
    seen = day.where(F.col("log_offset") < cut).select("mid").distinct()
    fresh = day.where(F.col("log_offset") >= cut).select("log_offset", "mid", "ts").distinct()
    return fresh.join(seen, "mid", "left_anti").select("log_offset", "mid", "ts")


def seen_set_union(seen: DataFrame, new: DataFrame) -> DataFrame:
    """Add newly counted ``(log_date, mid)`` pairs to the seen set."""
    return seen.select("log_date", "mid").unionByName(new.select("log_date", "mid")).distinct()


def first_hour_per_device(logs: DataFrame, first, last=None, tz: str = "UTC") -> DataFrame:
    """``(log_date, mid, log_hour)`` of each device's earliest start-up per day,
    for days ``first`` .. ``last``.  Ties on ``ts`` fall in the same hour, so a
    plain ``min(ts)`` hash aggregate is enough."""
    last = first if last is None else last
    s = valid_startups(on_dates(logs, first, last, tz), tz)
    s = s.where(F.col("log_date").between(F.lit(as_date(first)), F.lit(as_date(last))))
    if tz == "UTC":
        first_ts = s.groupBy("log_date", "mid").agg(F.min("ts").alias("ts"))
        return first_ts.select("log_date", "mid", utc_hour(F.col("ts")).alias("log_hour"))
    return first_per_device(s, columns=("log_date", "mid", "log_hour", "ts", "log_offset")) \
        .select("log_date", "mid", "log_hour")


def dau_total(logs: DataFrame, date, tz: str = "UTC") -> DataFrame:
    """One row: distinct devices with a valid start-up on ``date`` (0 if none)."""
    d = as_date(date)
    s = valid_startups(on_date(logs, d, tz), tz).where(F.col("log_date") == F.lit(d))
    return s.agg(F.count_distinct("mid").alias("dau"))


def startup_count(logs: DataFrame, date, tz: str = "UTC") -> DataFrame:
    """One row: launches on ``date`` (distinct offsets), before any de-duplication by device."""
    d = as_date(date)
    s = valid_startups(on_date(logs, d, tz), tz).where(F.col("log_date") == F.lit(d))
    return s.agg(F.count_distinct("log_offset").alias("startups"))


def dau_by_hour(logs: DataFrame, date, tz: str = "UTC") -> DataFrame:
    """Devices of ``date`` by the hour of their first start-up; empty hours absent."""
    first = first_hour_per_device(logs, date, tz=tz)
    return first.groupBy(F.col("log_hour").alias("hour")).agg(F.count(F.lit(1)).alias("dau"))


def hour_spine(spark) -> DataFrame:
    """The 24 hours ``'00'`` .. ``'23'``."""
    return spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"))


def hour_spine_fill(df: DataFrame, value_cols, zero=0) -> DataFrame:
    """Align an hourly result to all 24 hours, filling gaps with ``zero``."""
    spine = hour_spine(df.sparkSession)
    joined = spine.join(df, "hour", "left")
    return joined.select("hour", *[F.coalesce(F.col(c), F.lit(zero).cast(df.schema[c].dataType)).alias(c)
                                   for c in value_cols])


def cumulative_dau(logs: DataFrame, date, tz: str = "UTC") -> DataFrame:
    """24 rows of first-hour devices and their running total through the day."""
    hourly = hour_spine_fill(dau_by_hour(logs, date, tz), ["dau"])
    w = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hourly.select("hour", "dau", F.sum("dau").over(w).cast("long").alias("cumulative_dau"))


def hourly_active_devices(logs: DataFrame, date, tz: str = "UTC") -> DataFrame:
    """Distinct devices launching in each hour of ``date``; a device counts in
    every hour it launches."""
    d = as_date(date)
    s = valid_startups(on_date(logs, d, tz), tz).where(F.col("log_date") == F.lit(d))
    return s.groupBy(F.col("log_hour").alias("hour")).agg(F.count_distinct("mid").alias("devices"))


def device_first_seen(logs: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per device: first and last active day, active days and launches."""
    s = valid_startups(logs, tz)
    per_day = s.groupBy("mid", "log_date").agg(F.count_distinct("log_offset").alias("n"))
    return per_day.groupBy("mid").agg(
        F.min("log_date").alias("first_date"), F.max("log_date").alias("last_date"),
        F.count(F.lit(1)).alias("active_days"), F.sum("n").cast("long").alias("startups"))


def new_devices(logs: DataFrame, date, tz: str = "UTC") -> DataFrame:
    """One row: devices whose earliest valid start-up over the whole log is on ``date``."""
    d = as_date(date)
    first = valid_startups(logs, tz).groupBy("mid").agg(F.min("log_date").alias("first_date"))
    return first.agg(F.count_if(F.col("first_date") == F.lit(d)).alias("new_devices"))


def daily_dau(logs: DataFrame, tz: str = "UTC") -> DataFrame:
    """Distinct devices per UTC day."""
    return (valid_startups(logs, tz).groupBy("log_date")
            .agg(F.count_distinct("mid").alias("dau")))


def day_over_day(daily: DataFrame, date_col: str, value_col: str, prev_col: str,
                 zero_prev_is_null: bool = False) -> DataFrame:
    """Attach the previous calendar day's value and the relative change.

    The series has one row per day (a few hundred rows a year), so it is
    ordered in one window; the previous row counts only when it is exactly one
    calendar day earlier, so a gap gives a NULL previous value.
    """
    w = Window.orderBy(date_col)
    prev_date = F.lag(date_col).over(w)
    prev_value = F.lag(value_col).over(w)
    prev = F.when(F.datediff(F.col(date_col), prev_date) == 1, prev_value)
    out = daily.select(date_col, value_col, prev.alias(prev_col))
    denom = F.col(prev_col)
    if zero_prev_is_null:
        denom = F.when(denom != 0, denom)
    rate = F.try_divide((F.col(value_col) - F.col(prev_col)).cast("double"), denom.cast("double"))
    return out.select(date_col, value_col, prev_col, rate.alias("rate"))


def dau_day_over_day(logs: DataFrame, tz: str = "UTC") -> DataFrame:
    """Daily devices with the previous calendar day's count and the change rate."""
    return day_over_day(daily_dau(logs, tz), "log_date", "dau", "prev_dau")


def first_startup_attributes(logs: DataFrame, columns, tz: str = "UTC") -> DataFrame:
    """``(log_date, mid, *columns)`` from each device's earliest start-up of the day."""
    cols = ("log_date", "mid", *columns, "ts", "log_offset")
    return first_per_device(valid_startups(logs, tz), columns=cols)


def dau_by_area(logs: DataFrame, tz: str = "UTC") -> DataFrame:
    """Devices per day and reported area (from the first start-up), ranked."""
    first = first_startup_attributes(logs, ["area"], tz)
    counts = first.groupBy("log_date", "area").agg(F.count(F.lit(1)).alias("dau"))
    w = Window.partitionBy("log_date").orderBy(F.col("dau").desc(), F.col("area").asc_nulls_last())
    return counts.select("log_date", "area", "dau", F.row_number().over(w).alias("rank"))


def dau_by_device_profile(logs: DataFrame, tz: str = "UTC") -> DataFrame:
    """Devices per day by operating system, channel and app version."""
    first = first_startup_attributes(logs, ["os", "ch", "vs"], tz)
    return first.groupBy("log_date", "os", "ch", "vs").agg(F.count(F.lit(1)).alias("dau"))


def approx_hourly_active_devices(logs: DataFrame, lg_config_k: int = 14, tz: str = "UTC") -> DataFrame:
    """Estimated distinct devices per day and hour (HLL sketches).

    Sketches merge map-side, so the shuffle carries one small sketch per group
    and partition instead of device ids.  Small groups are counted exactly (the
    sketch keeps a list of coupons until it fills).
    """
    s = valid_startups(logs, tz)
    return (s.groupBy("log_date", "log_hour")
             .agg(F.hll_sketch_estimate(F.hll_sketch_agg("mid", lg_config_k)).alias("devices")))


def approx_dau_by_area(logs: DataFrame, lg_config_k: int = 14, tz: str = "UTC") -> DataFrame:
    """Estimated distinct devices per day and reported area (a device counts in
    every area it reports that day)."""
    s = valid_startups(logs, tz)
    return (s.groupBy("log_date", "area")
             .agg(F.hll_sketch_estimate(F.hll_sketch_agg("mid", lg_config_k)).alias("devices")))


def today_vs_yesterday(hourly: DataFrame, date, date_col: str, value_col: str) -> DataFrame:
    """Pivot an hourly metric for ``date`` and the day before into
    ``(hour, today, yesterday)`` on the full 24-hour spine; one pass over both days."""
    d = as_date(date)
    y = d - timedelta(days=1)
    zero = F.lit(0).cast(hourly.schema[value_col].dataType)
    agg = hourly.groupBy("hour").agg(
        F.sum(F.when(F.col(date_col) == F.lit(d), F.col(value_col)).otherwise(zero)).alias("today"),
        F.sum(F.when(F.col(date_col) == F.lit(y), F.col(value_col)).otherwise(zero)).alias("yesterday"))
    return hour_spine_fill(agg, ["today", "yesterday"], zero=0)


def realtime_hour_dau(logs: DataFrame, date, tz: str = "UTC") -> DataFrame:
    """Dashboard curve: first-hour devices of ``date`` against the day before."""
    d = as_date(date)
    first = first_hour_per_device(logs, d - timedelta(days=1), d, tz)
    hourly = first.groupBy("log_date", F.col("log_hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("dau"))
    out = today_vs_yesterday(hourly, d, "log_date", "dau")
    return out.select("hour", F.col("today").cast("long"), F.col("yesterday").cast("long"))


def hot_device_report(logs: DataFrame, share: float = 0.01, tz: str = "UTC") -> DataFrame:
    """Devices whose records on a day exceed ``share`` of that day's records.

    Counts per (day, device) come from one aggregation; day totals are summed
    from the same aggregate (same columns, so its shuffle is shared) and
    joined back by date -- a table of one row per day, and the side that is
    sent to every task.
    """
    p = parse_logs(logs, tz).where(F.col("parsed") & F.col("mid_is_text"))
    recs = p.select("log_offset", "log_date", "mid", "is_startup").distinct()
    per = recs.groupBy("log_date", "mid").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("is_startup")).alias("startups"))
    days = per.groupBy("log_date").agg(F.sum("records").alias("_day_total"),
                                       F.sum("startups").alias("_day_startups"))
    joined = per.join(F.broadcast(days), "log_date")
    return (joined.where(F.col("records") > F.lit(share) * F.col("_day_total"))
                  .select("log_date", "mid", "records", "startups",
                          (F.col("records") / F.col("_day_total")).alias("day_share")))


def device_retention(logs: DataFrame, days=(1, 3, 7), tz: str = "UTC") -> DataFrame:
    """Cohort retention: of the devices first active on a day, how many are
    active again exactly ``n`` days later, for each ``n`` in ``days``.

    The log is reduced to one row per (device, day); a window over each
    device's days (at most one row per day) gives its first day, so even the
    busiest device is a short partition.  One aggregate per cohort day counts
    the cohort and every offset at once.  Cohorts too recent to be observed
    ``n`` days later (past the last day in the log) are left out.
    """
    s = valid_startups(logs, tz).select("mid", "log_date").distinct()
    marked = s.withColumn("first_date", F.min("log_date").over(Window.partitionBy("mid")))
    offset = F.datediff(F.col("log_date"), F.col("first_date"))
    per = marked.groupBy("first_date").agg(
        F.count_if(offset == 0).alias("cohort"), F.max("log_date").alias("seen"),
        *[F.count_if(offset == n).alias(f"_r{n}") for n in days])
    # One row per day: a window over all of them is tiny.
    per = per.withColumn("last", F.max("seen").over(Window.partitionBy(F.lit(1))))
    rows = F.array(*[F.struct(F.lit(n).alias("day_n"), F.col(f"_r{n}").alias("retained")) for n in days])
    return (per.select("first_date", "cohort", "last", F.inline(rows))
            .where(F.date_add(F.col("first_date"), F.col("day_n")) <= F.col("last"))
            .select("first_date", F.col("day_n").cast("int"), "retained", "cohort",
                    (F.col("retained") / F.col("cohort")).alias("rate")))


def channel_new_devices(logs: DataFrame, tz: str = "UTC") -> DataFrame:
    """New devices per first day, by the channel and app version of their very
    first valid start-up (earliest ``ts``, then ``log_offset``).  One min-by
    aggregate per device, partially aggregated before the shuffle."""
    s = valid_startups(logs, tz)
    first = first_per_device(s, keys=("mid",), columns=("mid", "log_date", "ch", "vs", "ts", "log_offset"))
    return first.groupBy(F.col("log_date").alias("first_date"), "ch", "vs").agg(
        F.count(F.lit(1)).alias("new_devices"))


def new_devices_by_hour(logs: DataFrame, date, tz: str = "UTC") -> DataFrame:
    """Devices first seen on ``date``, by the hour of their first-ever valid
    start-up; the hours sum to :func:`new_devices`.  The whole log is reduced
    to one earliest start-up per device (partial min-by aggregation)."""
    d = as_date(date)
    first = first_per_device(valid_startups(logs, tz), keys=("mid",),
                             columns=("mid", "log_date", "log_hour", "ts", "log_offset"))
    return (first.where(F.col("log_date") == F.lit(d))
                 .groupBy(F.col("log_hour").alias("hour")).agg(F.count(F.lit(1)).alias("new_devices")))
