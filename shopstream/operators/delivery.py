"""Finds lost data: positions of a feed that never arrived.

What arrived is kept as runs of consecutive positions inside blocks.  A dense
feed has one run for each block; a later delivery extends or joins runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.sources.sinks import latest_version_path, write_new_version
from shopstream.streaming.spans import position_block

RUNS = "source string, block long, first long, last long, first_ms long, last_ms long"


def delivered_runs(rows: DataFrame, source: str, position: str, ms: str) -> DataFrame:
    """The runs of consecutive positions that ``rows`` hold, with the times at their ends; copies count once."""
    at, time = F.col(position), F.col(ms)
    single = rows.select(F.lit(source).alias("source"), position_block(at).alias("block"), at.alias("first"), at.alias("last"),
                         time.alias("first_ms"), time.alias("last_ms"))
    return merge_runs(single.distinct())


def merge_runs(runs: DataFrame) -> DataFrame:
    """Join runs of a block that touch or overlap.  A block holds at most 32,768 positions, so no task gets a long sort."""
    block = Window.partitionBy("source", "block").orderBy("first", "last")
    reach = F.max("last").over(block.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first") > reach + 1, F.lit(True)).cast("int")
    numbered = runs.withColumn("starts", starts).withColumn("run", F.sum("starts").over(block.rowsBetween(
        Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("source", "block", "run").agg(
        F.min(F.struct("first", "first_ms")).alias("low"), F.max(F.struct("last", "last_ms")).alias("high")).select(
        "source", "block", "low.first", "high.last", "low.first_ms", "high.last_ms")


def record_deliveries(spark: SparkSession, root: str, runs: DataFrame) -> DataFrame:
    """Add runs to the record of deliveries below ``root``, as a new version, and return it."""
    before = latest_version_path(spark, root)
    if before:
        runs = merge_runs(spark.read.schema(RUNS).parquet(before).unionByName(runs))
    return spark.read.schema(RUNS).parquet(write_new_version(runs, root))


def missing_ranges(record: DataFrame) -> DataFrame:
    """Every unbroken range of positions that a record of deliveries lacks, with the times around it.

    Gaps inside a block are found there; those across borders from one row for each block.
    """
    def gaps(runs: DataFrame, window) -> DataFrame:
        before, before_ms = F.lag("last").over(window), F.lag("last_ms").over(window)
        return runs.select("source", (before + 1).alias("first_missing"), (F.col("first") - 1).alias("last_missing"),
                           (F.col("first") - before - 1).alias("missing"), before_ms.alias("before_ms"),
                           F.col("first_ms").alias("after_ms")).where("missing > 0")

    ends = record.groupBy("source", "block").agg(F.min(F.struct("first", "first_ms")).alias("low"),
                                                 F.max(F.struct("last", "last_ms")).alias("high"))
    ends = ends.select("source", "block", "low.first", "high.last", "low.first_ms", "high.last_ms")
    return gaps(record, Window.partitionBy("source", "block").orderBy("first")).unionByName(
        gaps(ends, Window.partitionBy("source").orderBy("block")))
