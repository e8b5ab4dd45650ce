"""Numbers the rows of groups in order without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_order(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """``rows`` written in ``order`` and read back, ``at`` rising from row to row."""
    spread = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    spread.withColumn("at", F.monotonically_increasing_id()).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def runs_of(ordered: DataFrame, group: list[str]) -> DataFrame:
    """Where each group begins in each sorted partition, the group's rows before that, and its ``size``."""
    runs = ordered.groupBy(F.shiftright("at", 33).alias("part"), *group).agg(
        F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(*group)
    return runs.select("part", *group, "first", (F.sum("n").over(whole.orderBy("part")) - F.col("n")).alias("before"),
                       F.sum("n").over(whole).alias("size"))


def placed(ordered: DataFrame, runs: DataFrame, group: list[str]) -> DataFrame:
    """``ordered`` with the columns of its run and each row's ``place`` in its group."""
    return (ordered.withColumn("part", F.shiftright("at", 33)).join(runs, ["part", *group])
            .withColumn("place", F.col("at") - F.col("first") + F.col("before")).drop("part", "first", "before"))
