"""What users do inside the app: sessions between start-ups and moves between pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.operators.logs import events, parse_logs

#: Length of the time blocks that a device's records are cut into.
BLOCK_MS = 3_600_000


def session_lengths(logs: DataFrame, block_ms: int = BLOCK_MS) -> DataFrame:
    """One row per start-up with the number of the device's events before its next one.

    Returns ``log_offset, mid, started_ms, next_started_ms, events``.  Records
    are ordered by ``(received_ms, log_offset)`` within blocks of ``block_ms``,
    so a device that sends a large share of the log is spread over many tasks.
    A session that outlasts its block goes on by a table with one row per
    device and block.
    """
    recs = (parse_logs(logs).where(F.col("parsed") & F.col("mid_is_text"))
            .select("log_offset", "mid", "received_ms", "is_startup").distinct()
            .withColumn("_block", F.floor(F.col("received_ms") / block_ms)))
    order = Window.partitionBy("mid", "_block").orderBy("received_ms", "log_offset")
    counted = recs.withColumn("_done", F.count(F.when(~F.col("is_startup"), 1)).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    starts = counted.where("is_startup").select(
        "log_offset", "mid", "_block", "received_ms", "_done",
        F.lead("received_ms").over(order).alias("_next"), F.lead("_done").over(order).alias("_next_done"))

    first = F.min(F.when(F.col("is_startup"), F.struct("received_ms", "log_offset", "_done")))
    blocks = counted.groupBy("mid", "_block").agg(F.max("_done").alias("_n"), first.alias("_first"))
    along = Window.partitionBy("mid").orderBy("_block")
    blocks = blocks.withColumn("_before", F.sum("_n").over(along) - F.col("_n"))
    # Events of the device up to the first start-up of the next block that has one, or to the log's end.
    after = F.first(F.when(F.col("_first").isNotNull(), F.struct(
        F.col("_first.received_ms").alias("ms"), (F.col("_before") + F.col("_first._done")).alias("done"))),
        ignorenulls=True).over(along.rowsBetween(1, Window.unboundedFollowing))
    blocks = blocks.select("mid", "_block", "_before", after.alias("_after"),
                           F.sum("_n").over(Window.partitionBy("mid")).alias("_all"))
    j = starts.join(blocks, ["mid", "_block"])
    outside = F.coalesce(F.col("_after.done"), F.col("_all")) - F.col("_before")
    return j.select("log_offset", "mid", F.col("received_ms").alias("started_ms"),
                    F.coalesce("_next", "_after.ms").alias("next_started_ms"),
                    (F.coalesce("_next_done", outside) - F.col("_done")).alias("events"))


def page_flow(logs: DataFrame) -> DataFrame:
    """Moves between pages, ``pgid, npgid, moves``, and their ``share`` of all moves from ``pgid``."""
    moves = (events(logs).where(F.col("pgid").isNotNull() & F.col("npgid").isNotNull())
             .select("log_offset", "pgid", "npgid").distinct()
             .groupBy("pgid", "npgid").agg(F.count(F.lit(1)).alias("moves")))
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("pgid")))
