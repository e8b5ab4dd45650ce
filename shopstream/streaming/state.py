"""Stateful building blocks for the micro-batch jobs.

Spark's ``dropDuplicates`` keeps whichever copy of a key it meets first in a
micro-batch, and after a shuffle that order is arbitrary.  The jobs here must
keep the row with the smallest stream position.

:func:`first_per_key` is a streaming aggregation (JVM only, with partial
aggregation before the shuffle) that keeps ``min_by(row, position)`` per key
and the earliest and latest batch time at which the key was seen; in update
mode, touched keys that were seen at one batch time only are exactly the new ones.  The key
contains the event-time column, so the watermark evicts closed keys: state
stays bounded by the horizon, survives restarts in the checkpoint, and rows
behind the watermark are counted by Spark as ``numRowsDroppedByWatermark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, event_time: str, delay: str, keys, position, columns) -> DataFrame:
    """New keys of this micro-batch with their row of smallest ``position``.

    ``event_time`` (a TIMESTAMP column, also a grouping key) carries the
    watermark with ``delay``.  Run the result in ``update`` output mode: a key
    is emitted only in the micro-batch where it first appears.  The stream
    must arrive in position order for the kept row to be the smallest overall.
    """
    rest = [c for c in columns if c not in keys and c != event_time]
    order = [position] if isinstance(position, str) else list(position)
    # current_timestamp() is the micro-batch's time: fixed within a batch and
    # reused when a batch is replayed.  It need not rise from batch to batch.
    agg = (df.withColumn("_batch_time", F.current_timestamp())
             .withWatermark(event_time, delay)
             .groupBy(event_time, *keys)
             .agg(F.min_by(F.struct(*rest), F.struct(*order)).alias("_first"),
                  F.min("_batch_time").alias("_first_seen"), F.max("_batch_time").alias("_last_seen")))
    fresh = agg.where(F.col("_first_seen") == F.col("_last_seen"))
    return fresh.select(*keys, "_first.*").select(*[c for c in columns if c != event_time])
