"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder below the shared checkpoint folder and read again.

    This cuts the lineage, so a lost executor costs no more than the step at hand.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id that ``links`` (``a, b``) joins to another; a component is its smallest id.

    Each round hangs the larger neighbours of every id, then the smaller ones,
    on its smallest neighbour, until the links are stars.  Rounds grow with the
    logarithm of the longest chain.  Links of an id to itself are ignored.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a > b").distinct(), "components")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _lowest(both).select("a", F.least("a", "low").alias("low"))
        larger = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.filter("a > b").distinct()
        low = _lowest(larger)
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a > b")
        links = stored(smaller.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**40)).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
