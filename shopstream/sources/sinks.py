"""Batch sinks: partitioned appends, partition rebuilds and versioned tables."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.sources.tables import _fs_path


def bulk_append(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Append rows to a Parquet table, partitioned by ``partition_col`` if given."""
    writer = df.write.mode("append")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)


def is_stream_output(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is written by a streaming query (it holds a file-sink
    log or per-batch folders), which batch jobs must never write into."""
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return False
    if fs.exists(p.suffix("/_spark_metadata")):
        return True
    for status in fs.listStatus(p):
        if status.isDirectory():
            inner = fs.listStatus(status.getPath())
            if any(s.getPath().getName().startswith("batch_id=") for s in inner):
                return True
    return False


def rebuild_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the ``partition_col`` partitions present in ``df``.

    Other partitions of the table are left as they are (dynamic partition
    overwrite), so a batch repair of a few days never touches the rest.
    Refuses a folder that a streaming query writes.
    """
    if is_stream_output(df.sparkSession, path):
        raise ValueError(f"{path} is a streaming output; rebuild into a separate table")
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col).parquet(path))


def _versions(spark: SparkSession, root: str) -> list[int]:
    p, fs = _fs_path(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.append(int(name[2:]))
    return sorted(found)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what lies directly below ``path``; none if it does not exist."""
    p, fs = _fs_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def folder_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files below ``path``."""
    p, fs = _fs_path(spark, path)
    return fs.getContentSummary(p).getLength()


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """The values of partition ``column`` that have a folder directly below ``path``."""
    return [n[len(column) + 1:] for n in child_names(spark, path) if n.startswith(f"{column}=")]


def read_rebuilt(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Write ``df`` with :func:`rebuild_partitions` and return the table as it is then."""
    rebuild_partitions(df, path, partition_col)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def latest_version_path(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete version of a versioned table, or None."""
    versions = _versions(spark, root)
    return f"{root.rstrip('/')}/v={versions[-1]}" if versions else None


def write_new_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version folder of a versioned table; never in place.

    Versions are ``<root>/v=<n>``; a version counts once its ``_SUCCESS``
    marker exists, so readers never see a half-written table and the previous
    version stays readable while the new one is written.
    """
    spark = df.sparkSession
    versions = _versions(spark, root)
    nxt = (versions[-1] + 1) if versions else int(time.time())
    path = f"{root.rstrip('/')}/v={nxt}"
    df.write.mode("errorifexists").parquet(path)
    return path


def keyed_upsert(old: DataFrame, new: DataFrame, id_col: str, order_cols=None) -> DataFrame:
    """Rows of ``old`` replaced by ``new`` on ``id_col``: the last row per id in
    ``new`` (by ``order_cols`` when given) wins, other ids keep their old row.
    Write the result with :func:`write_new_version`, never over ``old``."""
    if order_cols:
        cols = [c for c in new.columns if c != id_col]
        last = F.max_by(F.struct(*cols), F.struct(*order_cols)).alias("_v")
        new = new.groupBy(id_col).agg(last).select(id_col, "_v.*")
    kept = old.join(new.select(id_col), id_col, "left_anti")
    return kept.unionByName(new.select(*old.columns))


def serving_scan(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a serving table (the DAU or order table) with its declared schema;
    filters on its partition column prune whole folders."""
    return spark.read.schema(schema).parquet(path)
