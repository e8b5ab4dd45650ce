"""Batch readers and loaders for the shop's tables.

A table named ``name`` under a base folder is either one Parquet file
``<base>/<name>.parquet`` or a folder of Parquet files, ``<base>/<name>.parquet``
or ``<base>/<name>``.
Tables are always read with their declared schema, never an inferred one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream import schemas


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the cluster's file system (any
    Hadoop-supported store); falls back to the local file system when the
    session has no JVM handle (a remote session)."""
    try:
        p, fs = _fs_path(spark, path)
        return bool(fs.exists(p))
    except Exception:
        return os.path.exists(_local(path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a file (see :func:`path_exists`)."""
    try:
        p, fs = _fs_path(spark, path)
        return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())
    except Exception:
        return os.path.isfile(_local(path))


def table_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Location of table ``name`` below ``base_dir``."""
    base = base_dir.rstrip("/")
    single = f"{base}/{name}.parquet"
    if path_exists(spark, single):
        return single
    return f"{base}/{name}"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(spark, base_dir, name))


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast and order ``df``'s columns to the declared schema of table ``name``.

    Missing columns become NULL; extra columns are dropped; text that does not
    fit a typed column becomes NULL rather than failing the load.
    """
    schema = schemas.TABLES[name]
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                c = c.try_cast(field.dataType) if df.schema[field.name].dataType.typeName() == "string" \
                    else c.cast(field.dataType)
            cols.append(c.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def business_table_load(df: DataFrame, name: str, target: str, mode: str = "append",
                        truncate: bool = False) -> DataFrame:
    """Load rows into business table ``name`` stored as Parquet at ``target``.

    ``df`` may come from any reader (JDBC, CSV, JSON, Parquet); it is conformed
    to the table's declared schema first.  ``mode`` is ``append`` or
    ``overwrite``; ``truncate=True`` empties the table before the load, which
    is the same as overwriting it.  Returns the conformed rows that were
    written.
    """
    if name not in schemas.BUSINESS_TABLES:
        raise ValueError(f"unknown business table {name!r}")
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")
    rows = conform(df, name)
    rows.write.mode("overwrite" if truncate else mode).parquet(target)
    return rows
