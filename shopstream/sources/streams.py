"""Stream sources and sinks.

Topics are read either from Kafka (when its connector is on the class path)
or from a folder of files, behind the same interface, so jobs can be tested
and back-filled from files and run on Kafka in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.sources.tables import is_file, table_path


def table_stream(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` below ``base_dir`` as a stream of its files.

    New files are picked up in the order they land; ``max_files_per_trigger``
    bounds the size of one micro-batch.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(spark, base_dir, name)
    if is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(path)


def topic_source(spark: SparkSession, topic: str, fmt: str = "kafka",
                 options: dict | None = None, path: str | None = None) -> DataFrame:
    """Subscribe to one topic and expose its messages as ``value STRING``.

    ``fmt="kafka"`` subscribes with ``startingOffsets=latest`` unless given;
    any file format reads the topic's folder ``path`` (text lines).  Offsets
    are tracked by the query's checkpoint, so a restart resumes where the last
    committed batch ended.
    """
    options = dict(options or {})
    if fmt == "kafka":
        options.setdefault("subscribe", topic)
        options.setdefault("startingOffsets", "latest")
        raw = spark.readStream.format("kafka").options(**options).load()
        return raw.select(F.col("value").cast("string").alias("value"))
    if path is None:
        raise ValueError("a file topic needs a path")
    return spark.readStream.options(**options).text(path).select("value")


def topic_sink(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
               options: dict | None = None, trigger: dict | None = None):
    """Publish ``topic, value`` rows.

    With Kafka each row goes to its own ``topic`` as an unkeyed message; with
    files the rows are partitioned into one folder per topic.  Returns the
    started query.
    """
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if fmt == "kafka":
        return writer.format("kafka").options(**(options or {})).start()
    return writer.format(fmt).options(**(options or {})).partitionBy("topic").start(path)


def log_ingest(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Read landed log requests: one per line, either a form body
    ``log=<url-encoded JSON>`` or the JSON itself.  Returns ``body`` (the
    decoded JSON text) and ``raw`` (the line); undecodable lines keep a NULL
    body so they reach the rejects output instead of failing the job."""
    reader = spark.readStream if stream else spark.read
    lines = reader.text(path)
    value = F.col("value")
    form = value.startswith("log=")
    body = F.when(form, F.try_url_decode(F.substring(value, 5, 1 << 30))).otherwise(value)
    return lines.select(body.alias("body"), value.alias("raw"))


def posted_logs(posts: DataFrame) -> DataFrame:
    """Logs from form posts (``log_offset, received_ms, post``): the body is the
    form field ``log``.  A post that cannot be decoded keeps its text as the
    body, which is no JSON and so reaches the rejects."""
    field = F.regexp_extract("post", r"(?:^|&)log=([^&]*)", 1)
    body = F.when(F.col("post").rlike(r"(^|&)log="), F.try_url_decode(field))
    return posts.select("log_offset", "received_ms", F.coalesce(body, F.col("post")).alias("body"))


def cdc_source(spark: SparkSession, path: str, fmt: str = "parquet", stream: bool = False) -> DataFrame:
    """Read decoded change entries (Parquet or JSON lines) with the declared schema."""
    reader = (spark.readStream if stream else spark.read).schema(schemas.CHANGE_ENTRIES)
    return reader.format(fmt).load(path)
