"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "shopstream", master: str | None = None,
                  shuffle_partitions: int | None = None, rocksdb_state: bool = True,
                  advisory_partition_bytes: str = "256m", max_split_bytes: str = "256m") -> SparkSession:
    """Create or reuse a session tuned for the jobs here.

    * Adaptive execution coalesces small shuffle partitions towards
      ``advisory_partition_bytes``, splits skewed join partitions, and turns a
      sort-merge join into a broadcast join only once a side's measured size
      is under the broadcast threshold.
    * ``max_split_bytes`` sizes scan splits; with ``shuffle_partitions`` of
      about input bytes / 256 MB, shuffle partitions fit executor memory.
    * Stream state lives in RocksDB with changelog checkpointing, so large
      de-duplication state spills to local disk and commits incrementally.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_partition_bytes)
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.files.maxPartitionBytes", max_split_bytes)
               .config("spark.ui.enabled", "false"))
    if rocksdb_state:
        builder = (builder
                   .config("spark.sql.streaming.stateStore.providerClass",
                           "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
                   .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def hand_over_small_batches(spark: SparkSession, size: str = "4m") -> None:
    """From now on the session hands rows to Python functions in batches of about ``size``.

    An executor and its workers hold each batch several times over, and Spark's
    usual 10,000 rows are up to 64 MB where they carry whole texts.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Stream checkpoints, sinks written by the registered stream queries and
    lineage-cutting tables all live below it.  Raises when it is unset, since a
    machine-local fallback would not survive the loss of an executor.
    """
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example with SparkContext.setCheckpointDir)")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/shopstream/{job}/{uuid.uuid4().hex}"
