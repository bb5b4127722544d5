"""Spark session settings that the library relies on."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Required for correct results: dates are in UTC, and duplicate JSON keys resolve to the last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Defaults applied only if the deployment has not already set them.
PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON is expensive to process per shuffled byte, so avoid coalescing small partitions into too few tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Unlike the legacy INT96 default, this type has statistics that enable data skipping for timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state grows with the number of users, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count requires a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With an isolated class loader, each streaming query would recompile all generated code on every start.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Defaults for local mode only, where Spark's default checkpoint file manager spawns a shell for every rename.
LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# These take effect only when a session is created.
STARTUP_SETTINGS = {
    # A single micro-batch uses more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a configured session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("facetloom").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session. Called by readers and workspaces."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    defaults = dict(PREFERRED_SETTINGS)
    if _is_local(spark):
        defaults |= {
            **LOCAL_SETTINGS,
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        }
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def enabled(spark: SparkSession, setting: str) -> Iterator[None]:
    """Temporarily enable a session setting, restoring its previous value on exit."""
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a single-machine session may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="facetloom-"))
    return sc.getCheckpointDir()


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
