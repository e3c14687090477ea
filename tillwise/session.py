"""Spark session configuration tuned for the jobs, and helpers for concurrent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Rows of IDs and amounts take up to 20x more space in a sort or hash table than in a shuffle or
# file, so default-sized tasks would need gigabytes of memory or spill to disk.
TASK_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "12m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "48m",
    "spark.sql.files.maxPartitionBytes": "32m",
}
# On-disk bytes of the largest table per initial shuffle partition.
TABLE_BYTES_PER_PARTITION = 4 << 20
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SETTINGS = {
    **SKEW_SETTINGS,
    "spark.ui.enabled": "false",
    # Rows of IDs and decimals are small but costly to process, so coalesce less aggressively.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Streams accept arbitrarily late data, so keep their state on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The jobs share many steps whose generated code would be evicted at the default 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_shuffle_config_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("tillwise").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def _set_conf_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def configure_skew_joins(spark: SparkSession) -> None:
    """Apply the skew join settings to an existing session without overriding explicit values."""
    _set_conf_defaults(spark, SKEW_SETTINGS)


def configure_task_sizes(spark: SparkSession) -> None:
    """Apply task sizes tuned for receipts and lines without overriding explicit values."""
    _set_conf_defaults(spark, TASK_SETTINGS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(INITIAL_PARTITIONS_SETTING, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def tune_shuffle_partitions(spark: SparkSession, table_bytes: int) -> None:
    """Increase the initial shuffle partition count if it is too low for a table of this size.

    AQE coalesces small partitions, but never splits large ones for an aggregation or a window.
    """
    required_partitions = table_bytes // TABLE_BYTES_PER_PARTITION
    with _shuffle_config_lock:
        if required_partitions > get_shuffle_partitions(spark):
            spark.conf.set(INITIAL_PARTITIONS_SETTING, required_partitions)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so small ones don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def once(compute: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe, memoized version of ``compute`` for concurrent actions to share."""
    lock, cached_compute = Lock(), cache(compute)

    def wrapper() -> Result:
        with lock:
            return cached_compute()

    return wrapper
