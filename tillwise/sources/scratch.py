"""Scratch storage for intermediate results, on shared storage so they survive executor loss."""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from tillwise.sources.folders import get_filesystem_and_path, write_new_file

_scratch_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``), optional only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwise-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint root and register it with any active scope."""
    folder = f"{get_checkpoint_root(spark).rstrip('/')}/tillwise-{uuid.uuid4().hex}"
    if (scope_paths := _scratch_scope.get()) is not None:
        scope_paths.append(folder)
    return folder


def _delete_on_exit(spark: SparkSession, scratch_path: str) -> None:
    fs, hadoop_path = get_filesystem_and_path(spark, scratch_path)
    fs.deleteOnExit(hadoop_path)


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads it.

    Like a checkpoint, this truncates the lineage and survives executor loss. Unlike one, it allows
    column pruning and gives Spark accurate size statistics for planning broadcast joins. The table
    is deleted when the :func:`scratch_scope` exits, or at application exit if there is no scope.
    """
    folder = new_scratch_path(df.sparkSession)
    # Decimals are mostly padding and repeated digits, which the default codec barely compresses.
    has_decimals = any(isinstance(field.dataType, DecimalType) for field in df.schema)
    codec = "zstd" if has_decimals else None
    df.write.partitionBy(*partition_by).parquet(folder, compression=codec)
    if _scratch_scope.get() is None:
        _delete_on_exit(df.sparkSession, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def retain_scratch_tables(df: DataFrame) -> None:
    """Keep the scratch tables that ``df`` reads until the application exits."""
    if scope_paths := _scratch_scope.get():
        input_files = "\n".join(df.inputFiles())
        for folder in [
            path
            for path in scope_paths
            if f"/{path.rpartition('/')[2]}/" in input_files
        ]:
            scope_paths.remove(folder)
            _delete_on_exit(df.sparkSession, folder)


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they don't need it installed."""
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    # Executors that start later also fetch the archive, so it must outlive any scratch scope.
    path = f"{get_checkpoint_root(spark).rstrip('/')}/tillwise-{uuid.uuid4().hex}.zip"
    write_new_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in the block on exit. Write results before leaving it."""
    scope_paths: list[str] = []
    token = _scratch_scope.set(scope_paths)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in scope_paths:
            fs, hadoop_path = get_filesystem_and_path(spark, folder)
            fs.delete(hadoop_path, True)
