"""Versioned output tables with atomic writes.

A table is a folder of numbered Parquet versions. Each is a snapshot (``full``), a delta on top of
earlier versions (``part``), or a compaction of all deltas since the last snapshot (``digest``).
A version is committed only once Spark has written its ``_SUCCESS`` marker. Nothing is renamed,
overwritten or deleted, so readers see either the old or the new state on any storage. Concurrent
writers are not supported.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tillwise.skew.keyed import (
    join_aggregate,
    top_n_per_key,
    split_by_possible_match,
    union_by_name,
)
from tillwise.sources import folders

FULL, PART, DIGEST = "full", "part", "digest"
# A keyed table is compacted after this many upserts, which bounds the merge-on-read cost.
MAX_PARTS = 32
# Compaction rewrites the snapshot only once the changes reach this fraction of its row count.
REWRITE_THRESHOLD_RATIO = 0.25
# For snapshots larger than this, reads shuffle only the rows that may have changed.
SIFT_BYTES = 8 << 20

_KEYED, _LAYOUT = ".keyed", "tillwise.layout"
_VERSION_NAME_PATTERN = re.compile(
    rf"(\d+)-({FULL}|{PART}|{DIGEST})({re.escape(_KEYED)})?(?:-(.+))?"
)
_CHANGE_FIELDS = [
    StructField("_version", LongType()),
    StructField("_deleted", BooleanType()),
]


def create_single_row_df(spark: SparkSession, *values: Column) -> DataFrame:
    """Create a single-row DataFrame from literals, for small tables such as model weights."""
    return spark.range(1, numPartitions=1).select(*values)


def create_writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that emits the ``_SUCCESS`` marker even if the cluster has disabled it."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


class Version(NamedTuple):
    """Metadata for one numbered version folder."""

    number: int
    kind: str
    keyed: bool
    tag: str | None
    path: str


@dataclass(frozen=True)
class VersionedFolder:
    """A folder that stores each write as a numbered version subfolder."""

    spark: SparkSession
    path: str

    def _versions(self) -> list[Version]:
        """List all versions, committed or not, newest first."""
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch,
            folders.list_child_names(self.spark, self.path),
        )
        versions = [
            Version(int(m[1]), m[2], bool(m[3]), m[4], f"{self.path}/{m[0]}")
            for m in matches
            if m
        ]
        return sorted(versions, key=lambda version: version.number, reverse=True)

    def is_versioned(self) -> bool:
        """Return whether the folder contains any version, committed or not."""
        return bool(self._versions())

    def _is_finished(self, version: Version) -> bool:
        return folders.exists(self.spark, f"{version.path}/_SUCCESS")

    def current(self) -> list[Version]:
        """Return the latest committed snapshot and the committed deltas to apply, oldest first."""
        active = []
        for version in filter(self._is_finished, self._versions()):
            if version.kind == FULL or not active or active[0].kind != DIGEST:
                active.insert(0, version)
            if version.kind == FULL:
                break
        return active

    def superseded(self) -> list[str]:
        """Return the paths of superseded versions, which a retention job may delete."""
        active = self.current()
        older = [v for v in self._versions() if active and v.number < active[-1].number]
        return [version.path for version in older if version not in active]

    def has_written(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return any(v.tag == tag and self._is_finished(v) for v in self._versions())

    def next_version(
        self, kind: str, tag: str | None = None, keyed: bool = False
    ) -> Version:
        number = max((version.number for version in self._versions()), default=0) + 1
        name = f"{number:08d}-{kind}{_KEYED if keyed else ''}" + (
            f"-{tag}" if tag else ""
        )
        return Version(number, kind, keyed, tag, f"{self.path}/{name}")


@dataclass(frozen=True)
class Table(VersionedFolder):
    """A Parquet table with atomic writes.

    Tables with a ``key`` support upserts; tables without one support appends. Writes with a ``tag``
    are idempotent, so a stream can safely replay a batch. With a ``schema``, the table reads as
    empty until it is first written.

    The key is stored in the column metadata, so any table can be read from its path alone. Such
    reads exclude the writer's ``private`` columns and rows whose ``tombstone`` column is true.
    """

    schema: StructType | None = None
    key: Sequence[str] = ()
    private: Sequence[str] = ()
    tombstone: str | None = None

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Read the current table state. Later writes don't affect the returned DataFrame.

        ``key_filter`` is a predicate on key columns. Files are sorted by key for data skipping.
        """
        active = self.current()
        key_filter = F.lit(True) if key_filter is None else key_filter
        if not active and self.schema is None:
            raise FileNotFoundError(f"no finished table at {self.path}")
        if active and active[-1].keyed and not self.key:
            return self._read_by_stored_layout(active[-1], key_filter)
        schema = self._row_schema(active)
        deltas = [version for version in active if version.kind != FULL]
        if not (self.key and deltas):
            return self._scan(active, schema).filter(key_filter)
        changes = self._changes(deltas, schema, key_filter)
        resolved_df = changes.filter(~F.col("_deleted")).select(*schema.names)
        snapshot_df = self._scan(active[:1], schema).filter(key_filter)
        if folders.size(self.spark, active[0].path) > SIFT_BYTES:
            snapshot_df, unchanged_df = split_by_possible_match(
                snapshot_df,
                self._scan(deltas, schema).filter(key_filter).select(*self.key),
            )
            resolved_df = unchanged_df.union(resolved_df)
        return join_aggregate(
            snapshot_df, changes.select(*self.key), self.key, "left_anti"
        ).union(resolved_df)

    def _read_by_stored_layout(self, latest: Version, key_filter: Column) -> DataFrame:
        stored_schema = self.spark.read.parquet(latest.path).schema
        keyed_table = Table(
            self.spark,
            self.path,
            stored_schema,
            **json.loads(stored_schema[0].metadata[_LAYOUT]),
        )
        df = keyed_table.read(key_filter)
        if keyed_table.tombstone:
            df = df.filter(~F.col(keyed_table.tombstone)).drop(keyed_table.tombstone)
        return (
            df.select(*self.schema.names)
            if self.schema
            else df.drop(*keyed_table.private)
        )

    def _row_schema(self, versions: list[Version]) -> StructType:
        fields = self.schema or self.spark.read.parquet(versions[-1].path).schema
        return StructType(
            [StructField(f.name, f.dataType) for f in fields if f.name[0] != "_"]
        )

    def _changes(
        self, deltas: list[Version], schema: StructType, key_filter: Column
    ) -> DataFrame:
        """Return the latest change for each key."""
        changes = self._scan(deltas, StructType([*schema, *_CHANGE_FIELDS])).filter(
            key_filter
        )
        return (
            top_n_per_key(changes, self.key, [F.desc("_version")])
            if deltas[1:]
            else changes
        )

    def _next(self, kind: str, tag: str | None = None) -> Version:
        return self.next_version(kind, tag, bool(self.key))

    def _write(self, df: DataFrame, version: Version) -> None:
        if self.key:
            layout = {
                "key": self.key,
                "private": self.private,
                "tombstone": self.tombstone,
            }
            annotated_df = df.withMetadata(df.columns[0], {_LAYOUT: json.dumps(layout)})
            df = annotated_df.sortWithinPartitions(*self.key)
        create_writer_with_success_marker(df).parquet(version.path, compression="zstd")

    def _scan(self, versions: list[Version], schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(
            *[version.path for version in versions]
        )
        # limit(0) tells the optimizer the relation is empty, so it can eliminate joins against it.
        return df if versions else df.limit(0)

    def read_appended(self) -> DataFrame:
        """Read the rows appended since the last snapshot, for a table with a schema and no key."""
        return self._scan([v for v in self.current() if v.kind == PART], self.schema)

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it doesn't already exist."""
        if not self.current():
            self.replace(df)

    def replace(self, df: DataFrame, tag: str | None = None) -> None:
        """Replace the table's contents with ``df``."""
        if not (tag and self.has_written(tag)):
            self._write(df, self._next(FULL, tag))

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append rows to a table without a key."""
        if self.key:
            raise ValueError("a keyed table takes upserts, not appends")
        if not (tag and self.has_written(tag)):
            self._write(df, self._next(PART, tag))

    def upsert(
        self,
        df: DataFrame,
        tag: str | None = None,
        *,
        instead_of: DataFrame | None = None,
    ) -> None:
        """Insert or update rows by key, writing only the delta.

        Keys that occur in ``instead_of`` but not in ``df`` are deleted in the same write.
        """
        if not self.key:
            raise ValueError("an upsert needs a table with a key")
        if tag and self.has_written(tag):
            return
        active = self.current()
        if not active:
            self.replace(df, tag)
            return
        if not active[-1].keyed:
            raise ValueError(
                f"{self.path} was written without a key; merge into another folder"
            )
        changes = df.withColumn("_deleted", F.lit(False))
        if instead_of is not None:
            deleted_keys = instead_of.select(*self.key).subtract(df.select(*self.key))
            changes = union_by_name(
                [changes, deleted_keys.withColumn("_deleted", F.lit(True))]
            )
        version = self._next(PART, tag)
        self._write(
            changes.withColumn("_version", F.lit(version.number).cast("long")), version
        )
        if len(self.current()) > MAX_PARTS:
            self._compact()

    def _compact(self) -> None:
        snapshot, *deltas = self.current()
        schema = self._row_schema(deltas)
        if (
            self._scan(deltas, schema).count()
            < REWRITE_THRESHOLD_RATIO * self._scan([snapshot], schema).count()
        ):
            df = self._changes(deltas, schema, F.lit(True))
            kind = DIGEST
        else:
            df, kind = self.read(), FULL
        self._write(df.repartitionByRange(*self.key), self._next(kind))
