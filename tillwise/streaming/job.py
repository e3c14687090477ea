"""Shared streaming utilities: the file source, checkpointing and idempotent writes.

No job sets a watermark, because a till may report years late and its rows must still count. Every
write is tagged with its batch id, so a batch replayed after a restart is not applied twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise.schema import get_table_spec
from tillwise.session import tune_shuffle_partitions
from tillwise.skew.keyed import join_aggregate
from tillwise.sources import folders
from tillwise.sources.dataset import get_table_path
from tillwise.sources.ranges import build_key_range_filter
from tillwise.sources.scratch import materialize, scratch_scope
from tillwise.sources.tables import Table


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a table's Parquet files with its declared schema, including files added later."""
    reader = spark.readStream.schema(get_table_spec(table_name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = get_table_path(data_dir, table_name)
    if folders.exists(spark, path):
        tune_shuffle_partitions(spark, folders.size(spark, path))
    # The file source requires a folder or a glob, so turn a single file's path into a glob.
    return reader.parquet(
        path if folders.is_folder(spark, path) else f"{path[:-1]}[{path[-1]}]"
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with callbacks to write each micro-batch and read the result.

    ``folder`` holds the checkpoint and the job's tables; reusing it resumes from the checkpoint.
    """

    stream: DataFrame
    folder: str
    write_batch: Callable[[DataFrame, str], None]
    result: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, **trigger) -> StreamingQuery:
        """Run in the background with a trigger such as ``processingTime="1 minute"``."""
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._handle)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process everything that has arrived since the last run, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            self.write_batch(batch, f"batch-{batch_id}")


def upsert_aggregates(
    table: Table, increments: DataFrame, merge_aggs: Sequence[Column], tag: str
) -> None:
    """Merge a batch's partial aggregates into a keyed table, scanning only affected key ranges."""
    if table.current():
        increments = materialize(increments)
        candidates_df = table.read(build_key_range_filter(increments, table.key[0]))
        existing_df = join_aggregate(
            candidates_df, increments.select(*table.key), table.key, "left_semi"
        )
        increments = (
            existing_df.unionByName(increments).groupBy(*table.key).agg(*merge_aggs)
        )
    table.upsert(increments, tag)
