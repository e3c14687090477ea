"""Access to the input tables of an analysis."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import cache, cached_property
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.times import time_literal
from tillwise.schema import (
    CHECK_LABELS,
    CHURN_LABELS,
    FREQUENCY_LABELS,
    SEGMENTS,
    get_table_spec,
)
from tillwise.session import (
    tune_shuffle_partitions,
    configure_task_sizes,
    configure_skew_joins,
)
from tillwise.sources import folders
from tillwise.sources.tables import Table, create_single_row_df


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def build_standard_segments(spark: SparkSession) -> DataFrame:
    """Build all label combinations, numbered by ascending average check, frequency and churn."""
    combinations = product(
        reversed(CHECK_LABELS), reversed(FREQUENCY_LABELS), CHURN_LABELS
    )
    structs = [
        F.struct(*map(F.lit, (segment_id, *labels)))
        for segment_id, labels in enumerate(combinations, start=1)
    ]
    segments_df = create_single_row_df(spark, F.inline(F.array(*structs))).toDF(
        *SEGMENTS.columns
    )
    return segments_df.to(SEGMENTS.schema)


def inherit_missing_tables(spark: SparkSession, output_dir: str, data_dir: str) -> None:
    """Make ``output_dir`` a data directory that falls back to ``data_dir`` for missing tables."""
    base_dir = folders.to_absolute_path(spark, data_dir)
    if base_dir != folders.to_absolute_path(spark, output_dir):
        Table(spark, f"{output_dir}/base").replace(
            create_single_row_df(spark, F.lit(base_dir).alias("data_dir"))
        )


def _table_property(name: str) -> property:
    return property(lambda data: data.table(name), doc=f"The ``{name}`` table.")


class RetailData:
    """A retail chain's tables as DataFrames, each loaded lazily on first access.

    ``load_table`` maps a table name to a DataFrame. Use ``RetailData(spark, spark.table)`` to read
    from a catalog, or :meth:`read` for a directory of Parquet files.
    """

    customers = _table_property("customers")
    cards = _table_property("cards")
    receipts = _table_property("receipts")
    receipt_lines = _table_property("receipt_lines")
    skus = _table_property("skus")
    sku_groups = _table_property("sku_groups")
    store_prices = _table_property("store_prices")
    segments = _table_property("segments")
    analysis_date = _table_property("analysis_date")
    import_records = _table_property("import_records")
    receipt_changes = _table_property("receipt_changes")
    price_changes = _table_property("price_changes")
    offer_log = _table_property("offer_log")

    def __init__(self, spark: SparkSession, load_table: Callable[[str], DataFrame]):
        configure_skew_joins(spark)
        configure_task_sizes(spark)
        self.spark = spark
        self.table = cache(load_table)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> RetailData:
        """Read the tables in ``data_dir`` using their declared schemas.

        Each table resolves to ``<table>.parquet``, then to a ``<table>`` directory written by a
        job, then to the base dataset that this one inherits from. A missing ``segments`` table
        defaults to the standard segments.
        """

        @cache
        def get_base_dataset() -> RetailData | None:
            link_table = Table(spark, f"{data_dir}/base")
            return (
                cls.read(spark, link_table.read().first().data_dir)
                if link_table.current()
                else None
            )

        def load_table(name: str) -> DataFrame:
            schema = get_table_spec(name).schema
            path = get_table_path(data_dir, name)
            if folders.exists(spark, path):
                tune_shuffle_partitions(spark, folders.size(spark, path))
                return spark.read.schema(schema).parquet(path)
            output_table = Table(spark, f"{data_dir}/{name}", schema)
            if current_versions := output_table.current():
                tune_shuffle_partitions(
                    spark,
                    sum(
                        folders.size(spark, version.path)
                        for version in current_versions
                    ),
                )
                return output_table.read()
            if get_base_dataset():
                return get_base_dataset().table(name)
            if name == SEGMENTS.name:
                return build_standard_segments(spark)
            raise FileNotFoundError(f"{data_dir} has no table {name}")

        return cls(spark, load_table)

    def replace(self, **tables: DataFrame) -> RetailData:
        """Return a copy of this dataset with the given tables replaced."""
        return RetailData(
            self.spark,
            lambda name: tables[name] if name in tables else self.table(name),
        )

    def narrow(self, keys_df: DataFrame, *table_names: str) -> RetailData:
        """Return a copy with the named tables filtered by a left semi join to ``keys_df``."""
        return self.replace(
            **{
                name: self.table(name).join(keys_df, keys_df.columns, "left_semi")
                for name in table_names
            }
        )

    @cached_property
    def analysis_moment(self) -> datetime | None:
        """The latest stored analysis date, which every report uses instead of the current time."""
        latest_row = self.analysis_date.orderBy(F.desc("analysis_formation")).first()
        return latest_row and latest_row.analysis_formation

    @property
    def analysis_time(self) -> Column:
        """:attr:`analysis_moment` as a literal column, which enables predicate pushdown."""
        return time_literal(self.analysis_moment)
