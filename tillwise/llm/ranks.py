"""Per-key row numbering that avoids sending all of a key's rows to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(
    rows: DataFrame,
    key: str,
    order: Sequence[Column | str],
    census: DataFrame | None = None,
) -> DataFrame:
    """Add a contiguous 0-based ``rank`` per non-null ``key``, sorted by ``bucket`` then ``order``.

    Each bucket is sorted independently and offset by the row count of the key's preceding buckets.
    ``census`` is an optional, cheaper DataFrame with the same keys and buckets, counted instead of
    ``rows``.
    """
    bucket_start = F.sum("count").over(
        Window.partitionBy(key).orderBy("bucket")
    ) - F.col("count")
    bucket_counts = (rows if census is None else census).groupBy(key, "bucket").count()
    bucket_offsets = bucket_counts.select(
        key, "bucket", bucket_start.alias("bucket_start")
    )
    row_number = F.row_number().over(Window.partitionBy(key, "bucket").orderBy(*order))
    return (
        rows.withColumn("rank", row_number - 1)
        .join(bucket_offsets, [key, "bucket"])
        .withColumn("rank", F.col("bucket_start") + F.col("rank"))
        .drop("bucket", "bucket_start")
    )
