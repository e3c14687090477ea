"""Range predicates for data skipping when matching a small batch against a large table."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

MAX_RANGES = 32
# Each log-scale bucket spans about 1/256 of its ids' magnitude, so there are under 23,000 buckets.
BUCKETS_PER_LOG_UNIT = 256


def build_key_range_filter(batch: DataFrame, column: str) -> Column:
    """Build a range filter covering the batch's non-null ids or dates, excluding the widest gaps.

    If a table is sorted by ``column``, Parquet skips the row groups and pages outside the ranges.
    """
    is_date = batch.schema[column].dataType == DateType()
    key = (F.unix_date(column) if is_date else F.col(column)).cast("double")
    bucket = F.floor(F.signum(key) * F.log1p(F.abs(key)) * BUCKETS_PER_LOG_UNIT).alias(
        "cell"
    )
    bounds_df = (
        batch.groupBy(bucket).agg(F.min(column), F.max(column)).dropna().drop("cell")
    )
    bounds = sorted(bounds_df.collect())
    if not bounds:
        return F.lit(False)
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    split_points = sorted(indices_by_gap[: MAX_RANGES - 1])
    spans = zip([0, *split_points], [*split_points, len(bounds)])
    return reduce(
        or_,
        [F.col(column).between(bounds[lo][0], bounds[hi - 1][1]) for lo, hi in spans],
    )
