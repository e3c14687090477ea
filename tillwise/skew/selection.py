"""Exact order statistics, computed without shuffling or sorting the full input."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of equal steps in the approximate quantile grid; error is at most a tenth of a step.
GRID_STEPS = 1_000


def find_keys_at_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    approx_key: Column,
    ranks: Sequence[Column],
) -> DataFrame:
    """Return the ``key`` at each of the given ``ranks`` when rows are ordered by ``key``.

    ``group_cols`` must identify a small, fixed number of groups, each ranked separately. ``ranks``
    are 1-based and may be aggregate expressions over a group; ``place_index`` in the result is the
    0-based index into ``ranks``. Rank 0 gives a null key, and a rank past the end gives the last
    key. ``approx_key`` must be a double that is monotonically non-decreasing in ``key``.

    The first pass bounds each rank with approximate quantiles of ``approx_key``. The second counts
    the rows below the lower bound and the rows for each distinct key within the bounds. Only these
    aggregated rows are sorted.
    """
    percentiles_json = F.lit(
        json.dumps([step / GRID_STEPS for step in range(GRID_STEPS + 1)])
    )
    quantiles = F.percentile_approx(
        approx_key, F.from_json(percentiles_json, "array<double>"), 10 * GRID_STEPS
    )
    target_rank = F.least("wanted", "size")
    grid_index = (target_rank * GRID_STEPS / F.col("size")).cast("int")
    bounds_df = (
        df.groupBy(*group_cols)
        .agg(
            F.count("*").alias("size"),
            quantiles.alias("grid"),
            F.array(*ranks).alias("places"),
        )
        .select("*", F.posexplode("places").alias("place_index", "wanted"))
        .select(
            *group_cols,
            "place_index",
            target_rank.alias("place"),
            F.get("grid", F.greatest(grid_index - 2, F.lit(0))).alias("low"),
            F.get("grid", F.least(grid_index + 2, F.lit(GRID_STEPS))).alias("high"),
        )
    )
    partition_cols = [*group_cols, "place_index", "place"]
    reaches_rank = F.sum("count").over(
        Window.partitionBy(*partition_cols).orderBy("key")
    ) >= F.col("place")
    return (
        df.join(F.broadcast(bounds_df), list(group_cols))
        .filter(approx_key <= F.col("high"))
        .groupBy(
            *partition_cols,
            F.when(approx_key >= F.col("low"), F.col("key")).alias("key"),
        )
        .count()
        .withColumn("key", F.when(reaches_rank & (F.col("place") > 0), F.col("key")))
        .groupBy(*partition_cols)
        .agg(F.min("key").alias("key"))
    )
