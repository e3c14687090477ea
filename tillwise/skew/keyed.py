"""Skew-resistant joins and per-key transformations."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.session import get_shuffle_partitions

# Bloom filter size for :func:`split_by_possible_match` in 64-bit words, regardless of key count.
SIEVE_WORDS = 1 << 20


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how="inner"
) -> DataFrame:
    """Join ``df`` to a per-key aggregate in a way that lets AQE split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle, but an aggregate on
    the join key reuses its existing partitioning. Joining on a struct of the keys forces a new
    shuffle of the aggregated side. It also makes the join null-safe.
    """
    join_key = F.struct(*keys)
    return (
        df.withColumn("_key", join_key)
        .join(agg_df.withColumn("_key", join_key).drop(*keys), "_key", how)
        .drop("_key")
    )


def salted_join(large_df: DataFrame, small_df: DataFrame, key: str) -> DataFrame:
    """Perform a salted inner join on a key that may be skewed on both sides.

    Such a key produces many matches from few input bytes, so AQE doesn't detect the skew. Matches
    are spread over a salt grid with about twice as many cells as shuffle partitions. Each
    ``large_df`` record is hashed to one of many grid rows and each ``small_df`` record to one of a
    few grid columns, then replicated along the other dimension.
    """
    num_partitions = get_shuffle_partitions(large_df.sparkSession)
    salt_counts = {
        "_row": 8 * math.isqrt(num_partitions),
        "_column": math.ceil(math.sqrt(num_partitions) / 4),
    }

    def salt_and_repartition(
        df: DataFrame, hashed_col: str, exploded_col: str
    ) -> DataFrame:
        return (
            df.withColumn(
                hashed_col, F.pmod(F.hash(*df.columns), F.lit(salt_counts[hashed_col]))
            )
            .withColumn(
                exploded_col,
                F.explode(F.sequence(F.lit(0), F.lit(salt_counts[exploded_col] - 1))),
            )
            .repartition(num_partitions, key, *salt_counts)
        )

    left_df = salt_and_repartition(large_df, "_row", "_column")
    right_df = salt_and_repartition(small_df, "_column", "_row")
    return left_df.join(right_df.hint("merge"), [key, *salt_counts]).drop(*salt_counts)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the top ``count`` rows per key, with a 1-based row number in ``rank_col`` if given.

    Spark applies the limit in each map task before the shuffle, so a hot key sends only
    ``count`` rows per task (up to ``spark.sql.optimizer.windowGroupLimitThreshold``).
    """
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_df = df.withColumn("_position", row_num).filter(F.col("_position") <= count)
    if rank_col:
        top_df = top_df.withColumn(rank_col, F.col("_position").cast("long"))
    return top_df.drop("_position")


def with_match_flag(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows that match ``keys_df``, which must be distinct."""
    joined_df = join_aggregate(
        df, keys_df.withColumn(flag_col, F.lit(True)), keys_df.columns, "left"
    )
    return joined_df.withColumn(flag_col, F.col(flag_col).isNotNull())


def split_by_possible_match(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys_df`` and rows that definitely do not.

    Uses a broadcast single-hash Bloom filter, so ``df`` is not shuffled. Only the possible matches
    then need an exact join. Matching is null-safe.
    """
    bit_index = F.pmod(F.xxhash64(*keys_df.columns), F.lit(64 * SIEVE_WORDS))
    word_index = F.shiftright(bit_index, 6).alias("_word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bloom_filter_df = keys_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    probed_df = df.select("*", word_index).join(
        F.broadcast(bloom_filter_df), "_word", "left"
    )
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return probed_df.filter(may_match).select(*df.columns), probed_df.filter(
        ~may_match
    ).select(*df.columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
