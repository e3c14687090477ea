"""Pseudo-random row keys that distribute even identical rows across the cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.columns import wrap_row_struct, row_hash
from tillwise.session import get_shuffle_partitions, configure_skew_joins
from tillwise.sources.scratch import materialize


def _rehash_tied_rows(tied_df: DataFrame) -> DataFrame:
    """Derive new random keys from all of a row's columns and its index among its duplicates.

    Duplicates are interchangeable, so they are counted map-side and then regenerated. A row with
    ``n`` copies is exploded in ``sqrt(n)`` blocks, which bounds both block size and block count.
    """
    row = F.col("row")
    copies = F.col("copies")
    first = F.col("first")
    # The SHA-256 digest separates distinct rows whose 64-bit hashes collide.
    group_keys = [
        F.xxhash64("lot", row_hash(row)).alias("lot"),
        F.sha2(F.to_json(row), 256),
    ]
    block_size = F.ceil(F.sqrt(copies))
    return (
        tied_df.groupBy(*group_keys)
        .agg(F.first(row).alias("row"), F.count("*").alias("copies"))
        .withColumn("first", F.explode(F.sequence(F.lit(0), copies - 1, block_size)))
        .repartition(get_shuffle_partitions(tied_df.sparkSession), "lot", "first")
        .withColumn(
            "copy",
            F.explode(F.sequence(first, F.least(first + block_size, copies) - 1)),
        )
        .select("row", F.xxhash64("lot", "copy").alias("lot"))
    )


def with_random_keys(df: DataFrame, id_col: Column | str, seed: int = 0) -> DataFrame:
    """Wrap each row in a ``row`` struct and add an independent 64-bit random key, ``lot``.

    The key is a hash of ``id_col``, so keys can be read without scanning the other columns. Only
    rows that share an id, including null, are shuffled and rehashed. The result depends on the
    rows and ``seed``, not on the partitioning, so task retries are deterministic.
    """
    keyed_df = wrap_row_struct(df, lot=F.xxhash64(F.lit(seed), id_col))
    duplicate_keys = materialize(
        keyed_df.groupBy("lot").count().filter("count > 1").select("lot")
    )
    if duplicate_keys.isEmpty():
        return keyed_df
    configure_skew_joins(df.sparkSession)
    tied_df = keyed_df.join(duplicate_keys, "lot", "left_semi")
    return _rehash_tied_rows(tied_df).unionByName(
        keyed_df.join(duplicate_keys, "lot", "left_anti")
    )
