"""A uniform shuffle into shards of exact sizes, using a communication matrix (Gustedt, 2008).

Rows start in partitions. In a uniformly random permutation, the row counts sent from each partition
to each shard are hypergeometric, so that matrix is sampled first. Each partition is then permuted
and split according to its row of the matrix, the splits are exchanged, and each shard is permuted
again. Rows are processed with DataFrame functions only.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.columns import constant, count_below, unwrap_row_struct
from tillwise.llm.lots import with_random_keys
from tillwise.llm.ranks import rank_within
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import create_single_row_df

# The matrix is sampled on the driver and broadcast, so its size is capped.
MAX_MATRIX_CELLS = 1 << 23


def sample_without_replacement(
    population: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the per-category counts of a multivariate hypergeometric sample of ``count`` items.

    Items are added or removed by independent Bernoulli trials until the sample size is reached. No
    step favours any item, so all subsets of that size are equally likely. Unlike NumPy's own
    sampler, this works for populations of more than a billion items.
    """
    sample = np.zeros_like(population)
    while deficit := count - int(sample.sum()):
        pool = population - sample if deficit > 0 else sample
        sample += np.sign(deficit) * rng.binomial(pool, abs(deficit) / pool.sum())
    return sample


def communication_matrix(sizes: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Sample the row count each partition sends to each shard; shard totals differ by at most 1."""
    rng = np.random.default_rng(seed % 2**64)
    base_size, remainder = divmod(int(sizes.sum()), shards)
    free_slots = base_size + (np.arange(shards) < remainder)
    matrix = np.zeros((len(sizes), shards), np.int64)
    for partition in np.flatnonzero(sizes):
        matrix[partition] = sample_without_replacement(
            free_slots, int(sizes[partition]), rng
        )
        free_slots -= matrix[partition]
    return matrix


def shuffle_into_shards(
    documents: DataFrame, shards: int, *, seed: int = 0, partitions: int = 1024
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within that shard, contiguous from 0.

    Shard row counts differ by at most one. The result depends on the rows, ``seed`` and
    ``partitions``, not on the file layout or the cluster, so task retries are deterministic. Each
    task sorts about ``1 / partitions`` of the data, before and after the exchange; use about one
    partition per gigabyte.

    Each row's initial partition is chosen independently, so a skewed id or text, including null, is
    spread across all partitions, as are exact duplicate rows. Each duplicate gets its own slot.
    Null, empty and very long texts are handled like any others.
    """
    if min(shards, partitions) < 1 or shards * partitions > MAX_MATRIX_CELLS:
        raise ValueError(
            f"shards times partitions must be from 1 to {MAX_MATRIX_CELLS}"
        )
    df = with_random_keys(documents, "doc_id", seed)
    df = df.withColumn("partition", F.pmod("lot", F.lit(partitions)).cast("int"))
    keys = materialize(df.select("partition", "lot"))
    sizes = np.zeros(partitions, np.int64)
    for partition, size in keys.groupBy("partition").count().collect():
        sizes[partition] = size
    ends = communication_matrix(sizes, shards, seed).cumsum(axis=1).tolist()
    shard_boundaries = create_single_row_df(
        documents.sparkSession,
        F.posexplode(constant(ends, "array<array<bigint>>")).alias("partition", "ends"),
    )

    def assign_shards(keyed_df: DataFrame, *order_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy("partition").orderBy(*order_cols)
        )
        shard_sort_key = F.xxhash64("place", "partition", F.lit(seed))
        return (
            keyed_df.withColumn("place", row_number)
            .join(F.broadcast(shard_boundaries), "partition")
            .withColumn("shard", count_below(F.col("ends"), F.col("place"), shards))
            .withColumn("lot", shard_sort_key)
            .withColumn("bucket", F.pmod("lot", F.lit(-(-partitions // shards))))
            .drop("ends")
        )

    sharded = assign_shards(df, "lot", "row.doc_id")
    sharded_keys = assign_shards(keys, "lot")
    ranked = rank_within(sharded, "shard", ["lot", "partition", "place"], sharded_keys)
    return unwrap_row_struct(ranked.withColumnRenamed("rank", "slot"), "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new ``shard=N`` directory per shard, with file name order matching slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
