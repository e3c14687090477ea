"""Recommend products that a customer has not bought yet.

The model is a truncated singular value decomposition of the degree-normalised customer-by-product
matrix (Shen et al., "How Powerful is Graph Convolution for Recommendation?", 2021), computed by
subspace iteration. The factors stay in a DataFrame, and only their rank-by-rank Gram matrix is
collected to the driver. Unlike alternating least squares, this never shuffles all buyers of a
popular product to one task, and it scores new customers without retraining.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillwise.functions.times import days_after
from tillwise.models.snapshots import HORIZON_DAYS
from tillwise.operators import purchases
from tillwise.session import get_shuffle_partitions
from tillwise.skew.keyed import top_n_per_key
from tillwise.sources.dataset import RetailData
from tillwise.sources.scratch import materialize, distribute_package
from tillwise.sources.tables import Table

RANK = 32
PASSES = 4
# Approximate block sizes; scoring pairs every customer block with every product block.
BLOCK_CUSTOMERS = 20_000
BLOCK_PRODUCTS = 20_000
# Number of scores computed per batch, which bounds task memory.
VALUES_PER_STEP = 4_000_000

_SCORES_SCHEMA = pa.schema(
    {"customer_id": pa.int64(), "sku_id": pa.int64(), "score": pa.float64()}
)


def purchase_sets(data: RetailData, cutoff: Column) -> DataFrame:
    """Return each customer's products up to ``cutoff`` (``skus``) and in the horizon (``later``)."""
    time = F.col("transaction_datetime")
    in_horizon = (time > cutoff) & (time <= days_after(cutoff, HORIZON_DAYS))
    return purchases.collect_product_sets(
        data, skus=time <= cutoff, later=in_horizon
    ).filter(F.size("skus") > 0)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _vector_sum(name: str, rank: int) -> Column:
    return F.array(*[F.sum(F.col(name)[dim]) for dim in range(rank)])


def _scale_vector(vector: Column | str, factor: Column) -> Column:
    return F.transform(vector, lambda value: value * factor)


def _with_customer_factors(
    product_sets: DataFrame, factors: DataFrame, rank: int
) -> DataFrame:
    """Add ``taste``, the sum of a customer's product factors; null if no product has factors."""
    purchased = product_sets.select(
        "customer_id", F.explode("skus").alias("sku_id")
    ).join(factors, "sku_id")
    customer_factors = purchased.groupBy("customer_id").agg(
        _vector_sum("as_bought", rank).alias("taste")
    )
    return product_sets.select("customer_id", "skus").join(
        customer_factors, "customer_id", "left"
    )


def _orthonormalize(basis: DataFrame, rank: int) -> DataFrame:
    """Orthonormalise the ``vector`` matrix's columns, zeroing those beyond its numerical rank."""

    def partial_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (_to_matrix(batch["vector"]) for batch in batches)
        gram = sum((matrix.T @ matrix for matrix in matrices), np.zeros((rank, rank)))
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    gram = np.zeros((rank, rank))
    partials = basis.select("vector").mapInArrow(
        partial_gram, "cell long, value double"
    )
    for flat_idx, value in partials.groupBy("cell").sum("value").collect():
        gram.flat[flat_idx] = value
    eigvals, eigvecs = np.linalg.eigh(gram)
    whitening_matrix = eigvecs / np.sqrt(
        np.where(eigvals > 1e-12 * eigvals.max(), eigvals, np.inf)
    )

    @F.arrow_udf("array<double>")
    def whiten(vectors: pa.Array) -> pa.Array:
        values = (_to_matrix(vectors) @ whitening_matrix).ravel()
        return pa.FixedSizeListArray.from_arrays(values, rank).cast(
            pa.list_(pa.float64())
        )

    return basis.withColumn("vector", whiten("vector"))


def train(product_sets: DataFrame, model_dir: str, rank: int, seed: int) -> None:
    """Fit and save ``rank`` latent factors per product from :func:`purchase_sets` output."""
    if rank < 1:
        raise ValueError("the rank must be positive")
    distribute_package(product_sets.sparkSession)
    sqrt_degree = F.sqrt("count")
    sku_id = F.explode("skus").alias("sku_id")
    random_init = [
        F.xxhash64(F.lit(seed), F.lit(dim), "sku_id") / 2.0**63 for dim in range(rank)
    ]
    input_factors = _scale_vector("vector", 1 / sqrt_degree).alias("as_bought")
    basis = (
        product_sets.select(sku_id)
        .groupBy("sku_id")
        .count()
        .withColumn("vector", F.array(*random_init))
    )
    for _ in range(PASSES):
        sums = (
            _with_customer_factors(
                product_sets, basis.select("sku_id", input_factors), rank
            )
            .withColumn("mean", _scale_vector("taste", 1 / F.size("skus")))
            .select("mean", sku_id)
            .groupBy("sku_id")
            .agg(F.count("*").alias("count"), _vector_sum("mean", rank).alias("vector"))
            .withColumn("vector", _scale_vector("vector", 1 / sqrt_degree))
        )
        basis = _orthonormalize(materialize(sums), rank)
    model = basis.select(
        "sku_id",
        input_factors,
        _scale_vector("vector", sqrt_degree).alias("as_offered"),
    )
    Table(product_sets.sparkSession, f"{model_dir}/product_factors").replace(model)


def _top_products_in_block(
    customers: pa.Table, products: pa.Table, count: int
) -> Iterator[pa.RecordBatch]:
    """Yield each customer's top products in a block; already purchased products score ``-inf``."""
    products = products.sort_by("sku_id")
    skus = products["sku_id"].to_numpy()
    factors = _to_matrix(products["as_offered"].combine_chunks())
    for batch in customers.to_batches(max(VALUES_PER_STEP // len(skus), 1)):
        row_idx = np.arange(len(batch))
        purchased = batch["skus"].flatten().to_numpy()
        in_block = np.isin(purchased, skus)
        customer_idx = np.repeat(row_idx, batch["skus"].value_lengths())
        # Round off floating-point noise so that ties are broken by the lowest SKU id.
        scores = np.round(_to_matrix(batch["taste"]) @ factors.T, 9)
        scores[customer_idx[in_block], np.searchsorted(skus, purchased[in_block])] = (
            -np.inf
        )
        for _ in range(min(count, len(skus))):
            top_idx = scores.argmax(axis=1)
            yield pa.record_batch(
                [batch["customer_id"], skus[top_idx], scores[row_idx, top_idx]],
                _SCORES_SCHEMA,
            )
            scores[row_idx, top_idx] = -np.inf


def recommend(product_sets: DataFrame, model_dir: str, count: int) -> DataFrame:
    """Return each customer's top ``count`` products by model score, excluding past purchases."""
    spark = product_sets.sparkSession
    distribute_package(spark)
    model = Table(spark, f"{model_dir}/product_factors").read()
    product_count, rank = model.agg(F.count("*"), F.max(F.size("as_bought"))).first()
    block_counts = {
        "customer_block": max(
            product_sets.count() // BLOCK_CUSTOMERS + 1, get_shuffle_partitions(spark)
        ),
        "product_block": product_count // BLOCK_PRODUCTS + 1,
    }

    def group_by_block(
        df: DataFrame, key: str, block_col: str, replica_col: str
    ) -> GroupedData:
        return (
            df.withColumn(
                block_col, F.pmod(F.hash(key), F.lit(block_counts[block_col]))
            )
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.lit(block_counts[replica_col] - 1))),
            )
            .groupBy(*block_counts)
        )

    def score_block(customers: pa.Table, products: pa.Table) -> pa.Table:
        batches = (
            _top_products_in_block(customers, products, count)
            if customers and products
            else []
        )
        return pa.Table.from_batches(batches, _SCORES_SCHEMA)

    customer_factors = F.coalesce("taste", F.array_repeat(F.lit(0.0), rank or 1))
    customers = _with_customer_factors(product_sets, model, rank or 1).withColumn(
        "taste", customer_factors
    )
    products = model.select("sku_id", "as_offered")
    scored = (
        group_by_block(customers, "customer_id", "customer_block", "product_block")
        .cogroup(group_by_block(products, "sku_id", "product_block", "customer_block"))
        .applyInArrow(score_block, "customer_id long, sku_id long, score double")
        .filter(F.col("score") > float("-inf"))
    )
    ranked = top_n_per_key(
        scored, ["customer_id"], [F.desc("score"), "sku_id"], count, "sku_rank"
    )
    return ranked.select("customer_id", "sku_rank", "sku_id", "score")
