"""The corpus operators as jobs: each takes a session and a data directory and returns a DataFrame.

The directory holds ``documents``, ``embeddings`` and ``labels`` as Parquet. Large outputs such as
token ids are reported as digests so that runs can be compared. Vocabulary files are read from
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import (
    byte_bpe,
    embedding_dedup,
    fingerprints,
    line_dedup,
    near_dedup,
    packing,
    sharding,
    token_store,
    toxicity,
)
from tillwise.llm.columns import text_or_empty
from tillwise.sources.dataset import get_table_path
from tillwise.sources.scratch import new_scratch_path

# The vocabulary files that the jobs use, and the end-of-document token id for each output.
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
STORE_TOKENIZER = "byte_bpe_50k.json"
STORE_END_ID = 2
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
# One in this many documents is held out from training, selected by a checksum of its id.
FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    return toxicity.train_toxicity(_read_texts(spark, data_dir), labels)


def similar_embeddings(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.93
) -> DataFrame:
    """Return each vector's link count within its label, connected component and ``kept`` flag."""
    embeddings = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    marked = embedding_dedup.mark_similar_embeddings(embeddings, threshold=threshold)
    return marked.select("vec_id", "n_links", "component_id", "kept")


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    capacity: int = packing.CAPACITY,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document piece with a checksum of its token ids, its sequence and its offset."""
    tokenizer_path = vocabulary_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.token_pieces(
        _read_texts(spark, data_dir),
        tokenizer_path,
        end_id=PACKING_END_ID,
        capacity=capacity,
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    ranks_path = vocabulary_path(BYTE_RANKS_FILE, tokenizer_dir)
    return byte_bpe.encode_documents(
        _read_texts(spark, data_dir), ranks_path, verify=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count, near-duplicate component and ``kept`` flag."""
    return near_dedup.mark_near_duplicates(_read_texts(spark, data_dir)).drop("text")


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write a token store, then read back each document's offset, token count and checksum."""
    store_path = output_dir or new_scratch_path(spark)
    tokenizer_path = vocabulary_path(STORE_TOKENIZER, tokenizer_dir)
    token_store.write_token_store(
        _read_texts(spark, data_dir), store_path, tokenizer_path, end_id=STORE_END_ID
    )
    stored = token_store.read_token_store(spark, store_path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without duplicate chunks of lines, plus removal counts."""
    return line_dedup.remove_repeated_chunks(_read_texts(spark, data_dir))


def fingerprint_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fingerprint with its similarity to a half-replaced copy and the next document."""
    return fingerprints.compare_with_splices(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"),
        *[
            F.lower(F.hex(name)).alias(name)
            for name in ("fingerprint", "edited_fingerprint")
        ],
        "near_edited",
        "near_next",
    )


def fingerprint_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, the smallest id among those matched by its fingerprint bands."""
    return fingerprints.match_fingerprints(_read_texts(spark, data_dir)).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(
        _read_texts(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored.select("doc_id", _is_holdout().alias("held_out"), "score", predicted)


def shuffled_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 8, seed: int = 0
) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle.

    ``law`` is always ``rows``: shard row counts differ by at most one. Changing the number of
    shards requires a new shuffle, so ``grown_shard`` is null.
    """
    return sharding.shuffle_into_shards(
        _read_texts(spark, data_dir), shards, seed=seed
    ).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


JOBS = (
    similar_embeddings,
    packed_pieces,
    byte_bpe_round_trip,
    near_duplicates,
    stored_tokens,
    deduplicated_lines,
    fingerprint_likeness,
    fingerprint_matches,
    toxicity_scores,
    shuffled_shards,
)
