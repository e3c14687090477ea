"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the
last preserve the input columns, including any extra ones, and recompute ``n_chars`` if they modify
the text. Null and empty texts pass through every stage and are packed as a single end-of-sequence
token. Texts are never truncated, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import line_dedup, near_dedup, packing, queries, secret_scan, toxicity
from tillwise.sources.scratch import materialize


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(length, "n_chars"))


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the labelled documents in ``sf_dir``; drop rows scoring >= 0.5."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate chunks of lines, keeping the first, and drop documents with only duplicates.

    Near-duplicates are trimmed like any other document, so the next stage compares their remaining
    text. Rows with the same id and text count as one document, and that stage deduplicates them.
    """
    return _update_char_counts(line_dedup.drop_repeated_chunks(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group, and deduplicate identical rows."""
    return near_dedup.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets without dropping any rows."""
    return _update_char_counts(secret_scan.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize rows into pieces with 16-bit ``ids``, packed into sequences of up to 4096 tokens."""
    tokenizer_path = queries.vocabulary_path(queries.PACKING_TOKENIZER)
    pieces = packing.token_pieces(
        docs, tokenizer_path, end_id=queries.PACKING_END_ID, id_bytes=2
    )
    return packing.pack_pieces(pieces)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
