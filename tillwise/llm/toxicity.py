"""A toxicity classifier: a bidirectional GRU with attention over overlapping windows of words.

The input features of a word are its learned embedding, the mean learned embedding of its character
trigrams, and the log-count ratios (Wang and Manning, 2012) of the word, its prefixes and its
suffixes. The ratios make a few thousand labels sufficient. Both training and scoring max-pool over
a document's windows, so a single toxic passage in a long text isn't diluted.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import gru
from tillwise.llm.batches import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    pack_span_prefixes,
    concat_ranges,
    find_byte_runs,
    span_hashes,
    make_text_udf,
    text_slices,
    utf8_bytes,
)
from tillwise.llm.columns import constant
from tillwise.sources import folders
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import create_single_row_df

WINDOW_WORDS, WINDOW_STRIDE = 64, 48
WINDOWS_PER_STEP = 512
COUNTING_BYTES = 1 << 18
UNITS, EMBEDDING_SIZE = 16, 8
# Prefix and suffix lengths, in bytes, that get their own log-count ratios.
PREFIXES, SUFFIXES = (3, 4, 5, 6, 7, 8), (3, 5)
# Hash bucket counts for words, trigrams and ratios. These cap the model size at 11 MB.
WORD_ROWS = 1 << 16
TRIGRAM_ROWS = 1 << 14
RATIO_ROWS = 1 << 22
# Additive smoothing: shrinks a ratio towards zero with a pseudo-count of average documents.
PRIOR_DOCUMENTS = 4

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Each label is capped at ``sample_rows`` distinct texts and ``sample_bytes``.

    Texts are sampled by hash, and only the sample is ever collected to the driver.
    """

    sample_rows: int = 4000
    sample_bytes: int = 16 << 20
    steps: int = 200
    batch_size: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.1
    seed: int = 0


class EncodedTexts(NamedTuple):
    """Dictionary-encoded texts, where ``codes`` index the distinct words and their features."""

    codes: np.ndarray
    bounds: np.ndarray
    word_rows: np.ndarray
    ratio_rows: np.ndarray
    trigram_rows: np.ndarray
    trigram_counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedTexts:
        """Split texts into lowercase alphanumeric words and compute their hashed features."""
        data, offsets = utf8_bytes(pc.utf8_lower(texts))
        in_word = _IS_WORD_BYTE[data]
        # These two UTF-8 lead bytes start non-ASCII punctuation, whitespace and symbols.
        for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
            in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = (
                False
            )
        starts, lengths, offsets = find_byte_runs(in_word, offsets)
        codes, hashes = pd.factorize(span_hashes(data, starts, lengths))
        unique_indices = np.empty(len(hashes), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        starts = starts[unique_indices]
        lengths = lengths[unique_indices]

        sizes = np.minimum(lengths[:, None], PREFIXES + SUFFIXES)
        is_suffix = np.arange(sizes.shape[1]) >= len(PREFIXES)
        affixes = pack_span_prefixes(
            data, starts[:, None] + is_suffix * (lengths[:, None] - sizes), sizes
        )
        affixes = mix64(
            affixes + np.arange(1, sizes.shape[1] + 1, dtype=np.uint64) * ~GOLDEN_GAMMA
        )
        counts = np.maximum(lengths - 2, 1)
        trigrams = pack_span_prefixes(
            data, concat_ranges(starts, counts), np.minimum(lengths, 3).repeat(counts)
        )
        return cls(
            codes,
            offsets,
            _hash_to_buckets(hashes, WORD_ROWS),
            _hash_to_buckets(np.column_stack([hashes, affixes]), RATIO_ROWS),
            _hash_to_buckets(trigrams * GOLDEN_GAMMA, TRIGRAM_ROWS),
            counts,
        )

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return zero-padded windows of ``codes + 1`` covering all words, and their text indices."""
        sizes = np.diff(self.bounds)
        max_starts = np.maximum(sizes - WINDOW_WORDS, 0)
        counts = (sizes > 0) - (-max_starts // WINDOW_STRIDE)
        text_indices = np.repeat(np.arange(len(sizes)), counts)
        starts = self.bounds[text_indices] + np.minimum(
            concat_ranges(0, counts) * WINDOW_STRIDE, max_starts[text_indices]
        )
        positions = starts[:, None] + np.arange(WINDOW_WORDS)
        in_bounds = positions < self.bounds[text_indices + 1, None]
        return (self.codes.take(positions, mode="clip") + 1) * in_bounds, text_indices


def _hash_to_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (hashes >> (65 - n_buckets.bit_length())).astype(np.int64)


def _build_inputs(
    weights: gru.Weights, encoded: EncodedTexts, ratios: np.ndarray
) -> np.ndarray:
    """Build the input matrix: a zero row for padding, followed by one row per distinct word."""
    trigrams = weights["trigrams"].take(encoded.trigram_rows, axis=0)
    subword_embeddings = np.add.reduceat(
        trigrams, lengths_to_offsets(encoded.trigram_counts)[:-1], axis=0
    )
    subword_embeddings /= encoded.trigram_counts[:, None].astype(np.float32)
    word_embeddings = weights["words"].take(encoded.word_rows, axis=0)
    return np.pad(
        np.hstack([word_embeddings, subword_embeddings, ratios]), ((1, 0), (0, 0))
    )


def _window_logits(
    weights: gru.Weights, projected: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    chunks = np.array_split(windows, 1 + len(windows) // WINDOWS_PER_STEP)
    return np.concatenate(
        [gru.forward(weights, projected, chunk)[0] for chunk in chunks]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Trained network weights, or just a ``constant`` score if either label had no examples."""

    weights: gru.Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 if it is null or has no words."""
        encoded = EncodedTexts.of(texts)
        if "constant" in self.weights or not len(encoded.codes):
            return (np.diff(encoded.bounds) > 0) * self.weights.get("constant", 0.0)
        windows, text_indices = encoded.windows()
        inputs = _build_inputs(
            self.weights, encoded, self.weights["ratios"][encoded.ratio_rows]
        )
        logits = _window_logits(
            self.weights, gru.project_inputs(self.weights, inputs), windows
        )
        scores = np.zeros(len(texts))
        np.maximum.at(scores, text_indices, gru.sigmoid(logits.astype(np.float64)))
        return scores

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new ``.npz`` file."""
        content = io.BytesIO()
        np.savez_compressed(content, **self.weights)
        folders.write_new_file(spark, path, content.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        content = spark.read.format("binaryFile").load(path).first().content
        return cls(dict(np.load(io.BytesIO(content))))


def _update_feature_counts(
    counts: np.ndarray, encoded: EncodedTexts, labels: np.ndarray, delta: int
) -> np.ndarray:
    """Update per-label document frequencies in place and return the change in each label's weight.

    A text is weighted by the square root of its length, roughly how its feature count grows.
    """
    totals = np.zeros(2)
    for label, start, end in zip(labels, encoded.bounds, encoded.bounds[1:]):
        # Fancy indexing updates a duplicate index only once, so a feature counts once per text.
        counts[label, encoded.ratio_rows[encoded.codes[start:end]]] += delta
        totals[label] += delta * math.sqrt(end - start)
    return totals


def _log_count_ratios(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return half the smoothed log-likelihood ratio of each feature, toxic versus clean."""
    shares = (totals + 1) / (totals.sum() + 2)
    clean, toxic = (
        count / float(share) + PRIOR_DOCUMENTS for count, share in zip(counts, shares)
    )
    return 0.5 * np.log(toxic / clean)


def _train_batch(
    optimiser: gru.Adam,
    encoded: EncodedTexts,
    ratios: np.ndarray,
    labels: np.ndarray,
    learning_rates: np.ndarray,
) -> None:
    """Run one training step on each text's highest-scoring window, with class-balanced loss."""
    weights, (windows, text_indices) = optimiser.weights, encoded.windows()
    inputs = _build_inputs(weights, encoded, ratios)
    projected = gru.project_inputs(weights, inputs)
    score_order = np.lexsort(
        [-_window_logits(weights, projected, windows), text_indices]
    )
    top_indices = score_order[np.flatnonzero(np.diff(text_indices, prepend=-1))]
    labels = labels[text_indices[top_indices]]
    logits, backward = gru.forward(
        weights, projected, windows[top_indices], training=True
    )
    errors = (gru.sigmoid(logits) - labels) / (2 * np.bincount(labels)[labels])
    gradients, input_gradients = backward(inputs, errors.astype(np.float32))
    optimiser.step(gradients, learning_rates[0])
    _update_embeddings(weights, encoded, learning_rates[1] * input_gradients[1:])


def fit_network(
    clean: pa.Array, toxic: pa.Array, base_rate: float, config: TrainingConfig
) -> ToxicityModel:
    """Train with balanced classes, then adjust the output bias to match ``base_rate``."""
    counts, totals = np.zeros((2, RATIO_ROWS), np.float32), np.zeros(2)
    for label, texts in enumerate((clean, toxic)):
        for chunk in text_slices(texts, COUNTING_BYTES):
            totals += _update_feature_counts(
                counts,
                EncodedTexts.of(texts[chunk]),
                np.full(len(texts[chunk]), label),
                1,
            )
    if not totals.all():
        return ToxicityModel({"constant": np.array(base_rate)})
    rng = np.random.default_rng(config.seed)
    weights = gru.initial_weights(
        2 * EMBEDDING_SIZE + 1 + len(PREFIXES + SUFFIXES), UNITS, rng
    )
    optimiser = gru.Adam(weights)
    for name, n_rows in (("words", WORD_ROWS), ("trigrams", TRIGRAM_ROWS)):
        weights[name] = np.zeros((n_rows, EMBEDDING_SIZE), np.float32)

    sizes = [
        min(config.batch_size // 2, -(-len(texts) // 8)) for texts in (clean, toxic)
    ]
    labels = np.repeat([0, 1], sizes)
    learning_rates = np.array([config.learning_rate, config.embedding_rate], np.float32)
    for step in range(config.steps):
        batch = [
            texts.take(rng.choice(len(texts), size, replace=False))
            for texts, size in zip((clean, toxic), sizes)
        ]
        encoded = EncodedTexts.of(pa.concat_arrays(batch))
        # Exclude the whole batch from the ratios to match inference on unseen texts. Leave-one-out
        # would lower only the counts for each text's own label, causing target leakage.
        remaining_totals = totals + _update_feature_counts(counts, encoded, labels, -1)
        ratios = _log_count_ratios(counts[:, encoded.ratio_rows], remaining_totals)
        _update_feature_counts(counts, encoded, labels, 1)
        if len(encoded.codes):
            _train_batch(
                optimiser,
                encoded,
                ratios,
                labels,
                learning_rates * (1 - step / config.steps),
            )

    weights["bias"] += np.log(base_rate / (1 - base_rate), dtype=np.float32)
    ratio_chunks = [
        _log_count_ratios(chunk, totals).astype(np.float16)
        for chunk in np.hsplit(counts, 64)
    ]
    weights["ratios"] = np.concatenate(ratio_chunks)
    return ToxicityModel(weights)


def _update_embeddings(
    weights: gru.Weights, encoded: EncodedTexts, updates: np.ndarray
) -> None:
    """Update embeddings with plain SGD, which keeps updates to rare words too small to overfit."""
    word_updates, subword_updates = np.split(
        updates[:, : 2 * EMBEDDING_SIZE], 2, axis=1
    )
    has_update = updates.any(axis=1)
    counts = encoded.trigram_counts[has_update]
    trigram_rows = encoded.trigram_rows[np.repeat(has_update, encoded.trigram_counts)]
    trigram_updates = np.repeat(
        subword_updates[has_update] / counts[:, None].astype(np.float32), counts, axis=0
    )
    np.subtract.at(
        weights["words"], encoded.word_rows[has_update], word_updates[has_update]
    )
    np.subtract.at(weights["trigrams"], trigram_rows, trigram_updates)


def _sample_training_hashes(
    examples: DataFrame, n_examples: int, config: TrainingConfig
) -> list[int]:
    """Sample text hashes for training, in hash order and within the row and byte limits."""
    modulus = max(n_examples // (2 * config.sample_rows), 1)
    candidates = examples.where(F.pmod("lot", F.lit(modulus)) == 0).select(
        "lot", "bytes"
    )
    sampled_hashes = []
    remaining_bytes = config.sample_bytes
    for text_hash, size in (
        candidates.orderBy("lot").limit(config.sample_rows).collect()
    ):
        if size <= remaining_bytes:
            sampled_hashes.append(text_hash)
            remaining_bytes -= size
    return sampled_hashes


def train_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Text is the only input. Null or empty texts, null ids and other label values are ignored. Texts
    are deduplicated and labelled toxic by strict majority vote. If only one label is present, every
    text containing a word gets that label as its score. With no examples, every text scores 0.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("lot"))
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).where(
        "toxic IN (0, 1)"
    )
    examples = materialize(
        texts.select("doc_id", "lot", F.octet_length("text").alias("bytes"))
        .where("bytes > 0")
        .join(valid_labels.distinct(), "doc_id")
        .groupBy("lot")
        .agg(F.max("bytes").alias("bytes"), (F.avg("toxic") > 0.5).alias("toxic"))
    )
    label_counts = {False: 0, True: 0} | dict(
        examples.groupBy("toxic").count().collect()
    )
    hashes_by_label = [
        _sample_training_hashes(examples.where(F.col("toxic") == label), count, config)
        for label, count in label_counts.items()
    ]
    hashes_df = create_single_row_df(
        spark,
        F.explode(
            constant(hashes_by_label[0] + hashes_by_label[1], "array<bigint>")
        ).alias("lot"),
    )
    sample = texts.join(F.broadcast(hashes_df), "lot").select(
        "lot", F.make_valid_utf8("text")
    )
    text_by_hash = dict(sample.distinct().collect())
    # Use the system pool: Arrow's default pool would retain this memory until the application exits.
    clean, toxic = (
        pa.array(
            [text_by_hash.pop(text_hash) for text_hash in hashes],
            pa.string(),
            memory_pool=pa.system_memory_pool(),
        )
        for hashes in hashes_by_label
    )
    return fit_network(
        clean, toxic, label_counts[True] / max(sum(label_counts.values()), 1), config
    )


def toxicity(
    spark: SparkSession, model: ToxicityModel, text: Column | str = "text"
) -> Column:
    """Return a column of toxicity scores from 0 to 1, the maximum over each text's sliding windows."""
    broadcast_model = spark.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        spark, lambda texts: pa.array(broadcast_model.value.score(texts)), "double"
    )
    return score_udf(F.make_valid_utf8(text))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` to every row, without deduplicating rows or truncating texts.

    A text that is null or has no words scores 0. Only the ``text`` column is read.
    """
    return documents.withColumn("score", toxicity(documents.sparkSession, model))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below ``threshold``, unchanged."""
    return documents.where(toxicity(documents.sparkSession, model) < threshold)
