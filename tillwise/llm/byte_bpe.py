"""Byte-level BPE encoding and decoding, using a segment tree to select merges.

Each leaf represents a byte position. Its high bits hold the rank of the token pair starting there,
and its low bits hold the position. Each internal node holds the minimum of its children, so the
root is the leftmost pair of lowest rank. A merge updates three leaves (the left and right tokens of
the pair and the preceding live token), and each update propagates to the root in logarithmic time.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import (
    binary_array,
    lengths_to_offsets,
    list_array,
    concat_ranges,
    slice_by_bytes,
    make_text_udf,
)
from tillwise.llm.columns import wrap_row_struct, unwrap_row_struct
from tillwise.llm.word_cache import SharedVocabulary, WordCache

# Pre-tokenization pattern of the public byte-level rank files; each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Minimum number of equal-width trees for a vectorised merge; fewer are faster one at a time.
LOCKSTEP_TREES = 24

_NO_TOKEN = -1
_NO_RANK = (1 << 31) - 1
_POSITION_MASK = (1 << 32) - 1


class ByteBpe:
    """BPE encoder and decoder for a rank file with one base64 token and its rank per line."""

    def __init__(self, rank_file: bytes):
        lines = map(bytes.split, filter(bytes.strip, rank_file.splitlines()))
        ranks = self.ranks = {
            base64.b64decode(token): int(rank) for token, rank in lines
        }
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self.merges = {
            ranks[token[:split_at]] << 32 | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        self.pairs = pd.Index(list(self.merges), dtype=np.int64)
        self.pair_ranks = np.array([*self.merges.values(), _NO_RANK])
        tokens_by_rank = dict(zip(ranks.values(), ranks))
        tokens = [
            tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)
        ]
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_lengths = np.array([len(token) for token in tokens])
        self.token_starts = lengths_to_offsets(self.token_lengths)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.encode = WordCache(self._encode_words).encode

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids to bytes."""
        lengths = self.token_lengths.take(ids, mode="clip")
        if ((ids < 0) | (ids >= len(self.token_lengths)) | (lengths == 0)).any():
            raise ValueError("an id is not in the vocabulary")
        data = self.token_bytes[concat_ranges(self.token_starts[ids], lengths)]
        return binary_array(data, lengths_to_offsets(lengths)[offsets])

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        matches = list(map(self.split, words))
        ids, offsets = self._encode_pieces(
            list(map(str.encode, chain.from_iterable(matches)))
        )
        return ids, np.diff(offsets[lengths_to_offsets(list(map(len, matches)))])

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to each piece's byte tokens and return the resulting ids and offsets."""
        lengths = np.array(list(map(len, pieces)))
        offsets = lengths_to_offsets(lengths)
        starts = offsets[:-1]
        tokens = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        piece_ids = np.array([self.ranks.get(piece, _NO_TOKEN) for piece in pieces])
        in_vocab = piece_ids != _NO_TOKEN
        tokens[concat_ranges(starts[in_vocab], lengths[in_vocab])] = _NO_TOKEN
        tokens[starts[in_vocab]] = piece_ids[in_vocab]
        depths = np.frexp(lengths)[1]
        for depth in np.unique(depths[~in_vocab]).tolist():
            rows = np.flatnonzero(~in_vocab & (depths == depth))
            if len(rows) >= LOCKSTEP_TREES:
                positions = concat_ranges(starts[rows], lengths[rows])
                leaves = concat_ranges(np.arange(len(rows)) << depth, lengths[rows])
                forest = np.full(len(rows) << depth, _NO_TOKEN)
                forest[leaves] = tokens[positions]
                tokens[positions] = self._merge_forest(forest, depth)[leaves]
            else:
                for piece in map(slice, starts[rows], offsets[rows + 1]):
                    tokens[piece] = self._merge_tree(tokens[piece].tolist(), depth)
        has_token = tokens != _NO_TOKEN
        return tokens[has_token], lengths_to_offsets(has_token)[offsets]

    def _merge_forest(self, tokens: np.ndarray, depth: int) -> np.ndarray:
        """Apply BPE merges to a batch of pieces, each with ``2**depth`` leaves, the last empty."""
        positions = np.arange(len(tokens))
        next_pos = np.roll(positions, -1)
        prev_pos = np.roll(positions, 1)

        def compute_leaves(pos: np.ndarray) -> np.ndarray:
            pair_indices = self.pairs.get_indexer(
                tokens[pos] << 32 | tokens[next_pos[pos]]
            )
            return self.pair_ranks[pair_indices] << 32 | pos

        levels = [compute_leaves(positions)]
        for _ in range(depth):
            levels.append(np.minimum(levels[-1][0::2], levels[-1][1::2]))
        roots = levels[-1]
        while len(best := roots[roots >> 32 != _NO_RANK]):
            left = best & _POSITION_MASK
            right = next_pos[left]
            tokens[left], tokens[right] = best >> 32, _NO_TOKEN
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            changed = np.stack([prev_pos[left], left, right], axis=1).ravel()
            levels[0][changed] = minima = compute_leaves(changed)
            for child_level, level in zip(levels, levels[1:]):
                minima = np.minimum(minima, child_level[changed ^ 1])
                changed >>= 1
                level[changed] = minima
        return tokens

    def _merge_tree(self, piece: list[int], depth: int) -> list[int]:
        """Apply BPE merges to a single piece of fewer than ``2**depth`` bytes."""
        width = 1 << depth
        tokens = piece + [_NO_TOKEN] * (width - len(piece))
        next_pos = [*range(1, width), 0]
        prev_pos = [width - 1, *range(width - 1)]

        def compute_leaf(pos: int) -> int:
            return (
                self.merges.get(tokens[pos] << 32 | tokens[next_pos[pos]], _NO_RANK)
                << 32
                | pos
            )

        tree = [0] * width + list(map(compute_leaf, range(width)))
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] >> 32 != _NO_RANK:
            left = tree[1] & _POSITION_MASK
            right = next_pos[left]
            tokens[left], tokens[right] = tree[1] >> 32, _NO_TOKEN
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            for changed in (prev_pos[left], left, right):
                node = width + changed
                tree[node] = minimum = compute_leaf(changed)
                while node > 1:
                    minimum = min(minimum, tree[node ^ 1])
                    node >>= 1
                    if tree[node] == minimum:
                        break
                    tree[node] = minimum
        return tokens[: len(piece)]


def encode_documents(
    documents: DataFrame, ranks_path: str, *, verify: bool = False
) -> DataFrame:
    """Tokenize each row's full text into an ``ids`` column, without special tokens.

    Duplicate rows are preserved, and null or empty texts produce no ids. Encoding an ``n``-byte
    word takes ``O(n log n)`` time at any length. With ``verify``, the ids are also decoded in the
    same pass into a binary ``decoded`` column.
    """
    spark = documents.sparkSession
    vocabulary = SharedVocabulary(spark, ranks_path, ByteBpe)
    fields = {"ids": "array<int>"} | ({"decoded": "binary"} if verify else {})

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = vocabulary.get().encode(texts)
        columns = [list_array(ids, offsets)]
        if verify:
            columns.append(vocabulary.get().decode(ids, offsets))
        return pa.StructArray.from_arrays(columns, list(fields))

    encode_udf = make_text_udf(spark, encode, ", ".join(map(" ".join, fields.items())))
    result_cols = {name: F.col("encoded")[name] for name in fields}
    return unwrap_row_struct(
        wrap_row_struct(documents, encoded=encode_udf("text")).withColumns(result_cols),
        *fields,
    )


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a binary ``decoded`` column.

    Null arrays and null ids produce no bytes. An out-of-vocabulary id fails the job.
    """
    vocabulary = SharedVocabulary(encoded.sparkSession, ranks_path, ByteBpe)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = batch.value_lengths().fill_null(0).to_numpy()
            for row_slice in slice_by_bytes(4 * lengths):
                ids = batch[row_slice].flatten().to_numpy()
                yield vocabulary.get().decode(
                    ids, lengths_to_offsets(lengths[row_slice])
                )

    return encoded.withColumn(
        "decoded", F.arrow_udf(decode, "binary")(F.array_compact("ids"))
    )
