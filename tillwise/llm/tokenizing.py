"""Document tokenization using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from tillwise.llm.batches import lengths_to_offsets
from tillwise.llm.byte_bpe import SPLIT_PATTERN
from tillwise.llm.word_cache import WordCache

# Configurations of two tokenizer families that never merge across word boundaries.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    _BYTE_LEVEL | {"use_regex": False},
]

# Latin-1 and Russian text is already NFC, with the same casing and character classes in any engine.
_PLAIN_TEXT_PATTERN = re.compile("[\t\n\r -~¡-ÿЁА-яё]*")
# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODEPOINT = [
    0x100 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


def word_splitter(config: dict) -> Callable[[str], list[str]] | None:
    """Return a pre-tokenizer for plain words, or None if per-word encoding could change the ids."""
    steps = config["normalizer"], config["pre_tokenizer"]
    if steps == (None, _BYTE_LEVEL | {"use_regex": True}):
        return regex.compile(SPLIT_PATTERN).findall
    if steps == (
        {"type": "Sequence", "normalizers": _WORD_NORMALIZERS},
        {"type": "Sequence", "pretokenizers": _WORD_SPLITTERS},
    ):
        split = regex.compile(_WORD_PATTERN).findall
        return lambda word: split(word.lower())
    return None


class DocumentEncoder:
    """Encodes full texts without special tokens, treating special-token strings as ordinary text."""

    def __init__(self, tokenizer_json: bytes):
        self._split = word_splitter(json.loads(tokenizer_json))
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._encode = (
            WordCache(self._encode_words).encode if self._split else self._encode_texts
        )

    def id_type(self, end_id: int) -> np.dtype:
        """Return the narrowest little-endian dtype (uint16 or uint32) that fits every token id."""
        max_id = max(end_id, *self.tokenizer.get_vocab().values())
        return np.dtype("<u2" if max_id < 1 << 16 else "<u4")

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
        ids, offsets = self._encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, passing plain ones directly to the model to skip costly offset tracking."""
        ids = []
        offsets = [0]
        tokenize = self.tokenizer.model.tokenize
        for word in words:
            if _PLAIN_TEXT_PATTERN.fullmatch(word):
                for piece in self._split(word):
                    byte_level_piece = (
                        piece.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
                    )
                    ids += [token.id for token in tokenize(byte_level_piece)]
            else:
                ids += self.tokenizer.encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        return np.array(ids, np.int32), np.diff(offsets)

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self.tokenizer.encode
        ids = [
            np.array(encode(text or "", add_special_tokens=False).ids, np.int32)
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )
