"""Flat binary storage for token ids, with Elias-Fano encoded document offsets.

File layout (little-endian):

1. the concatenated token ids of all documents, 2 bytes each if the vocabulary allows and 4
   otherwise, so that a trainer can memory-map them as one array;
2. the Elias-Fano encoded document offsets, from 0 to the token count;
3. the Elias-Fano encoded document ids, relative to the first one;
4. a 48-byte footer, see ``_FOOTER``.

A store is a directory of these files plus a Parquet ``manifest`` that lists them in order. Each
task attempt writes unique file names and only files in the manifest are read, so executor loss or
speculative execution cannot corrupt a store.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm import elias_fano
from tillwise.llm.batches import (
    binary_array,
    lengths_to_offsets,
    slice_by_bytes,
    text_slices,
)
from tillwise.llm.lots import with_random_keys
from tillwise.llm.tokenizing import DocumentEncoder
from tillwise.llm.word_cache import SharedVocabulary
from tillwise.session import get_shuffle_partitions
from tillwise.sources import folders
from tillwise.sources.scratch import distribute_package

# Roll over to a new file once either limit is reached.
MAX_TOKENS_PER_FILE = 1 << 29
MAX_DOCUMENTS_PER_FILE = 1 << 20
DOCUMENTS_PER_READ = 8192
# Range partitioning samples the sort keys, so keys include only a text prefix of this length.
SORT_CHARACTERS = 64

_MAGIC = b"TOKENEF1"
# Token count, first doc_id, null doc_id count, bytes per token, both Elias-Fano sizes, magic bytes.
_FOOTER = struct.Struct("<QqIIQQ8s")
_FILES_SCHEMA = "task long, number long, file string, documents long, tokens long"

EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


class TokenFile:
    """Random-access reader for the documents in an open token file."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        footer = source.read_at(_FOOTER.size, max(source.size() - _FOOTER.size, 0))
        if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC):
            raise ValueError("not a finished token file")
        (
            n_tokens,
            self.first_id,
            self.unnamed,
            id_bytes,
            offsets_size,
            doc_ids_size,
            _,
        ) = _FOOTER.unpack(footer)
        self.id_type = np.dtype(f"<u{id_bytes}")
        self.boundaries = elias_fano.EliasFano(
            source.read_at(offsets_size, n_tokens * id_bytes)
        )
        self.names = elias_fano.EliasFano(
            source.read_at(doc_ids_size, n_tokens * id_bytes + offsets_size)
        )

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def __getitem__(self, number: int) -> np.ndarray:
        """Return the token ids of the document at index ``number``."""
        return self.ids(*self.boundaries.take([number, number + 1]).tolist())

    def ids(self, start: int, end: int) -> np.ndarray:
        size = self.id_type.itemsize
        return np.frombuffer(
            self.source.read_at((end - start) * size, start * size), self.id_type
        )

    def doc_ids(self, indices: np.ndarray) -> pa.Array:
        has_id = indices >= self.unnamed
        values = np.zeros(len(indices), np.int64)
        values[has_id] = self.names.take(indices[has_id] - self.unnamed).view(np.int64)
        return pa.array(values + self.first_id, mask=~has_id)


def _write_file(
    sink: pa.NativeFile, batches: Iterator[EncodedBatch], id_type: np.dtype
) -> dict:
    """Write batches until the file is full or the input ends; return document and token counts."""
    doc_id_chunks = []
    lengths = []
    n_tokens = 0
    n_documents = 0
    for doc_ids, token_ids, offsets in batches:
        sink.write(token_ids.astype(id_type))
        doc_id_chunks.append(doc_ids.drop_null().to_numpy().copy())
        lengths.append(np.diff(offsets))
        n_tokens = n_tokens + len(token_ids)
        n_documents = n_documents + len(doc_ids)
        if n_tokens >= MAX_TOKENS_PER_FILE or n_documents >= MAX_DOCUMENTS_PER_FILE:
            break
    non_null_ids = np.concatenate(doc_id_chunks)
    first_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    sections = [
        elias_fano.encode(lengths_to_offsets(np.concatenate(lengths))),
        elias_fano.encode((non_null_ids - first_id).view(np.uint64)),
    ]
    footer_fields = (
        n_tokens,
        first_id,
        n_documents - len(non_null_ids),
        id_type.itemsize,
        *map(len, sections),
    )
    sink.write(b"".join([*sections, _FOOTER.pack(*footer_fields, _MAGIC)]))
    return {"documents": n_documents, "tokens": n_tokens}


def write_token_store(
    documents: DataFrame, path: str, tokenizer_path: str, *, end_id: int
) -> None:
    """Tokenize each text in full, append ``end_id``, and write a new store sorted by ``doc_id``.

    ``path`` must not exist and must be accessible to both Spark and PyArrow. A null or empty text
    is stored as just ``end_id``. Null ids sort first. Rows with the same id, including exact
    duplicates, are all stored, ordered by text prefix and then by random key so that a skewed id
    can be spread across tasks. Other columns are ignored.
    """
    spark = documents.sparkSession
    if folders.exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    uri = folders.to_qualified_uri(spark, path)
    vocabulary = SharedVocabulary(spark, tokenizer_path, DocumentEncoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, folder = pyarrow.fs.FileSystem.from_uri(uri)
        partition_id = TaskContext.get().partitionId()
        encoded_batches = (
            (
                batch["doc_id"][chunk],
                *vocabulary.get().encode(batch["text"][chunk], end_id),
            )
            for batch in batches
            for chunk in text_slices(batch["text"])
        )
        for number, first_batch in enumerate(encoded_batches):
            file_name = f"tokens-{partition_id:06d}-{number:04d}-{uuid.uuid4().hex}.bin"
            filesystem.create_dir(folder)
            with filesystem.open_output_stream(f"{folder}/{file_name}") as sink:
                id_type = vocabulary.get().id_type(end_id)
                counts = _write_file(
                    sink, chain([first_batch], encoded_batches), id_type
                )
            entry = {"task": partition_id, "number": number, "file": file_name}
            yield pa.RecordBatch.from_pylist([entry | counts])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = with_random_keys(texts, "doc_id").select("row.*", "lot")
    sort_keys = ["doc_id", F.substring("text", 1, SORT_CHARACTERS), "lot"]
    partitioned = texts.repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
    files = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, _FILES_SCHEMA
    )
    # This window runs in a single task, but it only processes one row per file, not per document.
    start = F.sum("tokens").over(Window.orderBy("task", "number")) - F.col("tokens")
    manifest = files.select("file", start.alias("start"), "documents", "tokens")
    manifest.write.parquet(f"{path}/manifest")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a store as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, regardless of their width on disk.
    """
    distribute_package(spark)
    uri = folders.to_qualified_uri(spark, path)

    def read_documents(file: TokenFile, base_offset: int) -> Iterator[pa.RecordBatch]:
        for first_index in range(0, len(file), DOCUMENTS_PER_READ):
            indices = np.arange(
                first_index, min(first_index + DOCUMENTS_PER_READ, len(file)) + 1
            )
            offsets = file.boundaries.take(indices).astype(np.int64)
            for chunk in slice_by_bytes(4 * np.diff(offsets)):
                chunk_offsets = offsets[chunk.start : chunk.stop + 1]
                token_ids = file.ids(
                    int(chunk_offsets[0]), int(chunk_offsets[-1])
                ).astype("<u4")
                yield pa.record_batch(
                    {
                        "doc_id": file.doc_ids(indices[chunk]),
                        "start": base_offset + chunk_offsets[:-1],
                        "n_tokens": np.diff(chunk_offsets),
                        "ids": binary_array(
                            token_ids, chunk_offsets - chunk_offsets[0]
                        ),
                    }
                )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, folder = pyarrow.fs.FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{folder}/{entry['file']}") as source:
                yield from read_documents(TokenFile(source), entry["start"])

    manifest = spark.read.parquet(f"{path}/manifest").repartition(
        get_shuffle_partitions(spark)
    )
    return manifest.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
