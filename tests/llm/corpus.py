"""Small synthetic corpora and reference implementations for testing the corpus operators."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Callable, Iterable, Sequence
from functools import cache
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row node digest lot rank bucket document chunks encoded a.b".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two  words ",
    " it's  THEY'RE  \t x \r\n  y  ",
    "naïve Ünïcode ΟΔΟΣ İ e\u0301 \u0301 текст 文字\u3000かな 😀😀 \u00a0 \u2003x \x85 \x1c \x00 \ufeff",
    "12 345.6 <|endoftext|> 'll ' 's",
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ter",
        "an",
        "su",
        "ré",
        "vo",
        "th",
        "ing",
        "el",
        "dor",
    ]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return unusual and very long texts; boundary, null and duplicate ids; and a duplicate row."""
    boundary_rows = [
        (-(2**63), generate_text(1, 30)),
        (2**63 - 1, generate_text(2, 30_000)),
    ]
    bad_id_rows = [
        (None, generate_text(3, 9)),
        (50, generate_text(4, 20)),
        (50, generate_text(5, 20)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *boundary_rows,
        *bad_id_rows,
        *[(51, generate_text(6, 20))] * 2,
    ]


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(
        "*",
        *[F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_cols)],
    )


def collect_checked_rows(df: DataFrame) -> list[dict]:
    """Collect rows, asserting that column names are unique and conflicting columns unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    rows = df.toArrow().to_pylist()
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library_encoder(path: str) -> Callable[[str | None], list[int]]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@cache
def shingles(text: str | None) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - 4, min(len(words), 1)))
    return frozenset(tuple(words[start : start + 5]) for start in starts)


def are_near(left: str | None, right: str | None) -> bool:
    a, b = shingles(left), shingles(right)
    return bool(a) and 100 * len(a & b) >= 75 * len(a | b)


def brute_force_components(items: Sequence, is_linked: Callable) -> list[int]:
    """Label each item with the smallest index in its connected component, comparing all pairs."""
    labels = list(range(len(items)))
    for a, b in combinations(range(len(items)), 2):
        if labels[a] != labels[b] and is_linked(items[a], items[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)
