"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Prefix scans run in blocks of this length, because appending to an array copies it.
SCAN_BLOCK = 256


def wrap_row_struct(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_cols`` without name collisions."""
    aliased_cols = [value.alias(name) for name, value in temp_cols.items()]
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def unwrap_row_struct(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_cols``, replacing fields of the same name."""
    row = F.col("row")
    for name in result_cols:
        row = row.withField(name, F.col(name))
    return df.select(row.alias("row")).select("row.*")


def text_or_empty(column: Column | str = "text") -> Column:
    return F.coalesce(column, F.lit(""))


def row_hash(row: Column) -> Column:
    """Hash a struct of any schema, for use as a tiebreaker between rows with the same id."""
    return F.xxhash64(row.cast("string"))


def constant(value: Any, schema: str) -> Column:
    """Build a single literal from a nested list, avoiding one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def count_below(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count elements less than ``value`` by binary search over at most ``max_length`` elements."""
    steps = F.array(
        *[F.lit(1 << bit) for bit in reversed(range(max(max_length, 1).bit_length()))]
    )

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of a non-empty array of non-negative ints."""

    def scan(items: Column, initial: Column) -> Column:
        def accumulate(acc: Column, item: Column) -> Column:
            return F.array_append(acc, combine(F.element_at(acc, -1), item))

        return F.aggregate(items, F.array(initial).cast("array<int>"), accumulate)

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items), F.lit(SCAN_BLOCK))
        return F.transform(starts, lambda start: F.slice(items, start, SCAN_BLOCK))

    def scan_blocks(blocks: Column) -> Column:
        def scan_from_prefixes(prefixes: Column) -> Column:
            scans = F.transform(blocks, lambda block, i: scan(block, prefixes[i]))
            return F.transform(
                scans, lambda block_scan: F.slice(block_scan, 2, SCAN_BLOCK)
            )

        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), combine)
        )
        return F.flatten(let(scan(totals, F.lit(0)), scan_from_prefixes))

    return let(let(values, split_into_blocks), scan_blocks)
