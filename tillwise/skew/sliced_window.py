"""Skew-resistant ordered window functions that avoid sorting a whole hot key in one task.

A standard window sends all rows of a key to one task. That fails for the walk-in customer, who may
hold a third of all receipts, and for global customer rankings, which have no partition key.

A :class:`SlicedWindow` samples its input, finds the keys that hold more than one task's share of
it, and range-partitions their rows into slices of about that size. Each measure is computed within
the slices, then combined with a value carried from the key's other slices, using a summary with one
row per slice. Sampling affects only load balancing: results are exact for any slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillwise.session import get_shuffle_partitions
from tillwise.sources.scratch import materialize

# Session setting: keys with fewer rows than this are not worth splitting, whatever their share.
MIN_SLICE_ROWS_SETTING = "spark.tillwise.minSliceRows"
MIN_SLICE_ROWS = 10_000
SAMPLES_PER_SLICE = 64

_BAND, _SALT, _ORDER = "_band", "_salt", "_order"
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class Measure:
    """A window function, split into a slice-local result and a value carried from other slices.

    ``inside`` is evaluated over a slice's ordered rows. ``fold`` aggregates ``contribution`` to one
    summary value per slice, ``carry`` reads the summaries of a key's slices, and ``combine`` merges
    the local and carried values. The carried value is null for keys that were not split.
    """

    inside: Callable[[WindowSpec], Column]
    contribution: Column
    fold: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    subkeys: tuple[str, ...] = ()

    def per(self, *subkeys: str) -> Measure:
        """Return a copy of this measure, further partitioned by ``subkeys`` within each key."""
        return replace(self, subkeys=subkeys)


def _add_slice_offset(inside: Column, carried: Column) -> Column:
    return inside + F.coalesce(carried, F.lit(0))


def _order_slices(window: WindowSpec) -> WindowSpec:
    return window.orderBy(_BAND, _SALT)


def running_sum(value: Column) -> Measure:
    """Sum an integer or decimal column up to and including the current row."""
    return Measure(
        inside=lambda window: F.sum(value).over(window.rowsBetween(_START, 0)),
        contribution=value,
        fold=F.sum,
        carry=lambda sums, window: F.sum(sums).over(
            _order_slices(window).rowsBetween(_START, -1)
        ),
        combine=_add_slice_offset,
    )


def row_number() -> Measure:
    """Number rows sequentially, starting at 1."""
    return running_sum(F.lit(1))


def rank() -> Measure:
    """Rank each row as one plus the number of rows that sort strictly before it."""
    return replace(
        row_number(),
        inside=lambda window: F.rank().over(window).cast("long"),
        carry=lambda counts, window: F.sum(counts).over(
            window.orderBy(_BAND).rangeBetween(_START, -1)
        ),
    )


def cumulative_count() -> Measure:
    """Count the rows up to and including the current row and its ties."""
    return replace(
        row_number(),
        inside=lambda window: F.count("*").over(window.rangeBetween(_START, 0)),
        carry=lambda counts, window: F.sum(counts).over(window.orderBy(_BAND)) - counts,
    )


def next_value(value: Column) -> Measure:
    """Get the next row's value, like ``F.lead``. Valid only where that value is non-null."""
    return Measure(
        inside=lambda window: F.lead(value).over(window),
        contribution=F.struct(_ORDER, value.alias("value")),
        fold=F.min,
        carry=lambda first_row, window: F.lead(first_row["value"]).over(
            _order_slices(window)
        ),
        combine=F.coalesce,
    )


def previous_value(value: Column) -> Measure:
    """Get the last non-null value before the current row."""

    def get_previous_non_null(column: Column, window: WindowSpec) -> Column:
        return F.last(column, ignorenulls=True).over(window.rowsBetween(_START, -1))

    return Measure(
        inside=lambda window: get_previous_non_null(value, window),
        contribution=F.when(value.isNotNull(), F.struct(_ORDER, value.alias("value"))),
        fold=F.max,
        carry=lambda last, window: get_previous_non_null(
            last["value"], _order_slices(window)
        ),
        combine=F.coalesce,
    )


def partition_aggregate(fold: Callable[[Column], Column], value: Column) -> Measure:
    """Aggregate a value over all rows of the key with ``F.sum``, ``F.min`` or ``F.max``."""
    return Measure(
        inside=lambda window: fold(value).over(window.rowsBetween(_START, _END)),
        contribution=value,
        fold=fold,
        carry=lambda partials, window: fold(partials).over(window),
        combine=lambda inside, carried: F.coalesce(carried, inside),
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A window over ``keys``, ascending by ``order`` with nulls first. Build it with :meth:`fit`.

    ``cuts`` holds the sorted (key, order) slice boundaries as JSON, at most about one per shuffle
    partition. ``split_keys`` holds the hashes of the keys those boundaries split.
    """

    keys: Sequence[str]
    order: Sequence[str]
    spread_ties_by: str | None
    cuts: Sequence[str]
    split_keys: frozenset[int]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        spread_ties_by: str | None = None,
        prepare: Callable[[DataFrame], DataFrame] = lambda sample_df: sample_df,
    ) -> SlicedWindow:
        """Choose slice boundaries from a sample of ``df`` sized only by the number of tasks.

        If many rows can tie on ``order``, set ``spread_ties_by`` to a column that distinguishes
        them for salting. ``prepare`` may add the key and order columns to the sample, so that a
        join needed for them doesn't run on all rows.
        """
        spark = df.sparkSession
        window = cls(keys, order, spread_ties_by, cuts=(), split_keys=frozenset())
        row_count = df.count()
        min_rows = (
            int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))
            if keys
            else 1
        )
        rows_per_slice = max(row_count // get_shuffle_partitions(spark), min_rows)
        if row_count <= rows_per_slice:
            return window
        samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
        sample_df = prepare(df.sample(samples_per_slice / rows_per_slice, seed=0))
        position = window._position()
        row_num = F.row_number().over(Window.partitionBy("key").orderBy("position"))
        boundaries = (
            sample_df.select(
                window._key_hash().alias("key"), position.alias("position")
            )
            .repartition(1)
            .withColumn("number", row_num)
            .filter(F.col("number") % samples_per_slice == 0)
            .sortWithinPartitions("position")
            .select("key", F.to_json("position", _JSON_OPTIONS).alias("cut"))
            .collect()
        )
        split_keys = frozenset(row.key for row in boundaries)
        return replace(
            window, cuts=[row.cut for row in boundaries], split_keys=split_keys
        )

    def apply(self, df: DataFrame, **measures: Measure) -> DataFrame:
        """Add one column per measure, shuffling ``df`` once.

        Rows of split keys are read a second time for the summary, so ``df`` must be deterministic.
        """
        if not self.cuts:
            return self._evaluate(df, measures, [], lambda name: F.lit(None))
        sliced = self._assign_slices(df)
        summary = self._summarise(sliced, measures)
        for subkeys in _get_subkey_levels(measures):
            names = [
                name for name, measure in measures.items() if measure.subkeys == subkeys
            ]
            keys = [*self.keys, *subkeys]
            window = Window.partitionBy(*keys)
            slice_key = F.struct(*keys, _BAND, _SALT).alias("_slice")
            carried = (
                summary.groupBy(*keys, _BAND, _SALT)
                .agg(*[measures[name].fold(F.col(name)).alias(name) for name in names])
                .select(
                    slice_key,
                    *[
                        measures[n].carry(F.col(n), window).alias(f"_carried_{n}")
                        for n in names
                    ],
                )
            )
            # Without subkeys there are at most four rows per boundary, so broadcasting is safe.
            # With them, Spark picks the join strategy from the size of the materialized summary.
            carried = carried if subkeys else F.broadcast(carried)
            sliced = (
                sliced.select("*", slice_key)
                .join(carried, "_slice", "left")
                .drop("_slice")
            )
        result = self._evaluate(
            sliced, measures, [_BAND, _SALT], lambda name: F.col(f"_carried_{name}")
        )
        return result.select(*df.columns, *measures)

    def _evaluate(
        self,
        df: DataFrame,
        measures: dict[str, Measure],
        slice_columns: list[str],
        carried: Callable[[str], Column],
    ) -> DataFrame:
        for subkeys in _get_subkey_levels(measures):
            window = Window.partitionBy(*self.keys, *slice_columns, *subkeys).orderBy(
                *self.order
            )
            df = df.withColumns(
                {
                    name: measure.combine(measure.inside(window), carried(name))
                    for name, measure in measures.items()
                    if measure.subkeys == subkeys
                }
            )
        return df

    def _key_hash(self) -> Column:
        return F.xxhash64(F.lit(0), *self.keys)

    def _is_split(self) -> Column:
        return self._key_hash().isin(*self.split_keys)

    def _position(self) -> Column:
        return F.struct(*self.keys, *self.order)

    def _assign_slices(self, df: DataFrame) -> DataFrame:
        """Assign rows of split keys an ordered range bucket (band) and a salt within it.

        Each boundary value gets its own band, so a long run of ties can be salted over as many
        slices as there are boundaries at that value. Other keys get a null band and salt.
        """
        indexed = df.withColumns(
            {
                "_position": self._position(),
                "_below": F.when(self._is_split(), 0),
                "_through": F.when(self._is_split(), 0),
            }
        )
        boundary_schema = ArrayType(indexed.schema["_position"].dataType)
        boundaries = F.from_json(
            F.lit(f"[{','.join(self.cuts)}]"), boundary_schema, _JSON_OPTIONS
        )
        position = F.col("_position")
        lower_bound = F.col("_below")
        upper_bound = F.col("_through")
        # Two binary searches count the boundaries < and <= the row's position. They are unrolled
        # so that Spark can compile them.
        for bit in reversed(range(len(self.cuts).bit_length())):
            stride = 1 << bit
            advance_lower = F.get(boundaries, lower_bound + stride - 1) < position
            advance_upper = F.get(boundaries, upper_bound + stride - 1) <= position
            indexed = indexed.withColumns(
                {
                    "_below": lower_bound + F.when(advance_lower, stride).otherwise(0),
                    "_through": upper_bound
                    + F.when(advance_upper, stride).otherwise(0),
                }
            )
        tie_hash = F.xxhash64(self.spread_ties_by) if self.spread_ties_by else F.lit(0)
        salt = F.pmod(tie_hash, upper_bound - lower_bound + 1)
        return indexed.select(
            *df.columns, (lower_bound + upper_bound).alias(_BAND), salt.alias(_SALT)
        )

    def _summarise(self, sliced: DataFrame, measures: dict[str, Measure]) -> DataFrame:
        subkeys = sorted(
            {subkey for level in _get_subkey_levels(measures) for subkey in level}
        )
        summary = (
            sliced.filter(self._is_split())
            .withColumn(_ORDER, F.struct(*self.order))
            .groupBy(*self.keys, *subkeys, _BAND, _SALT)
            .agg(*[m.fold(m.contribution).alias(name) for name, m in measures.items()])
        )
        return materialize(summary) if subkeys else summary


def _get_subkey_levels(measures: dict[str, Measure]) -> list[tuple[str, ...]]:
    """Return the distinct subkey sets, coarsest first, so finer windows reuse the first shuffle."""
    return sorted({measure.subkeys for measure in measures.values()}, key=len)
