"""Exact decimal arithmetic on monetary amounts.

Amounts are summed as decimals, so totals don't depend on row order, and ranks and thresholds use
exact values. They are cast to double only for reporting.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillwise.schema import AMOUNT

# Sums of this type have 25 integer digits; summing AMOUNT directly would overflow beyond 15.
TOTAL = DecimalType(38, AMOUNT.scale)
# Price times quantity has scale 26, which would leave only 12 integer digits for sums.
COST = DecimalType(37, 20)

DISCOUNT_STEP = 5


def decimal_literal(value: float) -> Column:
    """Convert a float to a decimal literal as written: exactly 1.15, not the nearest double."""
    return F.lit(Decimal(str(value)))


def total(amount: Column | str) -> Column:
    """Return the exact sum of an amount column, or 0 if it has no non-null values."""
    column = F.col(amount) if isinstance(amount, str) else amount
    return or_zero(F.sum(column.cast(TOTAL)))


def or_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def line_cost() -> Column:
    """Return a receipt line's cost of goods, or null if it has no purchase price."""
    return (F.col("sku_purchase_price") * F.col("sku_amount")).cast(COST)


def margin(paid: Column, cost: Column) -> Column:
    """Return the amount paid minus cost, or null if the cost is unknown."""
    return paid.cast(COST) - cost.cast(COST)


def exact_cost_parts() -> tuple[Column, Column]:
    """Split a line's cost into a rounded amount and a remainder in 1e-26 units; both sum exactly."""
    cost = F.col("sku_purchase_price") * F.col("sku_amount")
    amount = cost.cast("decimal(24,13)")
    return amount, _to_smallest_units((cost - amount).cast("decimal(27,26)")).cast(
        "decimal(18,0)"
    )


def covers_remainder(slack: Column, factor: Column, remainder_sum: Column) -> Column:
    """Return whether ``slack`` is at least ``factor`` times ``remainder_sum`` (in 1e-26 units)."""
    required_units = factor * remainder_sum.cast("decimal(30,0)")
    exact_comparison = (
        _to_smallest_units(slack.cast("decimal(24,20)")) >= required_units
    )
    return F.when(F.abs(slack) < 10_000, exact_comparison).otherwise(slack > 0)


def _to_smallest_units(amount: Column) -> Column:
    return amount * F.lit(Decimal(10 ** (2 * AMOUNT.scale)))


def quotient_sort_key(
    numerator: Column, count: Column, places: int = AMOUNT.scale
) -> Column:
    """Build a sort key for ``numerator / count`` without rounding the quotient.

    The key is a struct of the quotient in ``units`` of the numerator's last decimal place and the
    remaining ``fraction`` of a unit. Equal quotients produce equal keys regardless of their counts.
    """
    scaled = (numerator * 10**places).cast("decimal(32,0)")
    units = (scaled / count).cast("long")
    remainder = scaled - units.cast("decimal(19,0)") * count
    return F.struct(units.alias("units"), ratio(remainder, count).alias("fraction"))


def ceil_quotient(numerator: Column, denominator: Column) -> Column:
    """Return the ceiling of ``numerator / denominator``, computed from the exact remainder."""
    rounds_up = F.signum(numerator % denominator) == F.signum(denominator)
    return F.call_function("div", numerator, denominator) + rounds_up.cast("long")


def discount_rate() -> Column:
    """Return a line's discount as a fraction of its list amount, or null if that amount is 0.

    The decimal quotient has scale 20, enough to distinguish any rate from a whole percentage.
    """
    return F.try_divide("sku_discount", "sku_summ")


def discount_depth(rate: Column) -> Column:
    """Convert a rate to a percentage rounded up to a discount step: 0.55 -> 55, 0.5501 -> 60."""
    whole_percent = F.ceil(rate, 2) * 100
    return F.ceil(whole_percent / DISCOUNT_STEP) * DISCOUNT_STEP
