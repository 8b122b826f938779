"""Rounding, exact sums and ratios.

Amounts are stored as doubles, but floating-point sums depend on the order in which partitions are
merged. Totals are therefore aggregated as decimals and only cast back to doubles at the end.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide


def round2(value: Column) -> Column:
    """Round to two decimal places by scaling by 100, rounding half to even and scaling back.

    ``round`` and ``bround`` use the decimal representation, so results differ for values such as
    1.015 or 0.545. Adding zero normalizes -0.0 to 0.0.
    """
    return rint(value * 100) / 100 + 0.0


def to_cents(amount: Column) -> Column:
    """Convert an amount with two decimal places to integer cents."""
    return rint(amount * 100).try_cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert cents to a monetary amount as a double."""
    return (cents / 100).cast("double")


def sum_cents(amount_column: str) -> Column:
    """Sum amounts as decimal cents for further aggregation; 0 if there are no values."""
    return coalesce(F.sum(_to_decimal_cents(amount_column)), lit(0))


def sum_money(amount_column: str) -> Column:
    """Sum amounts exactly to the cent; 0 if there are no values."""
    return from_cents(sum_cents(amount_column))


def sum_money_over(amount_column: str, window: WindowSpec) -> Column:
    """Compute ``sum_money`` over a window."""
    return from_cents(
        coalesce(F.sum(_to_decimal_cents(amount_column)).over(window), lit(0))
    )


def weighted_sum(value_column: str, frequency: Column) -> Column:
    """Sum unrounded values as decimals, weighting each by its integer ``frequency``."""
    weighted = col(value_column).try_cast("decimal(27,12)") * frequency.cast(
        "decimal(13,0)"
    )
    return coalesce(F.sum(weighted), lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double; null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(value: Column, total: Column) -> Column:
    """Return ``value`` as an unrounded percentage of ``total``; null if ``total`` is 0."""
    return ratio(value, total) * 100


def allocate(total: Column, weight: Column, total_weight: Column) -> Column:
    """Allocate ``total`` pro rata by ``weight``. Rounding remainders are not redistributed."""
    return round2(total * ratio(weight, total_weight))


def _to_decimal_cents(amount_column: str) -> Column:
    return to_cents(col(amount_column)).cast("decimal(20,0)")
