"""Exact sums and ratios. Money stays decimal, so row order and partitioning do not affect totals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

REVENUE_TYPE = "decimal(22,2)"


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def revenue_sum(amount: Column | str = "total_amount") -> Column:
    """Aggregate amounts into an exact sum, treating null as 0."""
    return coalesce_zero(F.sum(amount)).cast(REVENUE_TYPE)


def to_cents(amount_col: str = "total_amount") -> Column:
    """Convert an amount to integer cents."""
    return (F.col(amount_col) * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents.cast("decimal(20,0)") / 100).cast(REVENUE_TYPE)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double; null for a null or zero denominator."""
    return F.try_divide(_to_double(numerator), _to_double(denominator))


def lift_pct(value: Column | str, baseline: Column | str) -> Column:
    """Return the percent lift of ``value`` over ``baseline``; null for a null or zero baseline."""
    return ratio((_to_double(value) - _to_double(baseline)) * 100, baseline)


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the quotient of two exact numbers, rounded half to even, as a double.

    Dividing first would cause double rounding, which can turn a near tie into a tie. Instead the
    quotient is truncated to half units of the last decimal place, then moved a quarter unit away
    from zero if there is a remainder. That value rounds the same way as the exact quotient.
    Returns null for a null or zero denominator.
    """
    scaled_numerator = numerator * (2 * 10**scale)
    remainder = F.try_mod(scaled_numerator, denominator)
    half_units = F.try_divide(scaled_numerator - remainder, denominator).cast("double")
    fraction_sign = F.signum(remainder) * F.signum(denominator)
    return F.bround(half_units / 2 + fraction_sign / 4) / 10**scale


def _to_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")
