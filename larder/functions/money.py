"""Money and mean helpers that keep amounts exact.

Amounts are held as ``decimal(10,2)`` per row and ``decimal(18,2)`` for sums.
Means are computed from whole cents and rounded half-up once, avoiding the double
rounding of a decimal ``avg``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.schemas import BIG_MONEY, MONEY


def to_money(value: Column) -> Column:
    """A number rounded half-up to two places; null when it does not fit."""
    return value.try_cast(MONEY)


def money_sum(value: Column) -> Column:
    """Sum of amounts as ``decimal(18,2)``; never overflows at row level."""
    return F.sum(value.cast(BIG_MONEY)).cast(BIG_MONEY)


def half_up_ratio(total: Column, count: Column) -> Column:
    """An amount with two places divided by a count, rounded half-up once to two places.

    Works on whole cents; a count of zero gives null.
    """
    cents = (total.cast("decimal(18,2)") * 100).cast("long")
    size = F.nullif(count.cast("long"), F.lit(0).cast("long"))
    rounded = F.call_function("div", 2 * F.abs(cents) + size, 2 * size) * F.signum(cents).cast("long")
    return (rounded.cast("decimal(18,0)") / 100).cast("decimal(18,2)")


def half_up_mean(value: Column) -> Column:
    """Mean of non-null values with at most two places, rounded half-up once to two places."""
    return half_up_ratio(F.sum(value.cast("decimal(18,2)")), F.count(value))


def mean_money(value: Column) -> Column:
    """Half-up mean of amounts as ``decimal(10,2)``."""
    return half_up_mean(value).cast(MONEY)


def mean_as_double(value: Column) -> Column:
    """Half-up mean rounded to two places, returned as a double."""
    return half_up_mean(value).cast("double")
