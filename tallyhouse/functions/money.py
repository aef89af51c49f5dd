"""Money arithmetic.

Amounts are doubles with two decimals. They are summed as integer cents, so totals are exact
and do not depend on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, rint, try_divide

from tallyhouse.functions import ColumnOrName, as_column

# Approximate upper bound on an amount or total whose value in cents fits in a 64-bit integer.
MAX_AMOUNT = 9e16


def round_half_even(value: ColumnOrName, decimals: int = 2) -> Column:
    """Scale, round half to even and scale back, all in double arithmetic.

    This matches NumPy and pandas. Spark's ``round`` and ``bround`` use the value's decimal string
    representation instead, and give different results for many half-cent values.
    """
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents."""
    return rint(as_column(amount) * 100).cast("long")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to the nearest double amount."""
    return as_column(cents) / 100


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def sum_cents(amount: ColumnOrName) -> Column:
    """Sum the amounts in a group as integer cents, returning 0 if there are none."""
    return sum_or_zero(to_cents(amount))


def money_sum(amount: ColumnOrName) -> Column:
    """Sum the amounts in a group exactly to the cent, returning 0 if there are none."""
    return from_cents(sum_cents(amount))


def money_mean(amount: ColumnOrName) -> Column:
    """Return the unrounded mean of a group's non-null amounts, or null if there are none."""
    return try_divide(money_sum(amount), count(amount))


def growth_pct(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percent change from ``previous``, or null if ``previous`` is null or zero."""
    return (try_divide(current, previous) - 1) * 100
