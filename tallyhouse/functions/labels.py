"""Number formatting for reports.

Uses ``format_number``, which rounds the exact double value half to even; ``format_string`` would
round half up. For negative amounts, the minus sign follows the dollar sign.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    length,
    lit,
    repeat,
    when,
)

from tallyhouse.functions import ColumnOrName, as_column

# The smallest double has 324 decimals, and no double needs more than 17 significant digits.
_FULL_PRECISION_PATTERN = "0.0" + "#" * 340


def _format_number(value: ColumnOrName, pattern: str) -> Column:
    # Adding zero normalizes -0.0 to 0.0.
    return call_function("format_number", as_column(value) + 0, lit(pattern))


def format_count(count: ColumnOrName) -> Column:
    """Format a count with thousands separators, like ``12,000``."""
    return _format_number(count, "#,##0")


def format_dollars(amount: ColumnOrName) -> Column:
    """Format as whole dollars with thousands separators, like ``$1,234`` or ``$-56``."""
    return concat(lit("$"), _format_number(amount, "#,##0"))


def format_dollars_and_cents(amount: ColumnOrName) -> Column:
    """Format as dollars with two decimals and no thousands separators, like ``$1234.50``."""
    return concat(lit("$"), _format_number(amount, "0.00"))


def growth_label(percent: ColumnOrName) -> Column:
    """Format a signed percentage with one decimal, like ``+1.2%``, or ``N/A`` for null."""
    return coalesce(concat(_format_number(percent, "+0.0;-0.0"), lit("%")), lit("N/A"))


def format_padded_id(prefix: str, number: ColumnOrName, width: int) -> Column:
    """Format a zero-padded id like ``ORD-000042``. Numbers over ``width`` are not truncated."""
    digits = as_column(number).cast("string")
    padding = repeat(lit("0"), width - length(digits))
    return concat(lit(f"{prefix}-"), padding, digits)


def format_plain_decimal(value: ColumnOrName) -> Column:
    """Format a double at full precision without scientific notation."""
    text = as_column(value).cast("string")
    return when(
        text.contains("E"), _format_number(value, _FULL_PRECISION_PATTERN)
    ).otherwise(text)
