"""Date and month expressions, independent of the session time zone and ANSI mode.

Months are displayed as a *month key*, a ``yyyy-MM`` string. Arithmetic uses the *month index*,
the number of months since January of year 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    datediff,
    expr,
    floor,
    format_string,
    isnotnull,
    lit,
    raise_error,
    substring,
    when,
)

from tallyhouse.functions import ColumnOrName, as_column


def try_parse_date(col_name: str) -> Column:
    """Parse a ``yyyy-MM-dd`` column as a date, returning null for any other format.

    A plain cast would also accept ``2024``, ``2024-1-5`` or a date with trailing text. Among the
    castable strings, only the full format passes these byte checks, which are faster than a regex.
    """
    text = f"string(`{col_name}`)"

    def byte_at(position: int) -> str:
        return f"substr(binary({text}), {position}, 1)"

    return expr(f"""
        CASE WHEN octet_length({text}) = 10 AND {text} >= '0001'
              AND {byte_at(5)} = binary('-') AND {byte_at(8)} = binary('-')
              AND {byte_at(10)} >= binary('0') AND {byte_at(10)} <= binary('9')
        THEN try_cast({text} AS DATE) END
        """)


def parse_date(col_name: str) -> Column:
    """Parse a ``yyyy-MM-dd`` column as a date. Nulls pass through; invalid values fail the job."""
    parse_error = raise_error(concat(lit("Not a day written yyyy-MM-dd: "), col_name))
    return when(isnotnull(col_name), coalesce(try_parse_date(col_name), parse_error))


def format_date(date: ColumnOrName) -> Column:
    """Format a date as a ``yyyy-MM-dd`` string."""
    return as_column(date).cast("string")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of days from ``start`` to ``end``, or 0 for the same day."""
    return datediff(end, start).cast("long")


def to_month_key(date: ColumnOrName) -> Column:
    """Return the month key of a date, TIMESTAMP_NTZ or ``yyyy-MM-dd`` string."""
    return substring(format_date(date), 1, 7)


def month_key_to_index(key: ColumnOrName) -> Column:
    """Convert a month key to a month index."""
    return (
        substring(key, 1, 4).cast("long") * 12 + substring(key, 6, 2).cast("long") - 1
    )


def month_index_to_key(index: ColumnOrName) -> Column:
    """Convert a month index to a month key."""
    index = as_column(index)
    return format_string("%04d-%02d", floor(index / 12), index % 12 + 1)


def shift_month(key: ColumnOrName, months: Column | int) -> Column:
    """Add ``months`` to a month key, handling year rollover."""
    return month_index_to_key(month_key_to_index(key) + months)
