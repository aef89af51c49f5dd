"""Brute-force reference implementations of the queries, using plain loops over in-memory rows.

Each public function in a submodule takes a `Tables` and is named after the query it implements.
Nothing here uses Spark, SQL or the library's operators.
"""

from __future__ import annotations

import datetime
import statistics
from collections import Counter, defaultdict, namedtuple
from collections.abc import Iterable
from operator import attrgetter

from tests.samples import Sale

Cleaned = namedtuple("Cleaned", [*Sale._fields, "day", "month"])


class Tables:
    """In-memory input tables, with the imputation values and cleaned sales derived from them."""

    def __init__(self, tables: dict[str, list]) -> None:
        self.catalog = tables["product_catalog"]
        self.roster = tables["rep_roster"]
        self.slips = set(tables["sales_returns"])
        self.raw = [
            Sale(*(v if v == v else None for v in row)) for row in tables["sales_raw"]
        ]
        self.medians, self.names = {}, {}
        for category, rows in group_by(self.raw, "product_category").items():
            prices = non_null_values(rows, "unit_price")
            self.medians[category] = statistics.median(prices) if prices else None
            self.names[category] = most_common_key(
                Counter(non_null_values(rows, "product_name"))
            )
        prices = [
            first(row.unit_price, self.medians.get(row.product_category))
            for row in self.raw
        ]
        self.overall = statistics.median(price for price in prices if price is not None)
        self.sales = []
        for row in map(self.repaired, self.raw):
            if None not in (row.order_id, row.date):
                day = datetime.date.fromisoformat(row.date)
                self.sales.append(Cleaned(*row, day, day.year * 12 + day.month - 1))
        self.customers = group_by(self.sales, "customer_id")

    def repaired(self, row: Sale) -> Sale:
        """Impute a missing product name, price or revenue, and round the amounts to cents."""
        price = first(
            row.unit_price, self.medians.get(row.product_category), self.overall
        )
        revenue = first(
            row.revenue, None if row.quantity is None else row.quantity * price
        )
        return row._replace(
            product_name=first(row.product_name, self.names.get(row.product_category)),
            unit_price=round(price * 100) / 100,
            revenue=None if revenue is None else round(revenue * 100) / 100,
        )


def first(*values: object) -> object:
    """Return the first non-null value, like SQL ``COALESCE``."""
    return next((value for value in values if value is not None), None)


def non_null_values(rows: Iterable, column: str) -> list:
    """Return the non-null values of a column."""
    return [value for value in map(attrgetter(column), rows) if value is not None]


def group_by(rows: Iterable, *columns: str) -> dict:
    """Group rows by the given columns, dropping rows with a null in any of them."""
    groups = defaultdict(list)
    for row in rows:
        if all(getattr(row, column) is not None for column in columns):
            groups[attrgetter(*columns)(row) if columns else ()].append(row)
    return dict(groups)


def most_common_key(counts: dict) -> object:
    """Return the key with the largest value, breaking ties by smallest key."""
    return min(counts, key=lambda key: (-counts[key], key), default=None)


def total(rows: Iterable) -> float:
    """Return total revenue, summed in integer cents to avoid floating-point error."""
    return (
        sum(round(revenue * 100) for revenue in non_null_values(rows, "revenue")) / 100
    )


def distinct(rows: Iterable, column: str) -> int:
    """Count the distinct non-null values of a column."""
    return len(set(non_null_values(rows, column)))


def safe_divide(numerator: float, denominator: float | None) -> float | None:
    """Return the quotient, or None if the denominator is None or 0."""
    return numerator / denominator if denominator else None


def format_month(month_index: int) -> str:
    """Format a month index (months since year 0) as ``yyyy-MM``."""
    return f"{month_index // 12}-{month_index % 12 + 1:02}"
