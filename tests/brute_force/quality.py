"""Reference implementations of the profiling and audit queries."""

from __future__ import annotations

import datetime
import unicodedata
from collections import Counter, defaultdict

from tests.brute_force import (
    most_common_key,
    distinct,
    first,
    group_by,
    non_null_values,
    safe_divide,
    total,
)
from tests.samples import Sale

_LABEL_COLUMNS = ("product_category", "product_name", "region", "salesperson")


def _folded(label):
    return unicodedata.normalize("NFC", label.strip(" ")).lower()


def null_profile(tables):
    for column in Sale._fields:
        yield column, len(tables.raw) - len(non_null_values(tables.raw, column)), len(
            tables.raw
        )


def distinct_values(tables):
    for column in _LABEL_COLUMNS:
        for label, count in Counter(non_null_values(tables.raw, column)).items():
            yield column, label, count


def preview_rows(tables):
    sorted_rows = sorted(
        tables.raw, key=lambda row: [(value is None, value) for value in row]
    )
    for position, row in enumerate(sorted_rows[:3], start=1):
        yield position, *row


def label_variants(tables):
    variant_counts = defaultdict(dict)
    for column, label, count in distinct_values(tables):
        variant_counts[column, _folded(label)][label] = count
    for (column, _), counts in variant_counts.items():
        if len(counts) > 1:
            yield from (
                (column, *variant, most_common_key(counts))
                for variant in counts.items()
            )


def harmonized_sales(tables):
    canonical_labels = {
        (column, label): canonical
        for column, label, _, canonical in label_variants(tables)
    }
    for row in tables.raw:
        yield [canonical_labels.get(item, item[1]) for item in row._asdict().items()]


def order_conflicts(tables):
    for order_id, rows in group_by(tables.raw, "order_id").items():
        counts = [
            distinct(rows, column)
            for column in ("date", "customer_id", "region", "salesperson")
        ]
        if len(set(rows)) < len(rows) or max(counts) > 1:
            yield order_id, len(rows), len(rows) - len(set(rows)), *counts


def price_band_audit(tables):
    sales_by_product = group_by(tables.raw, "product_name", "product_category")
    for name, category, min_price, max_price in tables.catalog:
        rows = sales_by_product.pop((name, category), [])
        prices = non_null_values(rows, "unit_price")
        violations = sum(price < min_price for price in prices), sum(
            price > max_price for price in prices
        )
        yield name, category, "listed" if rows else "unsold", min_price, max_price, len(
            rows
        ), *violations
    for product, rows in sales_by_product.items():
        yield *product, "unlisted", None, None, len(rows), 0, 0


def territory_audit(tables):
    home_regions = dict(tables.roster)
    sales_by_rep = group_by(tables.raw, "salesperson")
    for rep in home_regions.keys() | sales_by_rep.keys():
        rows, home_region = sales_by_rep.get(rep, []), home_regions.get(rep)
        out_of_territory = [
            row
            for row in rows
            if rep in home_regions and row.region not in (None, home_region)
        ]
        yield rep, home_region, len(rows), len(out_of_territory), distinct(
            out_of_territory, "order_id"
        )


def imputation_statistics(tables):
    for category, rows in group_by(tables.raw, "product_category").items():
        null_counts = [
            len(rows) - len(non_null_values(rows, column))
            for column in ("unit_price", "product_name")
        ]
        median = tables.medians[category]
        mode_name = tables.names[category]
        yield category, len(rows), *null_counts, median, first(
            median, tables.overall
        ), mode_name


def repair_audit(tables):
    for row in tables.raw:
        if None in (
            row.order_id,
            row.date,
            row.product_name,
            row.unit_price,
            row.revenue,
        ):
            imputed = tables.repaired(row)
            has_median = tables.medians.get(row.product_category) is not None
            strategies = {
                "unit_price": "category_median" if has_median else "overall_median",
                "product_name": "category_mode",
                "revenue": "derived",
            }
            sources = [
                (
                    "given"
                    if non_null_values([row], column)
                    else strategy if non_null_values([imputed], column) else "none"
                )
                for column, strategy in strategies.items()
            ]
            values = imputed.product_name, imputed.unit_price, imputed.revenue
            yield *row[:2], row.product_category, *values, *sources, None in row[:2]


def discount_audit(tables):
    billed = [row for row in tables.raw if None not in row[5:8] and row.quantity > 0]
    for rep, rows in group_by(billed, "salesperson").items():
        list_cents = [round(row.quantity * row.unit_price * 100) for row in rows]
        differences = [
            cents - round(row.revenue * 100) for cents, row in zip(list_cents, rows)
        ]
        discounts = [difference for difference in differences if difference > 1]
        amounts = sum(list_cents) / 100, sum(discounts) / 100
        yield rep, len(rows), len(discounts), *amounts, safe_divide(
            sum(discounts), sum(list_cents)
        )


def matched_returns(tables):
    nonzero_sales = [row for row in tables.sales if row.quantity]
    for key, rows in group_by(
        nonzero_sales, "customer_id", "product_name", "product_category"
    ).items():
        for day, returns in group_by(
            [row for row in rows if row.quantity < 0], "day"
        ).items():
            history = [row for row in rows if row.day <= day]
            purchase_day = max(
                (row.day for row in history if row.quantity > 0), default=None
            )
            balance = sum(non_null_values(history, "quantity"))
            status = (
                "no_purchase"
                if not purchase_day
                else "over_returned" if balance < 0 else "matched"
            )
            amounts = -sum(non_null_values(returns, "quantity")), -total(returns)
            yield *key, day, *amounts, purchase_day, purchase_day and (
                day - purchase_day
            ).days, status


def returns_desk_matching(tables):
    variant_counts = defaultdict(Counter)
    for row in [*tables.sales, *tables.slips]:
        for index in (3, 4):
            if row[index] is not None:
                variant_counts[index, _folded(row[index])][row[index]] += 1

    def get_join_key(row):
        return row[2], *(
            row[i] and most_common_key(variant_counts[i, _folded(row[i])])
            for i in (4, 3)
        )

    def is_valid_return(return_row):
        return None not in return_row and return_row[5] < 0

    net_quantities = defaultdict(Counter)
    over_returned = set()
    for row in [*tables.sales, *filter(is_valid_return, tables.slips)]:
        net_quantities[get_join_key(row)][row[1]] += row[5] or 0
    for key, by_date in net_quantities.items():
        balance = 0
        for date, change in sorted(by_date.items()):
            if balance + change < 0:
                over_returned.add((key, date))
            balance = max(balance + change, 0)

    for return_row in tables.slips:
        return_id, date, *_, quantity = return_row
        key, day = get_join_key(return_row), date and datetime.date.fromisoformat(date)
        base_fields = return_id, *key, day, quantity and -quantity
        purchases = [
            row
            for row in tables.sales
            if (row.quantity or 0) > 0 and get_join_key(row) == key
        ]
        if not is_valid_return(return_row):
            yield *base_fields, None, None, None, "unusable"
        elif not (
            purchase_day := max(
                (row.day for row in purchases if row.day <= day), default=None
            )
        ):
            yield *base_fields, None, None, None, "no_purchase"
        elif (key, date) in over_returned:
            yield *base_fields, purchase_day, (
                day - purchase_day
            ).days, None, "over_returned"
        else:
            lines = group_by(purchases, "day")[purchase_day]
            refund_cents = (
                -quantity
                * round(total(lines) * 100)
                / sum(non_null_values(lines, "quantity"))
            )
            yield *base_fields, purchase_day, (day - purchase_day).days, round(
                refund_cents
            ) / 100, "matched"
