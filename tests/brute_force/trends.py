"""Reference implementations of the trend and forecast queries."""

from __future__ import annotations

import datetime
import itertools
from collections import defaultdict

import numpy as np

from tests.brute_force import (
    distinct,
    group_by,
    format_month,
    non_null_values,
    safe_divide,
    total,
)

_PRODUCT_KEYS = ("product_name", "product_category")


def _monthly_revenue(rows):
    return {
        month: total(group) for month, group in sorted(group_by(rows, "month").items())
    }


def _growth_pct(current, prior):
    return (current / prior - 1) * 100 if prior else None


def _rank_by_revenue(groups):
    return sorted(groups, key=lambda key: (-total(groups[key]), key))


def _smoothed_levels(values, alpha):
    return list(
        itertools.accumulate(values, lambda level, y: alpha * y + (1 - alpha) * level)
    )


def category_monthly_growth(tables):
    for category, rows in group_by(tables.sales, "product_category").items():
        totals = _monthly_revenue(rows)
        for prior_month, month in itertools.pairwise([None, *totals]):
            growth = _growth_pct(totals[month], totals.get(prior_month))
            growth_label = "N/A" if growth is None else f"{growth:+.1f}%"
            prior_month_label = prior_month and format_month(prior_month)
            yield category, format_month(month), totals[
                month
            ], prior_month_label, growth, growth_label


def year_over_year(tables):
    for category, rows in group_by(tables.sales, "product_category").items():
        totals = _monthly_revenue(rows)
        for month, revenue in totals.items():
            ytd_totals = [
                total(row for row in rows if end - end % 12 <= row.month <= end)
                for end in (month, month - 12)
            ]
            prior = totals.get(month - 12)
            yield category, format_month(month), revenue, prior, _growth_pct(
                revenue, prior
            ), *ytd_totals


def price_volume_mix(tables):
    monthly_totals = {
        key: (sum(non_null_values(rows, "quantity")), total(rows))
        for key, rows in group_by(tables.sales, *_PRODUCT_KEYS, "month").items()
    }
    comparable = defaultdict(list)
    for (name, category, month), current in monthly_totals.items():
        prior = monthly_totals.get((name, category, month - 1), (0, 0))
        if current[0] > 0 and prior[0] > 0:
            comparable[category, format_month(month)].append((*prior, *current))
    for key, products in comparable.items():
        prior_units, prior_revenue, units, revenue = np.array(products).T
        prior_prices = prior_revenue / prior_units
        prior_avg_price = prior_revenue.sum() / prior_units.sum()
        volume = (units.sum() - prior_units.sum()) * prior_avg_price
        mix = units @ (prior_prices - prior_avg_price)
        price = units @ (revenue / units - prior_prices)
        yield *key, len(
            products
        ), prior_revenue.sum(), revenue.sum(), volume, mix, price


def rolling_kpis(tables):
    rows_by_day = group_by(tables.sales, "day")
    for offset in range((max(rows_by_day) - min(rows_by_day)).days + 1):
        day = min(rows_by_day) + datetime.timedelta(offset)
        window = [row for row in tables.sales if 0 <= (day - row.day).days < 30]
        counts = [distinct(window, column) for column in ("order_id", "customer_id")]
        yield day, total(rows_by_day.get(day, [])), total(window), *counts


def sales_cube(tables):
    dimensions = {"M": "month", "R": "region", "C": "product_category"}
    for grouping_set in itertools.product(*((code, "-") for code in dimensions)):
        columns = [dimensions[code] for code in grouping_set if code in dimensions]
        for rows in group_by(tables.sales, *columns).values():
            values = (
                format_month(rows[0].month),
                rows[0].region,
                rows[0].product_category,
            )
            labels = [
                value if code in dimensions else "ALL"
                for value, code in zip(values, grouping_set)
            ]
            counts = [distinct(rows, column) for column in ("order_id", "customer_id")]
            yield "".join(grouping_set), *labels, total(rows), sum(
                non_null_values(rows, "quantity")
            ), *counts


def salesperson_monthly_ranks(tables):
    ranks = {}
    for month, rows in sorted(group_by(tables.sales, "month").items()):
        sales_by_rep = group_by(rows, "salesperson")
        for rank, rep in enumerate(_rank_by_revenue(sales_by_rep), start=1):
            ranks[month, rep], prior_rank = rank, ranks.get((month - 1, rep))
            metrics = total(sales_by_rep[rep]), distinct(sales_by_rep[rep], "order_id")
            yield format_month(
                month
            ), rep, *metrics, rank, prior_rank, prior_rank and prior_rank - rank


def top_products_by_region_month(tables):
    for (region, month), rows in group_by(tables.sales, "region", "month").items():
        products = group_by(rows, *_PRODUCT_KEYS)
        for rank, product in enumerate(_rank_by_revenue(products)[:3], start=1):
            revenue = total(products[product])
            share = safe_divide(revenue, total(rows))
            yield region, format_month(month), rank, *product, revenue, share


def order_value_percentiles(tables):
    orders_by_month = defaultdict(list)
    for rows in group_by(tables.sales, "order_id").values():
        orders_by_month[format_month(min(non_null_values(rows, "month")))].append(
            (len(rows), total(rows))
        )
    for month, orders in orders_by_month.items():
        line_counts, values = np.array(orders).T
        percentiles = np.percentile(values, [50, 90, 99])
        yield month, len(
            orders
        ), line_counts.mean(), values.mean(), *percentiles, values.max()


def forecast_backtest(tables):
    methods = {
        "linear": lambda history, horizon: np.polyval(
            np.polyfit(range(len(history)), history, 1), len(history) - 1 + horizon
        ),
        "smoothing": lambda history, horizon: _smoothed_levels(history, 0.3)[-1],
    }
    for product, rows in group_by(tables.sales, *_PRODUCT_KEYS).items():
        values = list(_monthly_revenue(rows).values())
        for (method, forecast), horizon in itertools.product(
            methods.items(), (1, 2, 3)
        ):
            origins = range(6, len(values) - horizon + 1)
            forecasts = [forecast(values[:origin], horizon) for origin in origins]
            errors = np.array(forecasts) - values[5 + horizon :]
            if origins:
                error_metrics = np.abs(errors).mean(), np.sqrt((errors**2).mean())
                yield *product, method, horizon, len(errors), *error_metrics


def smoothing_alpha_search(tables):
    for product, rows in group_by(tables.sales, *_PRODUCT_KEYS).items():
        values = list(_monthly_revenue(rows).values())
        sse_by_alpha = {
            alpha: sum(
                (y - level) ** 2
                for y, level in zip(values[1:], _smoothed_levels(values, alpha))
            )
            for alpha in (percent / 100 for percent in range(10, 91, 5))
        }
        sse_threshold = min(sse_by_alpha.values()) * (1 + 1e-9) + 1e-9
        best_alpha = min(
            alpha for alpha, sse in sse_by_alpha.items() if sse <= sse_threshold
        )
        if len(values) >= 3:
            yield *product, len(values), best_alpha, sse_by_alpha[
                best_alpha
            ], _smoothed_levels(values, best_alpha)[-1]
