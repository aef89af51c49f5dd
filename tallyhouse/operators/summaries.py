"""Summary tables built from cleaned sales.

Rows with a null grouping key are excluded from that summary. Distinct counts are exact.
``avg_order_value`` is the mean revenue per row, not per order.

All summaries are partially aggregated before the shuffle, and distinct counts are partitioned by
the counted id, so one very large customer or region does not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_from_unix_date,
    lag,
    lit,
    monotonically_increasing_id,
    unix_date,
)

from tallyhouse.functions import ColumnOrName
from tallyhouse.functions.dates import format_date, days_between
from tallyhouse.functions.money import growth_pct, money_mean, money_sum, sum_or_zero
from tallyhouse.operators.columns import all_not_null
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.ranking import revenue_sort_order, add_row_number
from tallyhouse.schema import PRODUCT_KEY
from tallyhouse.workspace import materialize_with_metrics

MEASURES: dict[str, Callable[[], Column]] = {
    "total_revenue": lambda: money_sum("revenue"),
    "total_quantity": lambda: sum_or_zero("quantity"),
    "total_units": lambda: sum_or_zero("quantity"),
    "avg_order_value": lambda: money_mean("revenue"),
    "avg_unit_price": lambda: money_mean("unit_price"),
    "revenue_rows": lambda: count("revenue"),
    "order_count": lambda: count_distinct("order_id"),
    "unique_customers": lambda: count_distinct("customer_id"),
    "unique_products": lambda: count_distinct("product_name"),
    "purchase_days": lambda: count_distinct("date"),
    "first_day": lambda: F.min("date"),
    "last_day": lambda: F.max("date"),
}


def summarize(
    sales: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Group by ``keys`` and compute the named `MEASURES`."""
    aggregates = [MEASURES[name]().alias(name) for name in measures]
    return sales.filter(all_not_null(*keys)).groupBy(*keys).agg(*aggregates)


def _summarize_by_line_keys(
    sales: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Run `summarize` for keys that vary between the line items of an order.

    Counting distinct orders shuffles nearly every line item. To reduce shuffle size, the other
    measures are computed first, and only the order id and a surrogate group id are shuffled.
    """
    totals = summarize(
        sales, keys, [name for name in measures if name != "order_count"]
    )
    group_lookup = Lookup(
        totals.withColumn("_group", monotonically_increasing_id()), keys
    )
    if group_lookup.is_broadcast:
        line_items = group_lookup.attach(sales.select(*keys, "order_id"), "inner")
        group_keys = ["_group"]
    else:
        line_items, group_keys = sales, list(keys)
    return group_lookup.table.join(
        summarize(line_items, group_keys, ["order_count"]), group_keys
    ).select(*keys, *measures)


def customer_lifetime_value(sales: DataFrame) -> DataFrame:
    """Compute each customer's total spend to date, order count and tenure in days."""
    measures = [
        "total_revenue",
        "order_count",
        "first_day",
        "last_day",
        "avg_order_value",
    ]
    return select_lifetime_value_columns(summarize(sales, ["customer_id"], measures))


def select_lifetime_value_columns(
    totals: DataFrame, *extra_cols: ColumnOrName
) -> DataFrame:
    """Project per-customer measures to the lifetime value schema, followed by ``extra_cols``."""
    return totals.select(
        "customer_id",
        col("total_revenue").alias("customer_lifetime_value"),
        "order_count",
        format_date("first_day").alias("first_purchase"),
        format_date("last_day").alias("last_purchase"),
        "avg_order_value",
        days_between("first_day", "last_day").alias("customer_tenure_days"),
        *extra_cols,
    )


def summarize_customers_to_date(sales: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute ``last_day`` and other `MEASURES` per customer, with the max sale date as ``today``.

    Sales without a customer count towards ``today``. The result is materialized because
    downstream scores and models read it several times.
    """
    aggregates = [MEASURES[name]().alias(name) for name in ("last_day", *measures)]
    customers, metrics = materialize_with_metrics(
        sales.groupBy("customer_id").agg(*aggregates),
        today=unix_date(F.max("last_day")),
    )
    as_of_date = date_from_unix_date(lit(metrics["today"]))
    return customers.filter(all_not_null("customer_id")).withColumn("today", as_of_date)


def product_performance(sales: DataFrame) -> DataFrame:
    """Compute units, revenue, orders and unweighted mean price per category and product name."""
    measures = ["total_quantity", "total_revenue", "order_count", "avg_unit_price"]
    return _summarize_by_line_keys(sales, PRODUCT_KEY, measures)


def category_performance(sales: DataFrame) -> DataFrame:
    """Compute units, revenue, orders and the number of distinct product names per category."""
    measures = ["total_quantity", "total_revenue", "order_count", "unique_products"]
    return _summarize_by_line_keys(sales, ["product_category"], measures)


def regional_breakdown(sales: DataFrame) -> DataFrame:
    """Compute revenue, orders, average order value, customers and units per region."""
    measures = ["total_revenue", "order_count", "avg_order_value", "unique_customers"]
    return summarize(sales, ["region"], [*measures, "total_units"])


def compute_salesperson_performance(sales: DataFrame) -> DataFrame:
    """Compute revenue, orders, average order value, customers and revenue rank per salesperson."""
    measures = ["total_revenue", "order_count", "avg_order_value", "unique_customers"]
    return rank_salespeople(summarize(sales, ["salesperson"], measures))


def rank_salespeople(totals: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based ``rank`` by descending revenue. Ties are broken by name, so ranks are unique."""
    return add_row_number(totals, revenue_sort_order("salesperson"), "rank", within)


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Compute revenue, orders, customers and revenue growth for each month with sales."""
    measures = ["total_revenue", "order_count", "unique_customers"]
    return add_growth(summarize(sales, ["year_month"], measures))


def compute_monthly_revenue(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute monthly revenue per group. Months without sales are omitted, not zero-filled."""
    return summarize(sales, [*keys, "year_month"], ["total_revenue"])


def add_growth(monthly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``mom_growth_pct``: the change since the previous month with sales, even across a gap.

    It is null for the first month of a series and after a month with zero revenue.
    """
    previous_revenue = lag("total_revenue").over(
        Window.partitionBy(*keys).orderBy("year_month")
    )
    return monthly.withColumn(
        "mom_growth_pct", growth_pct("total_revenue", previous_revenue)
    )


def compute_kpis(sales: DataFrame) -> DataFrame:
    """Return one row with the overall revenue, orders, customers and average order value."""
    measures = ["total_revenue", "order_count", "unique_customers", "avg_order_value"]
    return summarize(sales, [], measures).withColumnsRenamed(
        {"order_count": "total_orders", "unique_customers": "total_customers"}
    )


def max_sale_date(sales: DataFrame) -> Column:
    """Return the latest date in ``sales`` as a scalar subquery."""
    return sales.agg(F.max("date")).scalar()
