"""Sales dashboard reports, built from a refreshed store.

Stored tables are unordered and have numeric nulls filled with 0. Each report therefore applies its
own sort, and reads 0 wherever a metric could not be computed.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, when

from tallyhouse.functions.labels import (
    format_dollars_and_cents,
    format_count,
    format_dollars,
    growth_label,
)
from tallyhouse.models import forecasting
from tallyhouse.operators import cohorts
from tallyhouse.operators.ranking import revenue_sort_order, add_row_number, get_top_n
from tallyhouse.operators.summaries import compute_kpis, compute_monthly_revenue
from tallyhouse.operators.trends import add_revenue_share
from tallyhouse.schema import PRODUCT_KEY, REVENUE_COLUMNS
from tallyhouse.sources.store import TableStore

TOP_PRODUCT_COUNTS = range(5, 31)

_COVERAGE_SQL = """
    SELECT coalesce(sum(row_count), 0) AS row_count,
           count(own.customer_id) AS customer_count,
           count(known.customer_id) AS known_customers,
           coalesce(sum(revenue), 0) AS revenue_total
    FROM (
        SELECT customer_id, count(*) AS row_count, sum({revenue}) AS revenue
        FROM {table} GROUP BY customer_id
    ) AS own
    LEFT JOIN (SELECT DISTINCT customer_id FROM {known}) AS known
        ON own.customer_id = known.customer_id
"""


def get_top_categories(categories: DataFrame, n: int = 8) -> DataFrame:
    """Return the top ``n`` categories by revenue."""
    return get_top_n(categories, n, revenue_sort_order("product_category"))


def get_top_products(products: DataFrame, n: int = 15) -> DataFrame:
    """Return the top ``n`` products by revenue. ``n`` must be between 5 and 30."""
    if n not in TOP_PRODUCT_COUNTS:
        raise ValueError(
            f"Choose {TOP_PRODUCT_COUNTS[0]} to {TOP_PRODUCT_COUNTS[-1]} products"
        )
    return get_top_n(products, n, revenue_sort_order(*PRODUCT_KEY))


def get_top_customers(customers: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` customers by lifetime value."""
    return get_top_n(customers, n, [desc("customer_lifetime_value"), "customer_id"])


def kpi_report(store: TableStore) -> DataFrame:
    """Return the four headline KPIs from the fact table, as numbers and formatted labels."""
    return compute_kpis(store.read("orders_clean")).withColumns(
        {
            "revenue_label": format_dollars("total_revenue"),
            "orders_label": format_count("total_orders"),
            "customers_label": format_count("total_customers"),
            "avg_order_label": format_dollars_and_cents("avg_order_value"),
        }
    )


def overview_report(store: TableStore) -> DataFrame:
    """Return three summary panels: top categories, revenue share by region, and monthly trend."""
    regions = add_revenue_share(store.read("regional_breakdown"))
    panels = (
        (
            "category",
            "product_category",
            get_top_categories(store.read("category_performance")),
        ),
        ("region", "region", add_row_number(regions, revenue_sort_order("region"))),
        (
            "month",
            "year_month",
            add_row_number(store.read("monthly_revenue"), ["year_month"]),
        ),
    )
    labelled_panels = (
        df.withColumns({"panel": lit(panel), "label": col(label_col)})
        for panel, label_col, df in panels
    )
    union_by_name = functools.partial(DataFrame.unionByName, allowMissingColumns=True)
    return (
        functools.reduce(union_by_name, labelled_panels)
        .select("panel", "label", "position", "total_revenue", "share")
        .orderBy("panel", "position")
    )


def growth_report(store: TableStore) -> DataFrame:
    """Return monthly revenue and month-over-month growth, with a signed percentage label."""
    return (
        store.read("monthly_revenue")
        .select("year_month", "total_revenue", "mom_growth_pct")
        .withColumn("growth_label", growth_label("mom_growth_pct"))
        .orderBy("year_month")
    )


def forecast_report(
    store: TableStore,
    methods: Sequence[str] = forecasting.METHODS,
    alpha: float = forecasting.DEFAULT_ALPHA,
    horizon: int = forecasting.DEFAULT_HORIZON,
) -> DataFrame:
    """Return actual and forecast monthly revenue per method, with dollar labels on forecasts."""
    monthly = store.read("monthly_revenue")
    forecasts = (
        forecasting.forecast_with_history(monthly, method, (), alpha, horizon)
        for method in methods
    )
    return (
        functools.reduce(DataFrame.unionByName, forecasts)
        .withColumn("label", when(col("kind") == "forecast", format_dollars("revenue")))
        .orderBy("method", "year_month")
    )


def regional_trend_report(store: TableStore) -> DataFrame:
    """Return monthly revenue by region, computed from the fact table."""
    return compute_monthly_revenue(store.read("orders_clean"), ["region"]).orderBy(
        "region", "year_month"
    )


def retention_report(store: TableStore) -> DataFrame:
    """Return the retention heatmap cells: each stored rate with its cohort size and age."""
    rates = cohorts.unpivot_matrix(
        store.read("retention_rate"), "retention_rate", "double"
    )
    cells = cohorts.add_cohort_size(rates, store.read("retention"))
    return cohorts.add_cohort_age(cells).select(
        "cohort_month",
        "activity_month",
        "cohort_size",
        "cohort_age",
        "months_since_first",
        "retention_rate",
    )


def dashboard_report(store: TableStore) -> DataFrame:
    """Combine the primary metric of each main report into one long-format table.

    The columns are ``panel``, ``label``, ``detail``, ``position`` and ``value``. This makes it easy
    to snapshot the dashboard after each update and compare versions.
    """

    def build_panel(
        panel_expr: str,
        df: DataFrame,
        label_expr: str,
        value_expr: str,
        detail_expr="''",
        position_expr="position",
    ) -> DataFrame:
        return df.selectExpr(
            panel_expr,
            label_expr,
            detail_expr,
            f"bigint({position_expr})",
            f"double({value_expr})",
        )

    kpis_wide = compute_kpis(store.read("orders_clean"))
    kpis_long = kpis_wide.unpivot([], kpis_wide.columns, "figure", "value")
    rates = cohorts.unpivot_matrix(store.read("retention_rate"), "rate", "double")
    products = get_top_products(store.read("product_performance"))
    customers = get_top_customers(store.read("clv"))
    salespeople = store.read("salesperson_perf")
    panels = [
        build_panel("panel", overview_report(store), "label", "total_revenue"),
        build_panel(
            "'product'",
            products,
            "product_name",
            "total_revenue",
            detail_expr="product_category",
        ),
        build_panel("'customer'", customers, "customer_id", "customer_lifetime_value"),
        build_panel(
            "'salesperson'",
            salespeople,
            "salesperson",
            "total_revenue",
            position_expr="rank",
        ),
        build_panel(
            "'retention'",
            rates,
            "cohort_month",
            "rate",
            detail_expr="activity_month",
            position_expr="NULL",
        ),
        build_panel("'kpi'", kpis_long, "figure", "value", position_expr="NULL"),
    ]
    combined = functools.reduce(DataFrame.union, panels)
    return combined.toDF("panel", "label", "detail", "position", "value")


def customer_coverage_report(
    store: TableStore, tables_by_job: Mapping[str, str], reference_table: str
) -> DataFrame:
    """Return each table's row count, customer count, revenue and customer coverage.

    Coverage is the number of the table's customers that also appear in ``reference_table``.
    ``tables_by_job`` maps each job name, reported as ``written_by``, to its table name.
    """

    def compute_coverage(job: str, table_name: str) -> DataFrame:
        revenue_col = next(
            column
            for column in store.read(table_name).columns
            if column in REVENUE_COLUMNS
        )
        query = _COVERAGE_SQL.format(
            table=table_name, revenue=revenue_col, known=reference_table
        )
        return store.sql(query).select(lit(job).alias("written_by"), "*")

    return functools.reduce(
        DataFrame.union, (compute_coverage(*item) for item in tables_by_job.items())
    )


def leaderboard_report(store: TableStore) -> DataFrame:
    """Return salespeople ordered by rank, with amounts formatted as dollars."""
    return (
        store.read("salesperson_perf")
        .select(
            "rank",
            "salesperson",
            format_dollars("total_revenue").alias("total_revenue"),
            "order_count",
            format_dollars_and_cents("avg_order_value").alias("avg_order_value"),
            "unique_customers",
        )
        .orderBy("rank")
    )
