"""Distributions of customer and order values: histograms and exact percentiles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, least, lit

from tallyhouse.functions.dates import to_month_key
from tallyhouse.functions.money import from_cents, sum_cents, to_cents
from tallyhouse.operators.order_statistics import ValueCounts
from tallyhouse.operators.trends import fill_gaps
from tallyhouse.workspace import materialize_with_metrics

DEFAULT_BINS = 40


@dataclass(frozen=True)
class _HistogramAxis:
    """Equal-width bins over the range of an integer column."""

    column: str
    low: int
    high: int
    bins: int

    def bin(self) -> Column:
        """Return the 1-based bin using exact integer arithmetic. The last bin includes ``high``."""
        scaled_offset = (col(self.column) - self.low) * self.bins
        bin_index = call_function(
            "div", scaled_offset, lit(max(self.high - self.low, 1))
        )
        return least(bin_index + 1, lit(self.bins))

    def edge(self, bin_number: Column) -> Column:
        """Return the upper edge of the given bin, or ``low`` for bin 0."""
        return self.low + bin_number * (self.high - self.low) / self.bins


def _build_axes(
    values_df: DataFrame, bins: int
) -> tuple[DataFrame, list[_HistogramAxis]]:
    """Materialize ``values_df`` and build a histogram axis for each of its columns."""
    if bins < 1:
        raise ValueError("There must be at least one bin")
    bound_exprs = {f"{name}_low": F.min(name) for name in values_df.columns}
    bound_exprs |= {f"{name}_high": F.max(name) for name in values_df.columns}
    values_df, bounds = materialize_with_metrics(values_df, **bound_exprs)
    return values_df, [
        _HistogramAxis(
            name, bounds[f"{name}_low"] or 0, bounds[f"{name}_high"] or 0, bins
        )
        for name in values_df.columns
    ]


def compute_clv_histogram(
    customers_df: DataFrame, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Count customers per equal-width bin of lifetime value, including empty bins.

    If all customers have the same value, the result has a single bin.
    """
    cents_df = customers_df.select(to_cents("customer_lifetime_value").alias("cents"))
    values_df, (axis,) = _build_axes(cents_df, bins)
    counts_df = values_df.groupBy(axis.bin().alias("bin")).agg(
        count("*").alias("customers")
    )
    return fill_gaps(counts_df, "bin", ["customers"]).select(
        "bin",
        from_cents(axis.edge(col("bin") - 1)).alias("lo"),
        from_cents(axis.edge(col("bin"))).alias("hi"),
        "customers",
    )


def compute_clv_tenure_distribution(
    customers_df: DataFrame, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute a 2D histogram of customers by tenure and lifetime value, with marginal totals.

    Marginal rows use bin 0 for the other axis. Empty cells are omitted.
    """
    cents = to_cents("customer_lifetime_value").alias("cents")
    values_df, (tenure_axis, clv_axis) = _build_axes(
        customers_df.select("customer_tenure_days", cents), bins
    )
    bin_cols = ["tenure_bin", "clv_bin"]
    return (
        values_df.select(
            tenure_axis.bin().alias("tenure_bin"), clv_axis.bin().alias("clv_bin")
        )
        .groupingSets([bin_cols, ["tenure_bin"], ["clv_bin"]], *bin_cols)
        .agg(count("*").alias("customers"))
        .fillna(0)
    )


def compute_order_value_percentiles(sales_df: DataFrame) -> DataFrame:
    """Compute the mean, median, 90th and 99th percentile and maximum order total by month.

    Each order is assigned to the month of its earliest line.
    """
    counts = ValueCounts.from_counts(
        sales_df.groupBy("order_id")
        .agg(
            to_month_key(F.min("date")).alias("year_month"),
            sum_cents("revenue").alias("value"),
            count("*").alias("lines"),
        )
        .groupBy("year_month", "value")
        .agg(count("*").alias("weight"), F.sum("lines").alias("lines"))
    )
    order_count = F.sum("weight")
    totals_df = counts.table.groupBy("year_month").agg(
        order_count.alias("order_count"),
        (F.sum("lines") / order_count).alias("avg_lines"),
        (from_cents(F.sum(col("value") * col("weight"))) / order_count).alias(
            "mean_value"
        ),
        F.max("value").alias("max_value"),
    )
    quantiles = {"p50_value": 0.5, "p90_value": 0.9, "p99_value": 0.99}
    return totals_df.join(
        counts.percentiles(["year_month"], quantiles), "year_month"
    ).select(
        "year_month",
        "order_count",
        "avg_lines",
        "mean_value",
        *(from_cents(name).alias(name) for name in (*quantiles, "max_value")),
    )
