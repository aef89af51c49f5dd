"""Estimate typical product prices from raw, uncleaned sales."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    greatest,
    isnull,
    least,
    lit,
    lower,
    sqrt,
    trim,
    try_divide,
    when,
)

from tallyhouse.functions.dates import format_date, parse_date
from tallyhouse.operators.columns import all_not_null, nan_to_null
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.order_statistics import ValueCounts
from tallyhouse.schema import PRODUCT_KEY
from tallyhouse.session import run_together
from tallyhouse.workspace import materialize_with_metrics


def estimate_price_bands(raw: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Estimate each product's typical price band by iterative sigma clipping.

    Each iteration drops prices more than ``num_stddevs`` sample standard deviations from the mean
    of the remaining prices; ``rounds`` counts the iterations that dropped any. The remaining prices
    always form a contiguous range, so the state is one row per product. Each iteration reads the
    distinct price counts rather than the sales, and only for products that have not converged.
    """
    if num_stddevs < 1:
        raise ValueError(
            "Under one standard deviation, all of a product's prices could go"
        )
    priced_sales = nan_to_null(raw).filter(all_not_null(*PRODUCT_KEY, "unit_price"))
    price_counts = ValueCounts.of(priced_sales, PRODUCT_KEY, "unit_price").table
    unconverged = price_counts.groupBy(*PRODUCT_KEY).agg(
        F.sum("weight").alias("priced_rows"),
        F.min("value").alias("low_price"),
        F.max("value").alias("high_price"),
        lit(0.0).alias("mean_price"),
        lit(float("inf")).alias("reach"),
    )
    has_outlier = _is_outlier("low_price") | _is_outlier("high_price")
    converged = []
    while True:
        bands = _recompute_bands(
            Lookup(unconverged, PRODUCT_KEY).attach(price_counts, "inner"), num_stddevs
        )
        bands, metrics = materialize_with_metrics(bands, open=count_if(has_outlier))
        iteration = lit(len(converged)).cast("long")
        converged.append(bands.filter(~has_outlier).withColumn("rounds", iteration))
        unconverged = bands.filter(has_outlier)
        if not metrics["open"]:
            break
    return functools.reduce(DataFrame.unionByName, converged).select(
        *PRODUCT_KEY,
        "priced_rows",
        "kept_rows",
        "rounds",
        "low_price",
        "high_price",
        "mean_price",
    )


def _is_outlier(price_col: str) -> Column:
    return F.abs(col(price_col) - col("mean_price")) > col("reach")


def _recompute_bands(price_counts: DataFrame, num_stddevs: float) -> DataFrame:
    """Recompute each band without outliers, given price counts joined to their current band."""
    is_inlier = col("value").between(
        col("low_price"), col("high_price")
    ) & ~_is_outlier("value")
    # Shift by the inlier range's point nearest zero to avoid catastrophic cancellation in variance.
    origin = least(
        greatest("low_price", col("mean_price") - col("reach"), lit(0)),
        "high_price",
        col("mean_price") + col("reach"),
    )
    offset = col("value") - col("origin")
    row_count = F.sum("weight")
    total = F.sum(col("weight") * offset)
    sum_squares = F.sum(col("weight") * offset * offset)
    variance = try_divide(
        greatest(sum_squares - total * total / row_count, lit(0)), row_count - 1
    )
    has_multiple_prices = count("*") > 1
    return (
        price_counts.filter(is_inlier)
        .withColumn("origin", origin)
        .groupBy(*PRODUCT_KEY, "priced_rows", "origin")
        .agg(
            row_count.alias("kept_rows"),
            F.min("value").alias("low_price"),
            F.max("value").alias("high_price"),
            when(has_multiple_prices, col("origin") + total / row_count)
            .otherwise(F.min("value"))
            .alias("mean_price"),
            when(has_multiple_prices, num_stddevs * sqrt(variance))
            .otherwise(0.0)
            .alias("reach"),
        )
        .drop("origin")
    )


def predict_recent_prices(raw: DataFrame, days: int = 90) -> DataFrame:
    """Predict prices for rows in the last ``days`` days, training only on earlier rows.

    ``baseline_price`` is the category median, as imputed during cleaning. ``predicted_price`` is
    the median of the most specific group seen in training: the exact product, then the product
    with normalized labels, then the baseline. Only rows without a known category fall back to the
    median for their name across categories. Medians minimize absolute error and are robust to the
    outliers in raw data.
    """
    dated_sales = nan_to_null(raw).filter(all_not_null("date"))
    # ISO date strings sort chronologically, so the split filter can be pushed down to the scan.
    (cutoff,) = dated_sales.agg(
        format_date(date_sub(F.max(parse_date("date")), days))
    ).first()
    training = dated_sales.filter((col("date") <= cutoff) & all_not_null("unit_price"))
    price_counts = ValueCounts.of(training, PRODUCT_KEY, "unit_price").changed(
        _add_normalized_labels
    )

    def build_median_lookup(output_col: str, keys: tuple[str, ...]) -> Lookup:
        return Lookup(price_counts.medians(keys, output_col), keys)

    global_median, *lookups = run_together(
        raw.sparkSession,
        [
            lambda: price_counts.medians([], "price").first(),
            lambda: build_median_lookup("by_product", PRODUCT_KEY),
            lambda: build_median_lookup(
                "by_spelling", ("plain_name", "plain_category")
            ),
            lambda: build_median_lookup("by_name", ("plain_name",)),
            lambda: build_median_lookup("by_category", ("product_category",)),
        ],
    )
    recent_sales = _add_normalized_labels(dated_sales.filter(col("date") > cutoff))
    for lookup in lookups:
        recent_sales = lookup.attach(recent_sales)
    baseline = coalesce(
        "by_category", lit(global_median.price if global_median else None)
    )
    name_fallback = when(isnull("by_category"), col("by_name"))
    return recent_sales.select(
        "order_id",
        "date",
        "product_category",
        "product_name",
        "unit_price",
        baseline.alias("baseline_price"),
        coalesce("by_product", "by_spelling", name_fallback, baseline).alias(
            "predicted_price"
        ),
    )


def _add_normalized_labels(rows: DataFrame) -> DataFrame:
    normalized = {
        f"plain_{field}": lower(trim(f"product_{field}"))
        for field in ("name", "category")
    }
    return rows.withColumns(normalized)
