"""Forecast monthly revenue from a linear trend and yearly seasonality, using calendar months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    element_at,
    map_from_entries,
    regr_sxx,
    regr_sxy,
    struct,
    try_divide,
)

from tallyhouse.functions.dates import month_index_to_key, month_key_to_index
from tallyhouse.models.forecasting import DEFAULT_HORIZON, explode_future_months

SEASON_LENGTH = 12

# Minimum history needed to separate seasonality from trend.
_MIN_HISTORY_MONTHS = 2 * SEASON_LENGTH


def forecast_seasonal_trend(
    monthly: DataFrame, keys: Sequence[str] = (), horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Forecast from a least-squares fit with a shared slope and one intercept per month of year.

    Only series with at least 24 observations covering all twelve months are forecast. The fit has
    a closed form: the slope is the pooled within-month slope, and each month's line passes through
    that month's mean.
    """
    month = col("month")
    revenue = col("total_revenue")
    seasonal_stats = (
        monthly.withColumn("month", month_key_to_index("year_month"))
        .groupBy(*keys, (month % SEASON_LENGTH).alias("season"))
        .agg(
            count("*").alias("values"),
            F.max(month).alias("last"),
            struct(avg(month).alias("month"), avg(revenue).alias("revenue")).alias(
                "mean"
            ),
            regr_sxx(revenue, month).alias("sxx"),
            regr_sxy(revenue, month).alias("sxy"),
        )
    )
    series = seasonal_stats.groupBy(*keys).agg(
        (
            (F.sum("values") >= _MIN_HISTORY_MONTHS) & (count("*") == SEASON_LENGTH)
        ).alias("covered"),
        month_index_to_key(F.max("last")).alias("last_month"),
        try_divide(F.sum("sxy"), F.sum("sxx")).alias("monthly_trend"),
        map_from_entries(collect_list(struct("season", "mean"))).alias("means"),
    )
    target_month = month_key_to_index("year_month")
    seasonal_mean = element_at("means", target_month % SEASON_LENGTH)
    forecast = seasonal_mean["revenue"] + col("monthly_trend") * (
        target_month - seasonal_mean["month"]
    )
    return explode_future_months(series.filter("covered"), horizon).select(
        *keys, "step", "year_month", "monthly_trend", forecast.alias("forecast_revenue")
    )
