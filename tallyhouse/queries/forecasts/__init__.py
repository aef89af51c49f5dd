"""Revenue forecasts, overall and by product, category and region."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import to_month_key
from tallyhouse.models import forecasting, seasonal, seasonal_ar
from tallyhouse.operators.cleaning import (
    clean_sales,
    clean_sales_without_imputation,
    priced_sales,
)
from tallyhouse.operators.summaries import compute_monthly_revenue, summarize
from tallyhouse.schema import PRODUCT_KEY
from tallyhouse.sources.inputs import read_sales


def _load_monthly_revenue(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ()
) -> DataFrame:
    clean_fn = clean_sales if "product_name" in keys else priced_sales
    return compute_monthly_revenue(clean_fn(read_sales(spark, data_dir)), keys)


def forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months of total revenue using a linear trend."""
    return forecasting.forecast_linear(_load_monthly_revenue(spark, data_dir))


def forecast_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months of total revenue using exponential smoothing."""
    return forecasting.forecast_smoothing(_load_monthly_revenue(spark, data_dir))


def regional_forecast_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's monthly revenue and linear forecast as one labelled time series."""
    monthly_df = _load_monthly_revenue(spark, data_dir, ["region"])
    return forecasting.forecast_with_history(monthly_df, "linear", ["region"])


def months_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three calendar months after each category's last sale."""
    last_sale_df = summarize(
        clean_sales_without_imputation(read_sales(spark, data_dir)),
        ["product_category"],
        ["last_day"],
    )
    last_month = to_month_key("last_day").alias("last_month")
    return forecasting.explode_future_months(
        last_sale_df.select("product_category", last_month)
    )


def forecast_linear_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months of revenue per product, fitting a separate linear trend to each."""
    return forecasting.forecast_linear(
        _load_monthly_revenue(spark, data_dir, PRODUCT_KEY), PRODUCT_KEY
    )


def forecast_smoothing_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months of revenue per region and category using exponential smoothing."""
    keys = ["region", "product_category"]
    return forecasting.forecast_smoothing(
        _load_monthly_revenue(spark, data_dir, keys), keys
    )


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's linear forecast with 95% prediction intervals."""
    return forecasting.forecast_intervals(
        _load_monthly_revenue(spark, data_dir, ["region"]), ["region"]
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each forecasting method per product at horizons of one to three months."""
    return forecasting.backtest(
        _load_monthly_revenue(spark, data_dir, PRODUCT_KEY), PRODUCT_KEY
    )


def smoothing_alpha_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's best smoothing factor (alpha) and the resulting forecast."""
    return forecasting.search_alpha(
        _load_monthly_revenue(spark, data_dir, PRODUCT_KEY), PRODUCT_KEY
    )


def seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months of revenue per category using a trend and yearly seasonality."""
    keys = ["product_category"]
    return seasonal.forecast_seasonal_trend(
        _load_monthly_revenue(spark, data_dir, keys), keys
    )


def seasonal_arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months of revenue per product with a seasonal AR model and 95% intervals."""
    monthly_df = _load_monthly_revenue(spark, data_dir, PRODUCT_KEY)
    return seasonal_ar.forecast_seasonal_ar(
        monthly_df, PRODUCT_KEY, group="product_category"
    )
