"""Customer and pricing models fitted to the full sales history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import churn, clustering, pricing, repeat_buying
from tallyhouse.operators.cleaning import clean_sales_without_imputation, priced_sales
from tallyhouse.operators.segments import compute_rfm_measures
from tallyhouse.sources.inputs import read_sales


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return clustering.cluster_customers(
        compute_rfm_measures(priced_sales(read_sales(spark, data_dir)))
    )


def predictive_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of being active and their 90-day purchases and revenue."""
    return repeat_buying.predict_lifetime_value(
        priced_sales(read_sales(spark, data_dir))
    )


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn probability and outcome (no purchase in the latest 90 days)."""
    return churn.predict_churn(
        clean_sales_without_imputation(read_sales(spark, data_dir))
    )


def price_band_estimation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's typical price band, excluding outliers."""
    return pricing.estimate_price_bands(read_sales(spark, data_dir))


def price_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 90 days of rows with a predicted price and the category median."""
    return pricing.predict_recent_prices(read_sales(spark, data_dir))
