"""Queries that build and update the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.plans import (
    corrected,
    loading,
    merges,
    reports,
    star_schema,
)
from tallyhouse.queries.summaries import product_performance
from tallyhouse.sources.inputs import read_input, read_sales
