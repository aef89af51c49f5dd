"""CSV import and export queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import gates
from tallyhouse.queries.customers import customer_lifetime_value
from tallyhouse.sources import csv_lines
from tallyhouse.sources.inputs import read_input, read_sales
from tallyhouse.workspace import new_scratch_path


def csv_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the branch CSV files into typed, uncleaned sales rows."""
    return csv_lines.get_accepted_rows(
        csv_lines.parse_lines(read_input(spark, data_dir, "sales_csv"))
    )
