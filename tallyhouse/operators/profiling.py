"""Data profiling for raw tables: null counts, distinct values and label variants."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    min_by,
    pandas_udf,
    struct,
)

from tallyhouse.operators.columns import all_not_null, nan_to_null
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.ranking import get_top_n
from tallyhouse.schema import LABEL_COLUMNS
from tallyhouse.workspace import materialize


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return each column's null count, including NaN, along with the total row count."""
    null_counts = [count_if(isnull(name)).alias(name) for name in df.columns]
    return (
        nan_to_null(df)
        .agg(count("*").alias("_rows"), *null_counts)
        .unpivot("_rows", df.columns, "column_name", "null_count")
        .select("column_name", "null_count", col("_rows").alias("row_count"))
    )


def preview_rows(df: DataFrame, n: int = 3) -> DataFrame:
    """Return the first ``n`` rows, sorted by all columns so the result is deterministic."""
    return get_top_n(nan_to_null(df), n, [asc_nulls_last(name) for name in df.columns])


def count_distinct_values(
    df: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Return the row count of each distinct non-null value in the given string columns."""
    return (
        df.unpivot([], list(columns), "column_name", "label")
        .where(all_not_null("label"))
        .groupBy("column_name", "label")
        .agg(count("*").alias("row_count"))
    )


def find_label_variants(
    df: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Find labels that differ from another only in case, surrounding spaces or Unicode form.

    ``preferred_label`` is the most frequent variant, with ties broken by ascending label.
    """
    variant_window = Window.partitionBy("column_name", "folded")
    preferred = min_by("label", struct(-col("row_count"), "label"))
    return (
        count_distinct_values(df, columns)
        .withColumn("folded", _folded("label"))
        .withColumns(
            {
                "preferred_label": preferred.over(variant_window),
                "size": count("*").over(variant_window),
            }
        )
        .where(col("size") > 1)
        .drop("folded", "size")
    )


def harmonize_labels(
    df: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Replace each variant from `find_label_variants` with its preferred label. Run before cleaning."""
    variants = materialize(
        find_label_variants(df, columns).where("label != preferred_label")
    )
    for name in columns:
        label_mapping = variants.where(col("column_name") == name).select(
            "label", "preferred_label"
        )
        joined = Lookup(label_mapping.toDF(name, "_preferred"), [name]).attach(df)
        df = joined.withColumn(name, coalesce("_preferred", name)).drop("_preferred")
    return df


def _folded(col_name: str) -> Column:
    """Trim, NFC-normalize and lowercase a string column.

    Spark has no Unicode normalization, so this uses a pandas UDF, run once per distinct label.
    """

    @pandas_udf("string")
    def normalize_labels(labels: pd.Series) -> pd.Series:
        return labels.map(
            lambda label: unicodedata.normalize("NFC", label.strip(" ")).lower()
        )

    return normalize_labels(col_name)
