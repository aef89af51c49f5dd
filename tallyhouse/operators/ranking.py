"""Ranking operators. Callers end every sort order with a key to break ties deterministically."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, spark_partition_id

from tallyhouse.functions import ColumnOrName
from tallyhouse.operators.lookup import Lookup
from tallyhouse.workspace import materialize


def revenue_sort_order(*keys: str) -> list[ColumnOrName]:
    """Return the sort order for revenue rankings: descending revenue, with ties broken by key."""
    return [desc("total_revenue"), *keys]


def add_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str = "position",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number, partitioned by the ``within`` columns.

    Each group is sorted in a single task, which suits summaries by month, product or salesperson.
    For tables that grow with sales volume, use `get_top_n` or `add_running_totals`.
    """
    window = Window.partitionBy(*within).orderBy(*order_by)
    return df.withColumn(output_col, row_number().over(window).cast("long"))


def get_top_n(df: DataFrame, n: int, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Return the top ``n`` rows, with ``position`` first. Each task emits only its local top ``n``."""
    return add_row_number(df.orderBy(*order_by).limit(n), order_by).select(
        "position", *df.columns
    )


def get_top_n_per_group(
    df: DataFrame, n: int, order_by: Sequence[ColumnOrName], within: Sequence[str]
) -> DataFrame:
    """Return each group's top ``n`` rows with their ``position``, limiting before the shuffle."""
    position = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    top_n = df.withColumn("position", position).filter(col("position") <= n)
    return top_n.withColumn("position", col("position").cast("long"))


def add_running_totals(
    df: DataFrame, order_by: Sequence[ColumnOrName], amount_col: str
) -> DataFrame:
    """Rank a table of any size and compute the cumulative sum of ``amount_col`` in rank order.

    Adds ``rank`` (1-based), ``running_total``, and the table-wide ``row_total`` and
    ``grand_total``. Rows are range-partitioned and ranked in parallel; each partition is then
    offset by the row counts and sums of the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    cumulative_window = Window.orderBy("_range")
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy("_range")
        .agg(count("*").alias("rows"), F.sum(amount_col).alias("amount"))
        .select(
            "_range",
            (F.sum("rows").over(cumulative_window) - col("rows")).alias("_rows_before"),
            (F.sum("amount").over(cumulative_window) - col("amount")).alias(
                "_amount_before"
            ),
            F.sum("rows").over(unbounded_window).alias("row_total"),
            F.sum("amount").over(unbounded_window).alias("grand_total"),
        )
    )
    partition_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = Lookup(offsets, ["_range"]).attach(partitioned)
    return with_offsets.select(
        *df.columns,
        (col("_rows_before") + row_number().over(partition_window)).alias("rank"),
        (col("_amount_before") + F.sum(amount_col).over(partition_window)).alias(
            "running_total"
        ),
        "row_total",
        "grand_total",
    )
