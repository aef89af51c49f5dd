"""A sales cube aggregated over every combination of month, region and category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, isnull, lag, lit, struct, when

from tallyhouse.functions.money import from_cents, sum_cents, sum_or_zero
from tallyhouse.operators.columns import all_not_null

# Maps the one-letter codes used in ``grouped_by`` to their dimension columns.
_DIMENSIONS = {"M": "year_month", "R": "region", "C": "product_category"}

# Each of the eight grouping sets is a prefix of one of these sort orders.
_SORT_ORDERS = ("MRC", "RC", "CM")


def build_sales_cube(sales_df: DataFrame) -> DataFrame:
    """Compute revenue, units and exact distinct orders and customers for all eight grouping sets.

    ``grouped_by`` identifies the grouping set, such as ``M-C``, and rolled-up dimensions hold
    ``ALL``. A row with a null dimension is excluded only from the grouping sets that use it.

    A plain ``cube`` with two distinct counts would shuffle up to 24 copies of each row. Instead,
    each ID is counted only at its first occurrence in a cell, which makes distinct counts additive.
    Only the finest-grain aggregates are then replicated to the coarser grouping sets.
    """
    totals_df = sales_df.groupBy(*_DIMENSIONS.values()).agg(
        sum_cents("revenue").alias("cents"), F.sum("quantity").alias("units")
    )
    dimension_exprs = {
        name: when(col("grouped_by").contains(code), col(name)).otherwise("ALL")
        for code, name in _DIMENSIONS.items()
    }
    return (
        totals_df.withColumn("grouped_by", explode(lit(list(_get_grouping_sets()))))
        .unionByName(
            _count_first_occurrences(sales_df, "order_id", "orders"),
            allowMissingColumns=True,
        )
        .unionByName(
            _count_first_occurrences(sales_df, "customer_id", "customers"),
            allowMissingColumns=True,
        )
        .withColumns(dimension_exprs)
        .filter(all_not_null(*dimension_exprs))
        .groupBy("grouped_by", *dimension_exprs)
        .agg(
            from_cents(F.sum("cents")).alias("total_revenue"),
            sum_or_zero("units").alias("total_units"),
            sum_or_zero("orders").alias("order_count"),
            sum_or_zero("customers").alias("unique_customers"),
        )
    )


def _get_grouping_sets() -> dict[str, str]:
    """Map each grouping set's name to a sort order that keeps each cell's rows contiguous."""
    return {
        "".join(
            code if code in sort_order[:prefix_length] else "-" for code in _DIMENSIONS
        ): sort_order
        for sort_order in _SORT_ORDERS
        for prefix_length in range(len(sort_order) + 1)
    }


def _count_first_occurrences(
    sales_df: DataFrame, id_col: str, output_col: str
) -> DataFrame:
    """Count each ID's first occurrence in every grouping set's cells, at the finest grain."""
    # Deduplicating limits skew: even the most frequent ID has at most one row per finest cell.
    df = (
        sales_df.filter(all_not_null(id_col))
        .select(id_col, *_DIMENSIONS.values())
        .distinct()
    )
    df = df.repartition(id_col)
    for sort_order in _SORT_ORDERS:
        sort_cols = [_DIMENSIONS[code] for code in sort_order]
        window = Window.partitionBy(id_col).orderBy(*sort_cols)
        df = df.withColumn(f"before_{sort_order}", lag(struct(*sort_cols)).over(window))
        # Carry only the boolean flags into the next sort; the lagged values are much larger.
        groupings = [
            grouping
            for grouping, order in _get_grouping_sets().items()
            if order == sort_order
        ]
        df = df.withColumns(
            {
                grouping: _is_first_in_cell(grouping, sort_order)
                for grouping in groupings
            }
        )
        df = df.drop(f"before_{sort_order}")
    return (
        df.groupBy(*_DIMENSIONS.values())
        .agg(*(count_if(grouping).alias(grouping) for grouping in _get_grouping_sets()))
        .unpivot(
            list(_DIMENSIONS.values()),
            list(_get_grouping_sets()),
            "grouped_by",
            output_col,
        )
    )


def _is_first_in_cell(grouping: str, sort_order: str) -> Column:
    """Return true if the ID has no previous row or its previous row is in a different cell."""
    is_first = isnull(f"before_{sort_order}")
    for code in grouping.replace("-", ""):
        name = _DIMENSIONS[code]
        is_first |= ~col(name).eqNullSafe(col(f"before_{sort_order}.{name}"))
    return is_first
