"""Model the cleaned sales as a star schema with one narrow fact table and five dimensions."""

from __future__ import annotations

import functools
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from tallyhouse.functions.money import from_cents, sum_cents, sum_or_zero
from tallyhouse.operators.columns import all_not_null
from tallyhouse.operators.lookup import Lookup
from tallyhouse.schema import PRODUCT_KEY
from tallyhouse.session import run_together
from tallyhouse.sources.store import TableStore
from tallyhouse.workspace import materialize, materialize_with_metrics


class Dimension(NamedTuple):
    """A dimension's table name, integer surrogate key, and natural key columns."""

    table: str
    key: str
    columns: tuple[str, ...]


FACT_TABLE = "fact_sales"
DIMENSIONS = (
    Dimension("dim_product", "product_key", PRODUCT_KEY),
    Dimension("dim_region", "region_key", ("region",)),
    Dimension("dim_salesperson", "salesperson_key", ("salesperson",)),
    Dimension("dim_date", "date_key", ("date",)),
    # Join customers last: this join may shuffle, and by then the other dimensions are integer keys.
    Dimension("dim_customer", "customer_key", ("customer_id",)),
)


class ReferentialIntegrityError(RuntimeError):
    """Raised when a foreign key in the fact table matches zero or multiple dimension rows."""


def build_star_schema(sales: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite the fact and dimension tables and return the `check_star_schema` report.

    Surrogate keys are unique within a build but not consecutive, so each task can generate them
    independently. Fact rows with no matching dimension member get a null foreign key. One pass over
    ``sales`` finds the members of all dimensions, and a second writes the facts.
    """
    natural_key_cols = [
        col_name for dimension in DIMENSIONS for col_name in dimension.columns
    ]
    grouping_sets = [dimension.columns for dimension in DIMENSIONS]
    all_members = materialize(
        sales.groupingSets(grouping_sets, *natural_key_cols).count()
    )

    def write_dimension(dimension: Dimension) -> Lookup:
        members = all_members.filter(all_not_null(*dimension.columns)).select(
            *dimension.columns
        )
        with_surrogate_key = members.select(
            monotonically_increasing_id().alias(dimension.key), "*"
        )
        lookup = Lookup(with_surrogate_key, dimension.columns)
        store.write(dimension.table, lookup.table)
        return lookup

    jobs = [functools.partial(write_dimension, dimension) for dimension in DIMENSIONS]
    facts = sales
    for lookup in run_together(store.spark, jobs):
        facts = lookup.attach(facts)
    foreign_keys = [dimension.key for dimension in DIMENSIONS]
    store.write(
        FACT_TABLE,
        facts.select("order_id", "quantity", "unit_price", "revenue", *foreign_keys),
    )
    return check_star_schema(store)


def check_star_schema(store: TableStore) -> DataFrame:
    """Check referential integrity and return each table's row count, linked fact rows and revenue.

    Raises `ReferentialIntegrityError` unless every non-null foreign key matches exactly one
    dimension row. The fact table is scanned once.
    """
    # Pre-aggregate the facts by key so that hot keys do not skew the join.
    map_entries = ", ".join(
        f"'{dimension.table}', {dimension.key}" for dimension in DIMENSIONS
    )
    totals_by_key = (
        store.read(FACT_TABLE)
        .selectExpr(
            f"explode(map('{FACT_TABLE}', 0L, {map_entries})) AS (table_name, key)",
            "revenue",
        )
        .groupBy("table_name", "key")
        .agg(count("*").alias("rows"), sum_cents("revenue").alias("cents"))
        .filter(all_not_null("key"))
    )
    is_fact_table = col("table_name") == FACT_TABLE
    match_count = when(is_fact_table, 1).otherwise(zeroifnull("matches"))
    report = (
        totals_by_key.join(_members(store), ["table_name", "key"], "full")
        .groupBy("table_name")
        .agg(
            when(is_fact_table, sum_or_zero("rows"))
            .otherwise(F.sum(match_count))
            .alias("row_count"),
            sum_or_zero(when(match_count > 0, col("rows"))).alias("linked_rows"),
            from_cents(sum_or_zero(when(match_count > 0, col("cents")))).alias(
                "linked_revenue"
            ),
            bool_or(isnotnull("rows") & (match_count != 1)).alias("broken"),
        )
    )
    report, metrics = materialize_with_metrics(
        report, broken=collect_list(when(col("broken"), col("table_name")))
    )
    if metrics["broken"]:
        raise ReferentialIntegrityError(
            f"Fact keys do not match: {', '.join(sorted(metrics['broken']))}"
        )
    return report.drop("broken")


def _members(store: TableStore) -> DataFrame:
    """Count dimension rows per key. Each table gets a null-key row, so empty tables appear too."""
    table_names = [FACT_TABLE, *(dimension.table for dimension in DIMENSIONS)]
    members = store.spark.range(1).select(
        explode(lit(table_names)).alias("table_name"),
        lit(None).cast("long").alias("key"),
    )
    for table_name, key_col, _ in DIMENSIONS:
        members = members.union(store.read(table_name).select(lit(table_name), key_col))
    return members.groupBy("table_name", "key").agg(count("key").alias("matches"))
