"""Market basket analysis: find products that are frequently bought together.

Counts are exact, without self-joining orders or shuffling per-order pairs:

- Products with too few rows to reach the support threshold are pruned first.
- A reported pair occurs in at least ``min_orders`` orders, so up to two of the largest orders
  (always fewer than ``min_orders``) can be skipped without missing a pair. These probe orders are
  never exploded into pairs; each product records its membership in them in a bitmask.
- Other large orders are split into tiles of bounded size and distributed across tasks.
- Pairs of integer ids are aggregated map-side, so only partial counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.columns import all_not_null
from tallyhouse.operators.lookup import Lookup
from tallyhouse.workspace import materialize, materialize_with_metrics

_PRODUCT_COLUMNS = ("product_category", "product_name")
_NUM_PROBE_ORDERS = 2


def compute_product_affinity(
    sales: DataFrame, min_orders: int = 3, block_size: int = 128
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift.

    ``lift`` is the ratio of observed co-occurrences to those expected under independence.
    ``block_size`` controls how finely large orders are split; it does not affect the result.
    """
    if min_orders < 1:
        raise ValueError("A pair must be in at least one order")
    order_lines = sales.filter(all_not_null("order_id", *_PRODUCT_COLUMNS)).select(
        "order_id", *_PRODUCT_COLUMNS
    )
    orders, metrics = materialize_with_metrics(
        order_lines.groupBy("order_id").agg(count("*").alias("lines")),
        orders=count("*"),
    )
    largest_orders = orders.orderBy(desc("lines"), "order_id").take(
        min(_NUM_PROBE_ORDERS, min_orders - 1)
    )
    probe_order_ids = [order.order_id for order in largest_orders]
    product_lookup = Lookup(
        _find_frequent_products(order_lines, min_orders, probe_order_ids),
        _PRODUCT_COLUMNS,
    )

    max_products = least("lines", lit(product_lookup.table.count()))
    block_counts = orders.select(
        "order_id", ceil(max_products / block_size).alias("blocks")
    )
    items = product_lookup.attach(
        order_lines.filter(~col("order_id").isin(probe_order_ids)), "inner"
    )
    items = (
        Lookup(block_counts.filter("blocks > 1"), ["order_id"])
        .attach(items)
        .fillna({"blocks": 1})
    )
    pairs = _count_pairs(items).filter(
        col("count") + len(probe_order_ids) >= min_orders
    )
    return _finalize_pairs(
        materialize(pairs), product_lookup.table, min_orders, metrics["orders"]
    )


def _find_frequent_products(
    order_lines: DataFrame, min_orders: int, probe_order_ids: list[str]
) -> DataFrame:
    """Return each frequent product's integer id and a bitmask of the probe orders containing it."""
    bits = (
        (col("order_id") == order_id).cast("int") * 2**bit
        for bit, order_id in enumerate(probe_order_ids)
    )
    return (
        order_lines.groupBy(*_PRODUCT_COLUMNS)
        .agg(count("*").alias("lines"), bit_or(sum(bits, lit(0))).alias("probed"))
        .filter(col("lines") >= min_orders)
        .select(
            *_PRODUCT_COLUMNS, "probed", monotonically_increasing_id().alias("product")
        )
    )


def _count_pairs(items: DataFrame) -> DataFrame:
    """Count orders per id pair (``low``, ``high``); equal ids give a single product's count.

    An order's products are hashed into blocks, and each tile is a pair of blocks. A product pair
    belongs only to the tile formed by its products' blocks. A small order is one block and tile.
    """

    def collect_block_products(block_col: str) -> Column:
        return collect_set(when(col("block") == col(block_col), col("product")))

    tiles = (
        items.withColumn("block", pmod(xxhash64("product"), "blocks"))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"row": least("block", "partner"), "column": greatest("block", "partner")}
        )
        .groupBy("order_id", "row", "column")
        .agg(
            collect_block_products("row").alias("lefts"),
            collect_block_products("column").alias("rights"),
        )
    )
    return (
        tiles.select("row", "column", "rights", explode("lefts").alias("left"))
        .select("row", "column", "left", explode("rights").alias("right"))
        .filter((col("row") != col("column")) | (col("left") <= col("right")))
        .groupBy(
            least("left", "right").alias("low"), greatest("left", "right").alias("high")
        )
        .count()
    )


def _finalize_pairs(
    pairs: DataFrame, products: DataFrame, min_orders: int, total_orders: int
) -> DataFrame:
    """Join product names, add probe orders to the counts, apply the threshold and compute lift."""
    product_counts = pairs.filter("low = high").select(
        col("low").alias("product"), "count"
    )
    order_count = (col("count") + bit_count("probed")).alias("orders")
    product_details = products.join(product_counts, "product").select(
        "product", struct(*_PRODUCT_COLUMNS, order_count, "probed")
    )
    shared_probe_mask = col("one.probed").bitwiseAND(col("other.probed"))
    marginal_product = col("a.orders").cast("double") * col("b.orders")
    return (
        pairs.filter("low != high")
        .join(product_details.toDF("low", "one"), "low")
        .join(product_details.toDF("high", "other"), "high")
        .select(
            least("one", "other").alias("a"),
            greatest("one", "other").alias("b"),
            (col("count") + bit_count(shared_probe_mask)).alias("pair_orders"),
        )
        .filter(col("pair_orders") >= min_orders)
        .select(
            col("a.product_category").alias("category_a"),
            col("a.product_name").alias("name_a"),
            col("b.product_category").alias("category_b"),
            col("b.product_name").alias("name_b"),
            "pair_orders",
            col("a.orders").alias("orders_a"),
            col("b.orders").alias("orders_b"),
            (col("pair_orders") * float(total_orders) / marginal_product).alias("lift"),
        )
    )
