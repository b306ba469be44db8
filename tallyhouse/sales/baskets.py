"""Market basket analysis. An order's basket is the set of known products on its lines."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.itemsets import find_frequent_pairs, find_frequent_itemsets
from tallyhouse.operators.lookups import skew_join
from tallyhouse.storage.scratch import materialize
from tallyhouse.warehouse.tables import Tables


def product_pairs(tables: Tables, min_orders: int) -> DataFrame:
    """Return product pairs in at least ``min_orders`` baskets, with their ``lift`` (observed / expected frequency)."""
    items, basket_count = _basket_items(tables)
    pairs = find_frequent_pairs(items, min_orders)
    for side in "ab":
        pairs = skew_join(
            pairs,
            items.groupBy("item").count().toDF(f"item_{side}", f"with_{side}"),
            [f"item_{side}"],
        )
    return pairs.select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("baskets").alias("order_count"),
        (
            F.col("baskets")
            * float(basket_count)
            / (F.col("with_a").cast("double") * F.col("with_b"))
        ).alias("lift"),
    )


def product_bundles(
    tables: Tables, min_orders: int, min_support: Fraction
) -> DataFrame:
    """Return frequent itemsets of two or more products.

    An itemset must appear in at least ``min_orders`` baskets and at least a ``min_support`` fraction of all baskets.
    """
    items, basket_count = _basket_items(tables)
    return find_frequent_itemsets(
        items, max(min_orders, math.ceil(min_support * basket_count))
    ).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("order_count"),
    )


def _basket_items(tables: Tables) -> tuple[DataFrame, int]:
    lines = tables["order_lines"].join(tables["products"], "product_key")
    items = materialize(
        lines.select(
            F.col("order_key").alias("basket"), F.col("product_id").alias("item")
        ).distinct()
    )
    return items, items.select("basket").distinct().count()
