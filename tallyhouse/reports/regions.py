"""Quantities and revenue by region.

An order belongs to its reseller's region. Lines with no matching order header, reseller or region are excluded.
Region names are sorted ignoring case and accents. Reports grouped by name merge regions whose names
differ only in case or accents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import line_amount, round_to_cents
from tallyhouse.functions.text import fold
from tallyhouse.reports.periods import Period, orders_in_periods
from tallyhouse.warehouse.tables import Tables


def line_totals(lines: DataFrame) -> DataFrame:
    """Aggregate order lines into ``line_count``, ``ordered`` and the unrounded ``amount`` per ``order_key``.

    Pre-aggregating makes the join to the order headers one-to-one, however many lines an order has.
    """
    return lines.groupBy("order_key").agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("ordered"),
        F.sum(line_amount()).alias("amount"),
    )


def line_total_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll ``line_totals`` up to a coarser grain."""
    return [F.sum(name).alias(name) for name in ("line_count", "ordered", "amount")]


def with_region(orders: DataFrame, tables: Tables) -> DataFrame:
    """Join each order to its reseller's region, adding the columns of ``regions_with_canonical_names``."""
    reseller_regions = (
        tables["resellers"]
        .select("reseller_id", "region_id")
        .join(regions_with_canonical_names(tables), "region_id")
    )
    return orders.join(reseller_regions, "reseller_id")


def regions_with_canonical_names(tables: Tables) -> DataFrame:
    """Return the regions with a normalised ``name_key`` for sorting and grouping.

    ``merged_id`` and ``merged_name`` are the minimum id and name among the regions that share a key.
    """
    name_window = Window.partitionBy("name_key")
    canonical_columns = {
        "merged_id": F.min("region_id").over(name_window),
        "merged_name": F.min("region_name").over(name_window),
    }
    return (
        tables["regions"]
        .withColumn("name_key", fold(F.col("region_name")))
        .withColumns(canonical_columns)
    )


def regional_orders(tables: Tables) -> DataFrame:
    """Return the order headers that have lines, joined to their ``line_totals`` and region."""
    return with_region(
        line_totals(tables["order_lines"]).join(tables["orders"], "order_key"), tables
    )


def regional_quantities(
    tables: Tables, periods: Sequence[Period] | None = None
) -> DataFrame:
    """Return the quantity ordered by region name and product, either overall or per ``period``."""
    orders, period_columns = tables["orders"], []
    if periods is not None:
        orders = orders_in_periods(orders, periods)
        period_columns = ["period"]
    canonical_regions = regions_with_canonical_names(tables).filter(
        F.col("region_id") == F.col("merged_id")
    )
    # Join the names after aggregating, so only numeric columns are shuffled with the order lines.
    return (
        tables["order_lines"]
        .join(with_region(orders, tables), "order_key")
        .groupBy(*period_columns, "merged_id", "product_key")
        .agg(F.sum("quantity").alias("ordered"))
        .join(tables["products"], "product_key")
        .join(canonical_regions, "merged_id")
        .orderBy(*period_columns, "name_key", "product_id")
        .select(
            *period_columns,
            F.col("merged_name").alias("region_name"),
            "product_id",
            "product_name",
            "ordered"
        )
    )


def regional_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate ``regional_orders`` into revenue and a count of distinct order numbers per region id."""
    by_region = orders.groupBy("name_key", "region_id", "region_name").agg(
        *_revenue_aggregates()
    )
    return by_region.orderBy("name_key", "region_id").drop("name_key")


def period_revenue(orders: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return the ``regional_revenue`` metrics grouped by ``period`` and region name."""
    return (
        orders_in_periods(orders, periods)
        .groupBy("period", "name_key", F.col("merged_name").alias("region_name"))
        .agg(*_revenue_aggregates())
        .orderBy("period", "name_key")
        .drop("name_key")
    )


def _revenue_aggregates() -> list[Column]:
    return [
        round_to_cents(F.sum("amount")).alias("revenue"),
        F.count_distinct("order_no").alias("order_count"),
    ]
