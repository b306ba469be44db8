"""Stock reports. Stock is the quantity produced minus the quantity ordered."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import as_date
from tallyhouse.operators.lookups import screen
from tallyhouse.operators.sets import union_by_name
from tallyhouse.warehouse.tables import Tables


def product_totals(tables: Tables, as_of_date: date | str | None = None) -> DataFrame:
    """Sum ``produced`` and ``ordered`` per ``product_key``, optionally up to and including ``as_of_date``.

    Products with no stock movements are omitted. Production lots and order lines are unioned and summed in one
    aggregation, so partial aggregation reduces skewed product keys before the shuffle.
    """
    lots = tables["production"]
    lines = tables["order_lines"]
    if as_of_date is not None:
        as_of_date = as_date(as_of_date)
        lots = lots.filter(F.col("production_date") <= as_of_date)
        lines = lines.join(
            tables["orders"].filter(F.col("order_date") <= as_of_date),
            "order_key",
            "left_semi",
        )
    return (
        to_stock_movements(lots, lines)
        .groupBy("product_key")
        .agg(*movement_aggregates())
    )


def to_stock_movements(lots: DataFrame, lines: DataFrame) -> DataFrame:
    """Union production lots and order lines, renaming their quantities to ``produced`` and ``ordered``."""
    return union_by_name(
        [
            lots.withColumnRenamed("quantity", "produced"),
            lines.withColumnRenamed("quantity", "ordered"),
        ]
    )


def movement_aggregates() -> list[Column]:
    """Return expressions that sum ``produced`` and ``ordered``, replacing a null sum with 0."""
    return [
        F.zeroifnull(F.sum(column)).alias(column) for column in ("produced", "ordered")
    ]


def stock_levels(tables: Tables, as_of_date: date | str | None = None) -> DataFrame:
    """Return each product's stock, now or at the end of ``as_of_date``, sorted by product id. It may be negative."""
    return stock_from_totals(tables["products"], product_totals(tables, as_of_date))


def stock_from_totals(products: DataFrame, totals: DataFrame) -> DataFrame:
    """Build the ``stock_levels`` report from precomputed ``product_totals``."""
    return (
        products.join(totals, "product_key", "left")
        .fillna(0, ["produced", "ordered"])
        .select("product_id", "product_name", "produced", "ordered")
        .withColumn("stock", F.col("produced") - F.col("ordered"))
        .orderBy("product_id")
    )


def oversold(stock: DataFrame) -> DataFrame:
    """Filter a stock report to the products with negative stock."""
    return stock.filter(F.col("stock") < 0).select(
        "product_id", "product_name", "stock"
    )


def changed_shortages(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the products whose stock differs between two stock reports and is negative in at least one."""
    old = F.col("stock_before")
    new = F.col("stock_after")
    change_type = (
        F.when(old >= 0, "new")
        .when(new >= 0, "resolved")
        .when(new < old, "deeper")
        .otherwise("eased")
    )
    return (
        after.withColumnRenamed("stock", "stock_after")
        .join(
            before.select("product_id", F.col("stock").alias("stock_before")),
            "product_id",
            "left",
        )
        .fillna(0, ["stock_before"])
        .filter((F.least(old, new) < 0) & (old != new))
        .select("product_id", "product_name", old, new, change_type.alias("change"))
    )


def restated_stock(before: Tables, added: Tables, as_of_date: date | str) -> DataFrame:
    """Return how late-arriving rows in ``added`` change each product's stock at the end of a past ``as_of_date``.

    Few new orders are that old, so the lines of all other orders are filtered out before the shuffle.
    """
    late_orders = added["orders"].filter(F.col("order_date") <= as_date(as_of_date))
    candidate_lines, _ = screen(added["order_lines"], late_orders, ["order_key"])
    late_totals = (
        product_totals(
            Tables(
                added.spark,
                lambda name: candidate_lines if name == "order_lines" else added[name],
            ),
            as_of_date,
        )
        .withColumnsRenamed({"produced": "late_produced", "ordered": "late_ordered"})
        .filter((F.col("late_produced") > 0) | (F.col("late_ordered") > 0))
    )
    previous_totals = before["products"].join(
        product_totals(before, as_of_date), "product_key", "left"
    )
    return (
        union_by_name([previous_totals, added["products"]])
        .join(late_totals, "product_key")
        .withColumn("stock_before", F.zeroifnull(F.col("produced") - F.col("ordered")))
        .withColumn(
            "stock_after",
            F.col("stock_before") + F.col("late_produced") - F.col("late_ordered"),
        )
        .select(
            "product_id", "stock_before", "late_produced", "late_ordered", "stock_after"
        )
    )
