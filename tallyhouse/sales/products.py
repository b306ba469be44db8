"""Product revenue rankings, margins and price outliers."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import line_amount, round_to_cents
from tallyhouse.operators.medians import middle_values
from tallyhouse.operators.ordered import running_totals
from tallyhouse.reports.regions import with_region
from tallyhouse.storage.scratch import materialize
from tallyhouse.warehouse.tables import Tables

# Cumulative revenue share thresholds for classes A and B.
CLASS_A_SHARE = Decimal("0.80")
CLASS_B_SHARE = Decimal("0.95")


def best_sellers(tables: Tables, top_n: int) -> DataFrame:
    """Return the ``top_n`` products per region by unrounded revenue, breaking ties by lowest product id."""
    rank_window = Window.partitionBy("region_id").orderBy(
        F.desc("amount"), "product_id"
    )
    # Spark also applies the rank limit before the shuffle, so even a large region shuffles few rows.
    return (
        tables["order_lines"]
        .join(with_region(tables["orders"], tables), "order_key")
        .groupBy("region_id", "product_key")
        .agg(F.sum(line_amount()).alias("amount"), F.sum("quantity").alias("ordered"))
        .join(tables["products"], "product_key")
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select(
            "region_id",
            "position",
            "product_id",
            round_to_cents(F.col("amount")).alias("revenue"),
            "ordered",
        )
    )


def margin_classes(tables: Tables) -> DataFrame:
    """Return the revenue, gross margin, revenue rank and ABC class of each ordered product.

    The class is determined by the cumulative revenue share of all higher-ranked products.
    """
    price = F.col("unit_price")
    cost = F.col("unit_cost")
    product_metrics = materialize(
        tables["order_lines"]
        .join(tables["products"], "product_key")
        .groupBy("product_id")
        .agg(
            F.sum(line_amount()).alias("amount"),
            round_to_cents(F.sum(F.col("quantity") * (price - cost))).alias("margin"),
            F.count_if(price < cost).alias("lines_below_cost"),
            F.lit(1).alias("one"),
        )
    )
    ranked = running_totals(
        product_metrics,
        [],
        [F.desc("amount"), "product_id"],
        {"position": "one", "so_far": "amount"},
    )
    preceding_revenue = F.col("so_far") - F.col("amount")
    total = product_metrics.agg(F.sum("amount")).scalar()
    abc_class = (
        F.when(preceding_revenue < total * CLASS_A_SHARE, "A")
        .when(preceding_revenue < total * CLASS_B_SHARE, "B")
        .otherwise("C")
    )
    revenue = round_to_cents(F.col("amount")).alias("revenue")
    return ranked.select(
        "product_id",
        revenue,
        "margin",
        "lines_below_cost",
        "position",
        abc_class.alias("abc_class"),
    )


def mispriced_lines(tables: Tables, factor: int) -> DataFrame:
    """Return the order lines priced more than ``factor`` times above or below their product's exact (lower) median."""
    lines = tables["order_lines"]
    price = F.col("unit_price")
    median = F.col("median_price")
    medians = materialize(
        middle_values(lines, ["product_key"], "unit_price")
        .join(tables["products"], "product_key")
        .select(
            "product_key", "product_id", F.col("lower_middle").alias("median_price")
        )
    )
    return (
        lines.join(medians, "product_key")
        .filter((price > factor * median) | (factor * price < median))
        .select("line_key", "product_id", "unit_price", "median_price")
    )
