"""Allocation of production lots to individual order lines.

Both jobs process each product's lots and lines in order. The underlying operators split that sequence
into chunks, so a heavily skewed product is still distributed across many tasks. Non-positive quantities
and lines without an order header are excluded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.inventory.ledger import get_stock_movements
from tallyhouse.operators.balance import with_non_negative_balance
from tallyhouse.operators.ordered import running_maxima, running_totals
from tallyhouse.warehouse.tables import Tables


def allocate_fifo(tables: Tables) -> DataFrame:
    """Allocate lot quantities to order lines, matching the n-th unit ordered to the n-th unit produced (FIFO).

    Each lot and line covers an interval of its product's cumulative quantity. When intervals are scanned by start,
    only the most recently started lot and line can overlap, so no range join is needed.
    """
    cumulative = running_totals(
        _build_movement_queue(tables),
        ["product_key", "is_line"],
        ["day", "id"],
        {"end": "quantity"},
    )
    interval = F.struct("start", "end", "day", "id")
    intervals = cumulative.withColumn("start", F.col("end") - F.col("quantity")).select(
        "product_key",
        "start",
        "is_line",
        F.when(~F.col("is_line"), interval).alias("own_lot"),
        F.when(F.col("is_line"), interval).alias("own_line"),
    )
    return (
        running_maxima(
            intervals,
            ["product_key"],
            ["start", "is_line"],
            {"lot": "own_lot", "line": "own_line"},
        )
        .dropna(subset=["lot", "line"])
        .select(
            F.col("line.id").alias("line_key"),
            F.col("lot.id").alias("production_id"),
            "product_key",
            (F.least("lot.end", "line.end") - F.col("start")).alias("quantity"),
            F.greatest(F.datediff("lot.day", "line.day"), F.lit(0)).alias("wait_days"),
        )
        .filter(F.col("quantity") > 0)
    )


def find_rejected_lines(tables: Tables) -> DataFrame:
    """Return order lines that exceed ``available`` stock when it is reserved in date order without partial fills.

    Lots are applied before same-day lines. A rejected line reserves nothing, so a later, smaller one may be filled.
    """
    stock_delta = F.when(F.col("is_line"), -F.col("quantity")).otherwise(
        F.col("quantity")
    )
    movements = (
        _build_movement_queue(tables).withColumn("change", stock_delta).drop("quantity")
    )
    return (
        with_non_negative_balance(
            movements, "product_key", ["day", "is_line", "id"], "change", "available"
        )
        .filter(F.col("available") + F.col("change") < 0)
        .select(
            F.col("id").alias("line_key"),
            "product_key",
            F.col("day").alias("order_date"),
            (-F.col("change")).alias("quantity"),
            "available",
        )
    )


def _build_movement_queue(tables: Tables) -> DataFrame:
    quantity = F.coalesce("produced", "ordered")
    is_line = F.isnotnull("ordered")
    movements = get_stock_movements(tables).filter(quantity > 0)
    return movements.select(
        "product_key", is_line.alias("is_line"), "day", "id", quantity.alias("quantity")
    )
