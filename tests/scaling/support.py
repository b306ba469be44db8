"""Synthetic warehouse data for the scaling tests."""

from pyspark.sql import SparkSession

from tallyhouse.warehouse.tables import Tables
from tests.support import make_tables
from tests.test_data_moved import PARENTS, ROWS


def history(lines_per_order: int = 10) -> dict[str, list[tuple]]:
    """Build ``ROWS`` order lines with quantity 1 and unit price 2. The first order is in 2024, the rest in 2025."""
    orders = [
        (n, f"n{n}", "2025-01-01" if n else "2024-01-01", 1)
        for n in range(ROWS // lines_per_order)
    ]
    lines = [(n, n // lines_per_order, 1, 1, "2") for n in range(ROWS)]
    return dict(PARENTS, regions=[(1, "north")], orders=orders, order_lines=lines)


def long_history(spark: SparkSession) -> Tables:
    return make_tables(spark, **history())
