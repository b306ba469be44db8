"""Jobs that track stock over time for the warehouse in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.inventory import allocation, ledger
from tallyhouse.workspace import CLOSING_DAY, Workspace


def daily_stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's produced units, ordered units and closing stock for every day with movements."""
    return ledger.build_daily_ledger(Workspace(spark, data_dir).tables)


def negative_stock_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every period in which a product was oversold, with its lowest stock level and recovery date."""
    return ledger.find_oversold_periods(
        ledger.build_daily_ledger(Workspace(spark, data_dir).tables)
    )


def month_end_stock_value(
    spark: SparkSession,
    data_dir: str,
    start: date | str = date(2023, 1, 31),
    end: date | str = date(2024, 12, 31),
) -> DataFrame:
    """Compute each product's stock and its value at cost for every month end from ``start`` to ``end``."""
    return ledger.month_end_values(Workspace(spark, data_dir).tables, start, end)


def stock_cover(
    spark: SparkSession, data_dir: str, as_of: date | str = CLOSING_DAY
) -> DataFrame:
    """Compute each product's days of cover at its recent order rate, and its shortfall against a four-week target."""
    return ledger.days_of_cover(Workspace(spark, data_dir).tables, as_of)


def stock_ageing(
    spark: SparkSession, data_dir: str, as_of: date | str = CLOSING_DAY
) -> DataFrame:
    """Break down stock on hand by age since production to identify slow-moving products."""
    return ledger.stock_by_age(Workspace(spark, data_dir).tables, as_of)


def fifo_lot_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate lots to order lines in FIFO order and report each line's wait time."""
    return allocation.allocate_fifo(Workspace(spark, data_dir).tables)


def stock_reservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines that could not be filled in full, in date order, without overselling."""
    return allocation.find_rejected_lines(Workspace(spark, data_dir).tables)
