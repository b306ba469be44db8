"""Daily and monthly stock balances and derived metrics.

Lots affect stock on their production date and order lines on their header's order date. Lines without a header
and movements of unknown products are excluded. Movements are always aggregated before any window function, so
even the busiest product has at most one row per day in its window partition.
"""

from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.dates import as_date, one_month
from tallyhouse.functions.numbers import round_to_cents
from tallyhouse.reports.stock import to_stock_movements, movement_aggregates
from tallyhouse.warehouse.tables import Tables

# Inclusive lower bound of each age band, in days.
AGE_BANDS = {"0-30": 0, "31-90": 31, "91-365": 91, "366+": 366}


def get_stock_movements(tables: Tables) -> DataFrame:
    """Return one row per lot or order line: ``product_key``, ``day``, ``id``, and ``produced`` or ``ordered``."""
    lots = tables["production"].withColumnsRenamed(
        {"production_date": "day", "production_id": "id"}
    )
    lines = tables["order_lines"].join(tables["orders"], "order_key")
    lines = lines.withColumnsRenamed({"order_date": "day", "line_key": "id"}).select(
        *lots.columns
    )
    return to_stock_movements(lots, lines)


def build_daily_ledger(tables: Tables) -> DataFrame:
    """Compute each product's produced units, ordered units and closing ``stock`` for every day with movements."""
    return (
        get_stock_movements(tables)
        .groupBy("product_key", F.col("day").alias("stock_date"))
        .agg(*movement_aggregates())
        .join(tables["products"], "product_key")
        .select("product_id", "stock_date", "produced", "ordered")
        .withColumn(
            "stock",
            F.sum(F.col("produced") - F.col("ordered")).over(_product_date_window()),
        )
    )


def find_oversold_periods(ledger: DataFrame) -> DataFrame:
    """Find continuous negative-stock periods in ``build_daily_ledger`` output, with lowest stock and recovery date."""
    is_oversold = F.col("stock") < 0
    # Count only preceding rows so the recovery day is grouped with the period it ends.
    period_id = F.count_if(~is_oversold).over(
        _product_date_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ledger.withColumn("spell", period_id)
        .groupBy("product_id", "spell")
        .agg(
            F.min("stock_date").alias("start_date"),
            F.min(F.when(~is_oversold, F.col("stock_date"))).alias("recovered_date"),
            F.min("stock").alias("lowest_stock"),
        )
        .filter(F.col("lowest_stock") < 0)
        .drop("spell")
    )


def month_end_values(tables: Tables, start: date | str, end: date | str) -> DataFrame:
    """Compute each product's stock and its value at cost for every month end from ``start`` to ``end``.

    Negative stock is valued at zero.
    """
    start, end = sorted(as_date(day).replace(day=1) for day in (start, end))
    # Roll earlier movements into the first month so it includes the opening balance.
    month = F.greatest(F.trunc("day", "month"), F.lit(start))
    monthly_movements = (
        get_stock_movements(tables)
        .filter(F.col("day") <= F.last_day(F.lit(end)))
        .groupBy("product_key", month.alias("month"))
        .agg(*movement_aggregates())
    )
    month_spine = tables["products"].withColumn(
        "month", F.explode(F.sequence(F.lit(start), F.lit(end), one_month()))
    )
    cumulative_window = Window.partitionBy("product_key").orderBy("month")
    return (
        month_spine.join(monthly_movements, ["product_key", "month"], "left")
        .withColumn(
            "stock",
            F.zeroifnull(
                F.sum(F.col("produced") - F.col("ordered")).over(cumulative_window)
            ),
        )
        .select(
            "product_id",
            F.last_day("month").alias("month_end"),
            "stock",
            _value_at_cost(F.greatest("stock", F.lit(0))),
        )
    )


def days_of_cover(
    tables: Tables, as_of: date | str, lookback_days: int = 91, target_days: int = 28
) -> DataFrame:
    """Compute each product's days of cover on ``as_of``, using its order rate over the last ``lookback_days``.

    ``shortfall`` is the production needed to cover ``target_days`` at that rate, including oversold units.
    """
    as_of = as_date(as_of)
    is_recent = F.col("day") > as_of - timedelta(lookback_days)
    totals = (
        get_stock_movements(tables)
        .filter(F.col("day") <= as_of)
        .groupBy("product_key")
        .agg(
            *movement_aggregates(),
            F.sum(F.when(is_recent, F.col("ordered"))).alias("recent_ordered"),
        )
    )
    stock = F.zeroifnull(F.col("produced") - F.col("ordered"))
    recent_demand = F.zeroifnull("recent_ordered")
    target_stock = F.ceil(
        recent_demand.cast("decimal(20,0)") * target_days / lookback_days
    ).cast("bigint")
    return (
        tables["products"]
        .join(totals, "product_key", "left")
        .select(
            "product_id",
            stock.alias("stock"),
            recent_demand.alias("recent_ordered"),
            F.when(
                recent_demand > 0,
                F.greatest(stock, F.lit(0)) * lookback_days / recent_demand,
            ).alias("cover_days"),
            F.greatest(target_stock - stock, F.lit(0)).alias("shortfall"),
        )
    )


def stock_by_age(tables: Tables, as_of: date | str) -> DataFrame:
    """Break down units on hand and their value on ``as_of`` by ``AGE_BANDS``, assuming FIFO consumption.

    No lot-level tracking is needed: remaining stock at or above a band's minimum age is the production at least
    that old minus all orders, floored at zero. Each band holds the difference between its remainder and the next's.
    """
    as_of = as_date(as_of)
    age = F.datediff(F.lit(as_of), "day")
    totals = (
        get_stock_movements(tables)
        .filter((F.col("day") <= as_of) & (F.coalesce("produced", "ordered") > 0))
        .groupBy("product_key")
        .agg(
            F.zeroifnull(F.sum("ordered")).alias("ordered"),
            *(
                F.sum(F.when(age >= min_age, F.col("produced"))).alias(
                    f"from_{min_age}"
                )
                for min_age in AGE_BANDS.values()
            ),
        )
    )
    remaining = [
        F.greatest(F.col(f"from_{min_age}") - F.col("ordered"), F.lit(0))
        for min_age in AGE_BANDS.values()
    ]
    bands = (
        F.struct(
            F.lit(band).alias("age_band"),
            (cumulative_units - older_units).alias("units"),
        )
        for band, (cumulative_units, older_units) in zip(
            AGE_BANDS, pairwise([*remaining, F.lit(0)]), strict=True
        )
    )
    return (
        totals.join(tables["products"], "product_key")
        .select("product_id", "unit_cost", F.inline(F.array(*bands)))
        .filter(F.col("units") > 0)
        .select("product_id", "age_band", "units", _value_at_cost(F.col("units")))
    )


def _product_date_window() -> WindowSpec:
    return Window.partitionBy("product_id").orderBy("stock_date")


def _value_at_cost(units: Column) -> Column:
    return round_to_cents(units * F.col("unit_cost")).alias("stock_value")
