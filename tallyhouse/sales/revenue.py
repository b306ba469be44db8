"""Revenue by region and month. Both reports take the output of ``regional_orders``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_label, month_start, one_month
from tallyhouse.functions.numbers import round_to_cents
from tallyhouse.storage.scratch import materialize


def aggregate_with_subtotals(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate over a cube of ``region_id`` and ``month``. Rolled-up dimensions are labelled ``all``."""
    cube = df.cube("region_id", "month").agg(*aggregates)
    return cube.select(
        F.coalesce(F.col("region_id").cast("string"), F.lit("all")).alias(
            "region_label"
        ),
        F.coalesce(month_label(F.col("month")), F.lit("all")).alias("month_label"),
        *cube.columns[2:],
    )


def revenue_cube(orders: DataFrame) -> DataFrame:
    """Return quantity, revenue and distinct order count by region and month, with subtotals and a grand total."""
    return aggregate_with_subtotals(
        orders.withColumn("month", month_start(F.col("order_date"))),
        F.sum("ordered").alias("ordered"),
        round_to_cents(F.sum("amount")).alias("revenue"),
        F.count_distinct("order_no").alias("order_count"),
    )


def monthly_growth(orders: DataFrame) -> DataFrame:
    """Return monthly revenue per region with prior-month, prior-year and year-to-date figures.

    Every region has a row for each month from the earliest to the latest order across all regions. Months
    without orders are filled with 0, so a lag of N rows is always a lag of N months.
    """
    monthly = materialize(
        orders.groupBy(
            "region_id", month_start(F.col("order_date")).alias("month_start")
        ).agg(round_to_cents(F.sum("amount")).alias("revenue"))
    )
    first_month, last_month = (
        F.lit(month).cast("date")
        for month in monthly.agg(F.min("month_start"), F.max("month_start")).first()
    )
    months = F.explode(F.sequence(first_month, last_month, one_month()))
    date_spine = (
        monthly.select("region_id").distinct().withColumn("month_start", months)
    )
    region_window = Window.partitionBy("region_id").orderBy("month_start")
    ytd_window = Window.partitionBy("region_id", F.year("month_start")).orderBy(
        "month_start"
    )
    return (
        date_spine.join(monthly, ["region_id", "month_start"], "left")
        .fillna(0, ["revenue"])
        .withColumns(
            {
                "previous_month": F.lag("revenue").over(region_window),
                "previous_year": F.lag("revenue", 12).over(region_window),
                "year_to_date": F.sum("revenue").over(ytd_window),
            }
        )
        .withColumn(
            "year_ratio",
            F.try_divide(
                F.col("revenue").cast("double"), F.col("previous_year").cast("double")
            ),
        )
    )
