"""Cohort analysis of reseller retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Group resellers into cohorts by first order month and compute each cohort's monthly retention.

    Each partition of either window holds at most one row per calendar month.
    """
    monthly_activity = (
        orders.select("reseller_id", month_start(F.col("order_date")).alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("reseller_id"))
        )
    )
    return (
        monthly_activity.groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("active_resellers"))
        .withColumn(
            "cohort_size",
            F.max("active_resellers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.col("active_resellers") / F.col("cohort_size"))
    )
