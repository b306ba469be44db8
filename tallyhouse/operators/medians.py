"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookups import skew_join
from tallyhouse.operators.ordered import running_totals


def middle_values(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight: Column | None = None,
) -> DataFrame:
    """Return the ``lower_middle`` and ``upper_middle`` non-null values of each group, which are equal for odd counts.

    Each row counts ``weight`` times. Spark's built-in median holds all of a group's distinct values in one
    task's memory; this counts them instead and locates the middle with a distributed running total.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.sum(F.lit(1) if weight is None else weight).alias("copies"))
    )
    ranked = running_totals(
        value_counts, group_cols, [value_col], {"last_rank": "copies"}
    )
    group_sizes = ranked.groupBy(*group_cols).agg(F.sum("copies").alias("size"))
    twice_rank = 2 * F.col("last_rank")
    size = F.col("size")
    return (
        skew_join(ranked, group_sizes, group_cols)
        .filter((twice_rank >= size) & (twice_rank - 2 * F.col("copies") <= size))
        .groupBy(*group_cols)
        .agg(
            F.min(value_col).alias("lower_middle"),
            F.max(value_col).alias("upper_middle"),
        )
    )
