"""Distinct count and quantile sketches for loaded orders."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.sales.revenue import aggregate_with_subtotals

# 2^14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of a column's non-null values, hashing first so empty strings are counted."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _SKETCH_BITS
    )


def order_sketches(orders: DataFrame) -> DataFrame:
    """Build order number and reseller sketches from ``regional_orders``, by region and month."""
    return orders.groupBy(
        "region_id", month_start(F.col("order_date")).alias("month")
    ).agg(
        distinct_sketch("order_no").alias("orders"),
        distinct_sketch("reseller_id").alias("resellers"),
    )


def estimate_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from ``order_sketches``, merging sketches so subtotals do not double-count."""
    return aggregate_with_subtotals(
        sketches,
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("order_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("resellers")).alias("reseller_estimate"),
    )


def estimate_value_quantiles(
    orders: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Count ``regional_orders`` per region and estimate the named quantiles of their amounts."""
    estimates = F.percentile_approx(
        "amount", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    summary = orders.groupBy("region_id").agg(
        F.count("*").alias("order_count"),
        F.min("amount").alias("lowest"),
        F.max("amount").alias("highest"),
        estimates.alias("estimates"),
    )
    # Clamp to the observed range: the sketch stores doubles, so rounding could push very large values outside it.
    clamped = F.transform(
        "estimates", lambda estimate: F.least(F.greatest(estimate, "lowest"), "highest")
    )
    return summary.select(
        "region_id",
        "order_count",
        *(clamped[i].alias(name) for i, name in enumerate(quantiles))
    )
