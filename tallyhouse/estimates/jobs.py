"""Jobs that compute approximate statistics for the feed and warehouse in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.estimates.bloom import BloomTable
from tallyhouse.estimates.feed import find_hot_keys, profile_by_month
from tallyhouse.estimates.orders import (
    estimate_counts,
    order_sketches,
    estimate_value_quantiles,
)
from tallyhouse.reports.regions import regional_orders
from tallyhouse.specs import ORDER_FEED, FieldKind
from tallyhouse.storage.scratch import write_table
from tallyhouse.workspace import Workspace


def approx_order_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store sketches per region and month, and use them to estimate distinct orders and resellers with subtotals."""
    workspace = Workspace(spark, data_dir, output)
    return estimate_counts(
        write_table(
            order_sketches(regional_orders(workspace.tables)),
            f"{workspace.output}/order_sketches",
        )
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 order values for each region."""
    return estimate_value_quantiles(
        regional_orders(Workspace(spark, data_dir).tables),
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
    )


def approx_feed_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find hot reseller and product keys in the feed that would cause join skew."""
    return find_hot_keys(
        Workspace(spark, data_dir).typed_feed(),
        ORDER_FEED.of_kind(FieldKind.ID),
        min_share,
    )


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw feed column by delivery month to detect upstream data drift."""
    return profile_by_month(Workspace(spark, data_dir).raw_feed(), ORDER_FEED.columns)


def approx_loaded_order_screen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check incoming order numbers against a stored Bloom filter of loaded orders to reduce exact lookups."""
    workspace = Workspace(spark, data_dir, output)
    bloom_filter = BloomTable(spark, f"{workspace.output}/loaded_orders")
    bloom_filter.build(workspace.tables["orders"], "order_no")
    return bloom_filter.screen(
        workspace.typed_feed().select("order_no").dropna().distinct(),
        "order_no",
        "maybe_loaded",
    )
