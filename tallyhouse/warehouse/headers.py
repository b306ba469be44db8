"""Derivation of order headers from the line-level feed.

An order number with multiple dates or resellers gets multiple headers. All of its lines are assigned
to the header whose first occurrence is the latest.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookups import screen
from tallyhouse.specs import FEED_SORT_COLUMNS
from tallyhouse.storage.audit_log import to_audit_events


def derive_headers(lines_df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Return one row per order number, date and reseller, with its ``line_count`` and ``first_seen`` sort position.

    Taking the minimum of a struct requires a sort-based aggregation. To sort fewer rows, the lines are first
    pre-aggregated by taking the minimum of only the last sort column, which is numeric.
    """
    header_columns, (*source_columns, row_column) = [
        "order_no",
        "order_date",
        "reseller_id",
    ], sort_columns
    return (
        lines_df.groupBy(*header_columns, *source_columns, F.isnull(row_column))
        .agg(F.min(row_column).alias(row_column), F.count("*").alias("line_count"))
        .groupBy(*header_columns)
        .agg(
            F.min(F.struct(*sort_columns)).alias("first_seen"),
            F.sum("line_count").alias("line_count"),
        )
    )


def header_conflicts(lines_df: DataFrame) -> DataFrame:
    """Return each order number with multiple headers, its winning header and the number of reassigned lines.

    A cheap per-order aggregation prefilters the lines, so headers are derived only for orders that may conflict.
    """
    orders_df = lines_df.groupBy("order_no").agg(
        (
            _has_multiple_values("order_date") | _has_multiple_values("reseller_id")
        ).alias("disagrees")
    )
    candidates_df, _ = screen(lines_df, orders_df.filter("disagrees"), ["order_no"])
    return (
        derive_headers(candidates_df, FEED_SORT_COLUMNS)
        .groupBy("order_no")
        .agg(
            F.count("*").alias("header_count"),
            F.count_distinct("reseller_id").alias("reseller_count"),
            F.sum("line_count").alias("line_count"),
            F.max(
                F.struct("first_seen", "order_date", "reseller_id", "line_count")
            ).alias("winner"),
        )
        .filter(F.col("header_count") > 1)
        .withColumns(
            {
                "winning_date": F.col("winner.order_date"),
                "winning_reseller_id": F.col("winner.reseller_id"),
                "moved_lines": F.col("line_count") - F.col("winner.line_count"),
            }
        )
        .drop("winner")
    )


def conflict_events(headers_df: DataFrame) -> DataFrame:
    """Return an audit event for each order number with multiple stored headers."""
    orders_df = headers_df.groupBy("order_no").agg(
        F.count("*").alias("headers"), F.max("order_key").alias("winner")
    )
    message = F.format_string(
        "order %s has %d headers; its lines attach to key %d",
        "order_no",
        "headers",
        "winner",
    )
    return to_audit_events(
        orders_df.filter(F.col("headers") > 1),
        "conflicting_order_header",
        "orders",
        message,
    )


def _has_multiple_values(column: str) -> Column:
    """Check whether a group has multiple distinct values in ``column``, counting null as a value."""
    return (F.min(column) != F.max(column)) | (
        F.bool_or(F.isnull(column)) & F.min(column).isNotNull()
    )
