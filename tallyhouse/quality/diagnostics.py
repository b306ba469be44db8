"""Data quality reports that show resellers and data stewards what to fix, built from typed or validated feeds."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import week_start
from tallyhouse.functions.numbers import parse_id, round_to_cents, round_quantity
from tallyhouse.operators.lookups import flag_matches, semi_join, skew_join, screen
from tallyhouse.operators.medians import middle_values
from tallyhouse.operators.sets import union_by_name
from tallyhouse.quality.validation import (
    ALREADY_LOADED,
    DUPLICATE_ROW,
    KEPT,
    UNKNOWN_REFERENCE,
)
from tallyhouse.quality.values import violates_any, filter_by_value_rules, value_rules
from tallyhouse.specs import FEED_SORT_COLUMNS, ORDER_FEED
from tallyhouse.storage.scratch import materialize
from tallyhouse.warehouse.tables import Tables


def find_blocking_ids(
    validated_feed: DataFrame, source_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the unresolved foreign keys, with the number of lines, orders and files each one affects.

    ``source_tables`` maps each ID column to its source table. An ID flagged ``in_source`` exists there but was
    rejected or never loaded; any other ID is an error by the sender.
    """
    fault_column = F.col("fault_column")
    unknown_id = F.coalesce(
        *(F.when(fault_column == name, F.col(name)) for name in source_tables)
    )
    blocking_ids = (
        validated_feed.filter(F.col("outcome") == UNKNOWN_REFERENCE)
        .groupBy(fault_column.alias("unknown_column"), unknown_id.alias("unknown_id"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_no").alias("order_count"),
            F.count_distinct("source_file").alias("file_count"),
            F.min("delivered_at").cast("date").alias("first_delivered"),
        )
    )
    source_ids = union_by_name(
        df.select(F.lit(name).alias("unknown_column"), F.col(name).alias("unknown_id"))
        for name, df in source_tables.items()
    )
    return flag_matches(
        blocking_ids, source_ids, ["unknown_column", "unknown_id"], "in_source"
    )


def find_partial_orders(validated_feed: DataFrame) -> DataFrame:
    """Return orders with both valid and invalid lines. Once such an order is loaded, corrections are rejected.

    An invalid line is unreplaced unless the order has a valid line for the same product. A Bloom filter
    prunes orders with no invalid lines before any line is shuffled.
    """
    is_valid = F.col("outcome") == KEPT
    lines = validated_feed.filter(
        F.col("order_no").isNotNull()
        & ~F.col("outcome").isin(ALREADY_LOADED, DUPLICATE_ROW)
    )
    candidates, _ = screen(lines, lines.filter(~is_valid), ["order_no"])
    product_totals = candidates.groupBy("order_no", "product_id").agg(
        F.count_if(is_valid).alias("kept"),
        F.count_if(~is_valid).alias("faulty"),
        F.sum(
            F.when(is_valid, round_quantity(F.col("quantity")) * F.col("unit_price"))
        ).alias("amount"),
    )
    return (
        product_totals.groupBy("order_no")
        .agg(
            F.sum("kept").alias("kept_lines"),
            F.sum("faulty").alias("faulty_lines"),
            F.sum(F.when(F.col("kept") == 0, F.col("faulty")).otherwise(0)).alias(
                "unreplaced_lines"
            ),
            round_to_cents(F.sum("amount")).alias("kept_amount"),
        )
        .filter((F.col("kept_lines") > 0) & (F.col("faulty_lines") > 0))
    )


def classify_late_lines(
    typed_feed: DataFrame, tables: Tables, run_date: date
) -> DataFrame:
    """Classify valid late-arriving lines of already loaded orders to show what is lost by rejecting them.

    A ``replay`` matches a stored line, so nothing is lost. An ``amended`` line changes the quantity or price
    of a product on the stored order, and an ``added`` line has a product that is not on that order.
    """
    valid_lines = filter_by_value_rules(typed_feed, ORDER_FEED, run_date)
    late_lines = materialize(
        semi_join(valid_lines, tables["orders"], ["order_no"]).select(
            *FEED_SORT_COLUMNS,
            "order_no",
            "product_id",
            round_quantity(F.col("quantity")).alias("quantity"),
            "unit_price"
        )
    )
    resent_orders = semi_join(tables["orders"], late_lines, ["order_no"])
    stored_lines = materialize(
        tables["order_lines"]
        .join(resent_orders, "order_key")
        .join(tables["products"], "product_key")
        .select(
            "order_no", "product_id", F.col("quantity").cast("bigint"), "unit_price"
        )
    )
    flagged = flag_matches(
        late_lines, stored_lines, ["order_no", "product_id"], "same_product"
    )
    flagged = flag_matches(flagged, stored_lines, stored_lines.columns, "same_line")
    status = (
        F.when(F.col("same_line"), "replay")
        .when(F.col("same_product"), "amended")
        .otherwise("added")
    )
    return flagged.select(*FEED_SORT_COLUMNS, "order_no", status.alias("status"))


def reseller_scorecard(
    typed_feed: DataFrame, resellers: DataFrame, run_date: date
) -> DataFrame:
    """Report volume, invalid rows, region mismatches and median delivery delay for each reseller ID in the feed.

    The delay is computed over valid rows only. Reported regions cannot be checked for an unknown reseller.
    """
    is_invalid = violates_any(value_rules(ORDER_FEED, run_date))
    delay = F.when(
        ~is_invalid, F.datediff(F.col("delivered_at").cast("date"), "order_date")
    )
    counts = materialize(
        typed_feed.groupBy(
            "reseller_id",
            "source_file",
            F.col("region_id").alias("claim"),
            delay.alias("delay"),
        ).agg(F.count("*").alias("rows"))
    ).filter(F.col("reseller_id").isNotNull())

    reported_region = F.col("claim")
    row_count = F.col("rows")
    is_region_mismatch = reported_region.isNotNull() & ~parse_id(
        reported_region
    ).eqNullSafe(F.col("region_id"))
    totals = (
        skew_join(counts, resellers, ["reseller_id"], "left")
        .groupBy("reseller_id")
        .agg(
            F.count_distinct("source_file").alias("file_count"),
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(F.isnull("delay"), row_count).otherwise(0)).alias(
                "faulty_rows"
            ),
            F.sum(
                F.when(
                    F.isnotnull("region_id"),
                    F.when(is_region_mismatch, row_count).otherwise(0),
                )
            ).alias("wrong_region_rows"),
        )
    )
    medians = middle_values(counts, ["reseller_id"], "delay", weight=row_count).select(
        "reseller_id",
        ((F.col("lower_middle") + F.col("upper_middle")) / 2).alias(
            "median_delay_days"
        ),
    )
    return totals.join(medians, "reseller_id", "left")


def find_delivery_gaps(typed_feed: DataFrame, resellers: DataFrame) -> DataFrame:
    """Find runs of weeks with no delivery, from each known reseller's first delivery to the feed's last week."""
    last_week = typed_feed.agg(week_start(F.max("delivered_at"))).scalar()
    delivery_weeks = (
        typed_feed.select(
            "reseller_id", week_start(F.col("delivered_at")).alias("week")
        )
        .distinct()
        .withColumn(
            "next_week",
            F.lead("week").over(Window.partitionBy("reseller_id").orderBy("week")),
        )
        .join(resellers.select("reseller_id"), "reseller_id")
    )
    gap_end = F.coalesce("next_week", F.date_add(last_week, 7))
    return delivery_weeks.select(
        "reseller_id",
        F.date_add("week", 7).alias("first_week"),
        (F.datediff(gap_end, "week") / 7 - 1).cast("int").alias("weeks_missed"),
        F.isnull("next_week").alias("is_ongoing"),
    ).filter(F.col("weeks_missed") > 0)
