"""Upsert corrections to loaded orders, which a regular load would reject as replays."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import line_amount, round_quantity
from tallyhouse.operators.lookups import flag_matches, semi_join, skew_join, screen
from tallyhouse.operators.ordered import add_row_numbers
from tallyhouse.quality.outcomes import rejected_rows
from tallyhouse.quality.validation import KEPT, UNKNOWN_REFERENCE, filter_valid_rows
from tallyhouse.quality.values import CONSTRAINT_VIOLATION, filter_by_value_rules
from tallyhouse.specs import FEED_SORT_COLUMNS, MAX_QUANTITY, ORDER_FEED
from tallyhouse.storage.scratch import materialize
from tallyhouse.warehouse.tables import (
    Tables,
    Warehouse,
    advance_high_water_marks,
    collect_table_stats,
    next_key,
)

_ITEM_KEY = ["order_no", "product_key"]
_VALUE_COLUMNS = ["quantity", "unit_price"]
_AMENDMENT_COLUMNS = [
    *FEED_SORT_COLUMNS,
    "delivered_at",
    "order_no",
    "product_id",
    *_VALUE_COLUMNS,
]


def amend_orders(
    warehouse: Warehouse, typed_feed: DataFrame, run_date: date
) -> DataFrame:
    """Upsert the lines of loaded orders from the latest delivery for each order number and product.

    Lines are ``added`` if the order lacks the product, ``unchanged`` if all incoming lines are already stored, and
    ``replaced`` otherwise. New lines reference the order number's latest header, old lines move to ``replaced_lines``,
    and rows that cannot be stored go to ``rejected_rows``. The operation is idempotent: a rerun commits nothing.
    Return each order number and product with its ``action`` and totals.
    """
    txn = warehouse.store.begin()
    snapshot = warehouse.snapshot(txn.base)
    load_no = F.lit(txn.base.version + 1)
    validated = materialize(_validate_amendments(typed_feed, snapshot, run_date))
    incoming = materialize(_latest_delivered_lines(filter_valid_rows(validated)))
    stored = materialize(_stored_lines(snapshot, incoming))
    actions = materialize(_classify_changes(incoming, stored))

    rejects = rejected_rows({ORDER_FEED.name: validated}).withColumn(
        "table_name", F.lit("amendments")
    )
    rejects = rejects.join(snapshot["rejected_rows"], rejects.columns, "left_anti")
    changed = actions.filter(F.col("action") != "unchanged")
    state = {}
    if not changed.isEmpty():
        old_lines = txn.append(
            "replaced_lines",
            semi_join(stored, changed, _ITEM_KEY).withColumn("load_no", load_no),
        )
        candidates, unaffected = screen(
            snapshot["order_lines"], old_lines, ["line_key"]
        )
        txn.replace(
            "order_lines",
            unaffected.unionByName(candidates.join(old_lines, "line_key", "left_anti")),
        )
        first_key = next_key(txn.base, "order_lines")
        new_lines = add_row_numbers(
            semi_join(incoming, changed, _ITEM_KEY),
            [*_ITEM_KEY, *_VALUE_COLUMNS],
            "line_key",
            first_key,
        )
        state = advance_high_water_marks(
            txn.base,
            collect_table_stats({"order_lines": txn.append("order_lines", new_lines)}),
        )
        state |= dict.fromkeys(("last_load", "last_amendment"), txn.base.version + 1)
    if state or not rejects.isEmpty():
        txn.append("rejected_rows", rejects.withColumn("load_no", load_no))
        txn.commit(**state)

    totals = (
        _stored_lines(warehouse.snapshot(), incoming)
        .groupBy(*_ITEM_KEY)
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("ordered"),
            F.sum(line_amount()).cast("decimal(38,4)").alias("amount"),
        )
    )
    return actions.join(totals, _ITEM_KEY).drop("product_key")


def _validate_amendments(
    typed_feed: DataFrame, tables: Tables, run_date: date
) -> DataFrame:
    """Return the feed rows for loaded orders that pass the value rules, with surrogate keys and an ``outcome``."""
    valid_df = materialize(
        filter_by_value_rules(typed_feed, ORDER_FEED, run_date).select(
            *_AMENDMENT_COLUMNS
        ),
        compact=True,
    )
    matched_orders = materialize(
        semi_join(
            tables["orders"].select("order_no", "order_key"), valid_df, ["order_no"]
        )
    )
    latest_headers = matched_orders.groupBy("order_no").agg(
        F.max("order_key").alias("order_key")
    )
    df = skew_join(
        screen(valid_df, matched_orders, ["order_no"])[0], latest_headers, ["order_no"]
    )
    products = (
        tables["products"]
        .groupBy("product_id")
        .agg(F.max("product_key").alias("product_key"))
    )
    df = skew_join(df, products, ["product_id"], "left").withColumn(
        "quantity", round_quantity(F.col("quantity"))
    )
    unknown_product = F.isnull("product_key")
    exceeds_max = F.col("quantity") > MAX_QUANTITY
    outcome = (
        F.when(unknown_product, UNKNOWN_REFERENCE)
        .when(exceeds_max, CONSTRAINT_VIOLATION)
        .otherwise(KEPT)
    )
    fault_column = F.when(unknown_product, "product_id").when(exceeds_max, "quantity")
    return df.withColumns({"outcome": outcome, "fault_column": fault_column})


def _latest_delivered_lines(df: DataFrame) -> DataFrame:
    df = df.withColumn("delivery", F.struct("delivered_at", "source_file"))
    latest = df.groupBy(*_ITEM_KEY).agg(F.max("delivery").alias("delivery"))
    latest_lines = skew_join(df, latest, latest.columns).withColumn(
        "quantity", F.col("quantity").cast("int")
    )
    return latest_lines.select(
        *_ITEM_KEY, *_VALUE_COLUMNS, "product_id", "order_key"
    ).distinct()


def _stored_lines(tables: Tables, incoming: DataFrame) -> DataFrame:
    """Return the stored lines for the incoming items. Few orders are amended, so history is filtered before joining."""
    orders, _ = screen(
        tables["orders"].select("order_key", "order_no"), incoming, ["order_no"]
    )
    headers = materialize(semi_join(orders, incoming, ["order_no"]))
    lines, _ = screen(tables["order_lines"], headers, ["order_key"])
    return semi_join(lines.join(headers, "order_key"), incoming, _ITEM_KEY)


def _classify_changes(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    flagged = flag_matches(incoming, stored, [*_ITEM_KEY, *_VALUE_COLUMNS], "is_stored")
    items = flagged.groupBy(*_ITEM_KEY, "product_id").agg(
        F.bool_and("is_stored").alias("all_stored")
    )
    stored_totals = stored.groupBy(*_ITEM_KEY).agg(F.sum("quantity").alias("held"))
    action = (
        F.when(F.isnull("held"), "added")
        .when(F.col("all_stored"), "unchanged")
        .otherwise("replaced")
    )
    ordered_before = F.zeroifnull("held").alias("ordered_before")
    return items.join(stored_totals, _ITEM_KEY, "left").select(
        *_ITEM_KEY, "product_id", action.alias("action"), ordered_before
    )
