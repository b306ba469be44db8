"""Warehouse summary tables, maintained incrementally by merging each load instead of rescanning history."""

from abc import ABC, abstractmethod
from typing import ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import line_amount
from tallyhouse.operators.lookups import broadcast_if_small
from tallyhouse.operators.sets import union_by_name
from tallyhouse.reports.stock import movement_aggregates, product_totals
from tallyhouse.storage.table_store import Commit, TableStore
from tallyhouse.warehouse.tables import Tables, Warehouse, last_key


class Summary(ABC):
    """A summary table stored under ``root`` that tracks the last warehouse commit merged into it."""

    SCHEMA: ClassVar[str]

    def __init__(self, warehouse: Warehouse, root: str):
        self._warehouse = warehouse
        self._store = TableStore(warehouse.spark, root, {"summary": self.SCHEMA})

    def read(self) -> DataFrame:
        return self._store.read("summary")

    def refresh(self) -> Self:
        """Merge the loads committed since the last refresh. This is a no-op if there are none.

        An amendment deletes stored order lines, so it triggers a full rebuild of the summary.
        """
        transaction = self._store.begin()
        source = self._warehouse.store
        since = source.commit_at(transaction.base.state.get("merged", 0))
        until = source.head()
        if since.version < until.version:
            summary = transaction.read("summary")
            if since.version < until.state.get("last_amendment", 0):
                summary, since = summary.limit(0), Commit()
            transaction.replace("summary", self._merge(summary, since, until))
            transaction.commit(merged=until.version)
        return self

    @abstractmethod
    def _merge(self, summary: DataFrame, since: Commit, until: Commit) -> DataFrame:
        """Return the summary as of commit ``until``, given the summary as of commit ``since``."""


class StockSummary(Summary):
    """Incrementally maintained ``product_totals`` for the whole warehouse."""

    SCHEMA = "product_key bigint, produced bigint, ordered bigint"

    def _merge(self, summary: DataFrame, since: Commit, until: Commit) -> DataFrame:
        added_totals = product_totals(self._warehouse.added(since, until))
        return (
            union_by_name([summary, added_totals])
            .groupBy("product_key")
            .agg(*movement_aggregates())
        )


class RevenueSummary(Summary):
    """Revenue by region and month. ``action`` marks a row as inserted, updated or unchanged by the latest refresh.

    Order counts are additive across loads, because an order number is only ever loaded once.
    """

    SCHEMA = "region_id bigint, month_start date, revenue decimal(38,4), order_count bigint, action string"

    def _merge(self, summary: DataFrame, since: Commit, until: Commit) -> DataFrame:
        existing_rows = summary.withColumns(
            {"has_new": F.lit(False), "has_old": F.lit(True)}
        )
        action = (
            F.when(~F.bool_or("has_new"), "unchanged")
            .when(F.bool_or("has_old"), "updated")
            .otherwise("inserted")
        )
        return (
            union_by_name([existing_rows, self._revenue_added(since, until)])
            .groupBy("region_id", "month_start")
            .agg(
                F.sum("revenue").alias("revenue"),
                F.sum("order_count").alias("order_count"),
                action.alias("action"),
            )
        )

    def _revenue_added(self, since: Commit, until: Commit) -> DataFrame:
        """Aggregate the orders that qualify for the summary at ``until`` but did not at ``since``."""
        previous_snapshot = self._warehouse.snapshot(since)
        current_snapshot = self._warehouse.snapshot(until)
        added = self._warehouse.added(since, until)
        new_orders = added["orders"].join(
            _reseller_region_lookup(current_snapshot), "reseller_id"
        )
        # Also include existing orders that match a late-arriving reseller.
        newly_matched_orders = previous_snapshot["orders"].join(
            _reseller_region_lookup(added), "reseller_id"
        )
        month = month_start(F.col("order_date")).alias("month_start")
        headers = union_by_name([new_orders, newly_matched_orders]).select(
            "order_key", "order_no", "region_id", month
        )

        # Keys increase monotonically across loads, so this filter lets the scan skip files from earlier loads.
        lines = current_snapshot["order_lines"].filter(
            F.col("order_key") >= headers.agg(F.min("order_key")).first()[0]
        )
        previous_max_line_key = last_key(since, "order_lines")
        is_new = (
            F.lit(True)
            if previous_max_line_key is None
            else F.col("line_key") > previous_max_line_key
        )
        return (
            lines.groupBy("order_key", is_new.alias("is_new"))
            .agg(F.sum(line_amount()).alias("amount"))
            .join(headers, "order_key")
            .groupBy("region_id", "month_start")
            .agg(
                F.sum("amount").alias("revenue"),
                F.count_distinct("order_no").alias("order_count"),
                F.bool_or("is_new").alias("has_new"),
                F.bool_or(~F.col("is_new")).alias("has_old"),
            )
        )


def _reseller_region_lookup(tables: Tables) -> DataFrame:
    return broadcast_if_small(tables["resellers"].select("reseller_id", "region_id"))
