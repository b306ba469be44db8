"""Transformation of valid input rows into warehouse rows, appended in one atomic commit."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import round_quantity
from tallyhouse.operators.lookups import skew_join
from tallyhouse.operators.ordered import add_row_numbers, add_row_numbers_by_block
from tallyhouse.session import run_concurrently
from tallyhouse.specs import FEED_SORT_COLUMNS, ORDER_FEED
from tallyhouse.storage.scratch import materialize
from tallyhouse.warehouse.order_keys import assign_order_keys
from tallyhouse.warehouse.tables import (
    PRIMARY_KEYS,
    SCHEMAS,
    Warehouse,
    advance_high_water_marks,
    collect_table_stats,
    next_key,
)

# Parent tables load first. Tables within a stage do not depend on each other.
_MASTER_LOAD_STAGES = (("regions", "products"), ("resellers", "production"))

# Sorting files by these columns lets date filters skip row groups and keeps each order's lines together.
_FILE_SORT_KEYS = {
    "production": "production_date",
    "orders": "order_date",
    "order_lines": "order_key",
}

# At most about 200 MB of (id, key) pairs. Broadcasting them is far cheaper than shuffling the order lines.
_MAX_BROADCAST_KEYS = 4_000_000


class Load:
    """An in-progress load. Its rows stay invisible to readers, and high-water marks unchanged, until ``commit``.

    ``on_written`` is called with the name of each warehouse table once its rows are written.
    """

    def __init__(
        self, warehouse: Warehouse, on_written: Callable[[str], None] | None = None
    ):
        self._spark = warehouse.spark
        self._change = warehouse.store.begin()
        self._on_written = on_written
        self.appended: dict[str, DataFrame] = {}

    def add_rows(
        self,
        valid_dfs: Mapping[str, DataFrame],
        sort_columns: Sequence[str] = FEED_SORT_COLUMNS,
    ) -> None:
        """Write the valid rows of each input table.

        Surrogate keys continue from earlier loads without gaps. Products are numbered by id, and order headers
        and lines by ``sort_columns``, so key assignment is deterministic.
        """
        tasks = {"master": partial(self._add_master, valid_dfs)}
        if ORDER_FEED.name in valid_dfs:
            tasks["feed"] = partial(
                self._keyed_orders, valid_dfs[ORDER_FEED.name], sort_columns
            )
        results = run_concurrently(self._spark, tasks)
        if "feed" in results:
            headers_df, lines_df = results["feed"]
            self._write("orders", headers_df)
            self._write("order_lines", self._with_product_key(lines_df))

    def record(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to a metadata table, setting ``load_no`` if it has that column. Return the rows as stored."""
        return self._change.append(
            table, df.withColumn("load_no", F.lit(self._change.base.version + 1))
        )

    def commit(self, **state: Any) -> dict[str, int]:
        """Commit the load with the new high-water marks and ``state``. Return the number of rows added per table."""
        stats = collect_table_stats(self.appended)
        if stats:
            state["last_load"] = self._change.base.version + 1
        self._change.commit(
            **advance_high_water_marks(self._change.base, stats), **state
        )
        return {name: stats[name].row_count for name in SCHEMAS if name in stats}

    def _add_master(self, valid_dfs: Mapping[str, DataFrame]) -> None:
        def load_table(table: str) -> None:
            df = valid_dfs[table]
            if table == "products":
                df = self._with_new_keys(table, df, ["product_id"])
            elif table == "production":
                df = self._with_product_key(_round_quantities(df))
            self._write(table, df)

        for stage in _MASTER_LOAD_STAGES:
            run_concurrently(
                self._spark,
                {
                    table: partial(load_table, table)
                    for table in stage
                    if table in valid_dfs
                },
            )

    def _keyed_orders(
        self, feed_df: DataFrame, sort_columns: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the order headers and lines of ``feed_df`` with their surrogate keys assigned."""
        feed_df = _round_quantities(feed_df.select(*sort_columns, *ORDER_FEED.required))
        numbered_df = add_row_numbers_by_block(
            feed_df,
            sort_columns,
            "line_key",
            next_key(self._change.base, "order_lines"),
        )
        lines_df = materialize(
            numbered_df.select("line_key", *ORDER_FEED.required), compact=True
        )
        # Lines of previously loaded orders were rejected, so only this load's headers can match.
        return assign_order_keys(lines_df, next_key(self._change.base, "orders"))

    def _with_new_keys(
        self, table: str, df: DataFrame, sort_columns: Sequence[str]
    ) -> DataFrame:
        return add_row_numbers(
            df,
            sort_columns,
            PRIMARY_KEYS[table],
            start=next_key(self._change.base, table),
        )

    def _with_product_key(self, df: DataFrame) -> DataFrame:
        products_df = self._change.read("products")
        return _with_parent_key(
            df,
            products_df,
            "product_id",
            "product_key",
            products_df.count() <= _MAX_BROADCAST_KEYS,
        )

    def _write(self, table: str, df: DataFrame) -> None:
        df = df.sortWithinPartitions(_FILE_SORT_KEYS.get(table, PRIMARY_KEYS[table]))
        self.appended[table] = self._change.append(table, df)
        if self._on_written:
            self._on_written(table)


def _round_quantities(df: DataFrame) -> DataFrame:
    """Round quantities. Apply this before any shuffle, as small integers compress better than decimals."""
    return df.withColumn("quantity", round_quantity(F.col("quantity")))


def _with_parent_key(
    df: DataFrame,
    parent_df: DataFrame,
    join_key: str,
    surrogate_key: str,
    broadcast: bool = False,
) -> DataFrame:
    """Look up the parent's surrogate key, taking the highest per ``join_key`` to avoid join fan-out."""
    lookup_df = parent_df.groupBy(join_key).agg(
        F.max(surrogate_key).alias(surrogate_key)
    )
    return (
        df.join(F.broadcast(lookup_df), join_key)
        if broadcast
        else skew_join(df, lookup_df, [join_key])
    )
