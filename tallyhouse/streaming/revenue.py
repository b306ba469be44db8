"""Weekly revenue by region, from streams of order headers and lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import week_start
from tallyhouse.functions.numbers import round_to_cents
from tallyhouse.operators.lookups import semi_join, filter_by_key_ranges
from tallyhouse.operators.sets import union_by_name
from tallyhouse.reports.regions import line_totals, line_total_aggregates, with_region
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.table_store import Change, TableStore
from tallyhouse.streaming.sink import write_to_store
from tallyhouse.warehouse.tables import Tables

_TOTALS_SCHEMA = "line_count bigint, ordered bigint, amount decimal(38,4)"


class WeeklyRevenue:
    """Weekly revenue by region. A line is counted once its header is available, regardless of arrival order or delay.

    With unbounded lateness, a stream-stream join would keep every line in state forever. Instead, this stores one
    narrow row per header and buffers per-order line totals until the header arrives. Buffered totals need only the
    new headers, and a batch reads older headers only in the key ranges of its own unmatched lines.
    """

    _SCHEMAS = {
        "headers": "order_key bigint, region_id bigint, week_start date",
        "waiting": f"order_key bigint, {_TOTALS_SCHEMA}",
        "weeks": f"region_id bigint, week_start date, {_TOTALS_SCHEMA}",
    }

    def __init__(self, spark: SparkSession, root: str):
        self._store = TableStore(spark, root, self._SCHEMAS)

    def writer(
        self, orders: DataFrame, lines: DataFrame, tables: Tables
    ) -> DataStreamWriter:
        """Build a writer for the ``orders`` and ``lines`` streams. Resellers and regions come from ``tables``."""

        def merge_batch(txn: Change, batch_df: DataFrame) -> None:
            txn.merge_folders("headers", lambda headers: headers.orderBy("order_key"))
            stored_headers = txn.read("headers")
            is_line = F.isnotnull("line_key")
            new_headers = with_region(
                batch_df.filter(~is_line), tables
            ).sortWithinPartitions("order_key")
            new_headers = txn.append(
                "headers",
                new_headers.withColumn("week_start", week_start(F.col("order_date"))),
            )
            totals = materialize(line_totals(batch_df.filter(is_line)))
            unmatched = totals.join(new_headers, "order_key", "left_anti")
            prior_headers = semi_join(
                filter_by_key_ranges(stored_headers, unmatched, "order_key"),
                unmatched,
                ["order_key"],
            )
            pending_totals = union_by_name([txn.read("waiting"), totals])
            joined = materialize(
                pending_totals.join(
                    union_by_name([new_headers, prior_headers]), "order_key", "left"
                )
            )
            txn.replace("waiting", joined.filter(F.isnull("week_start")))
            weekly_totals = union_by_name(
                [txn.read("weeks"), joined.filter(F.isnotnull("week_start"))]
            )
            txn.replace(
                "weeks",
                weekly_totals.groupBy("region_id", "week_start").agg(
                    *line_total_aggregates()
                ),
            )

        return write_to_store(
            union_by_name([orders.drop("order_no"), lines.drop("product_key")]),
            self._store,
            merge_batch,
        )

    def read(self) -> DataFrame:
        return (
            self._store.read("weeks")
            .withColumn("revenue", round_to_cents(F.col("amount")))
            .drop("amount")
        )
