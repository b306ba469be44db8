"""Streams over the raw order feed: loading, line deduplication and data quality monitoring."""

from collections.abc import Iterator
from datetime import date, datetime
from operator import methodcaller

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.lookups import filter_by_key_ranges
from tallyhouse.quality.values import (
    cast_columns,
    violates_any,
    filter_by_value_rules,
    value_rules,
)
from tallyhouse.session import ROCKSDB_STATE_SETTINGS
from tallyhouse.specs import ORDER_FEED
from tallyhouse.storage.audit_log import AuditLog
from tallyhouse.storage.table_store import TableStore
from tallyhouse.streaming.sink import UpsertTable, for_each_new_batch, write_to_store
from tallyhouse.warehouse.batch import load_batch
from tallyhouse.warehouse.tables import Tables, Warehouse

DELIVERY_KEY = ("delivered_at", "source_file")

_COMPACTION_SORT_KEYS = {
    "orders": "order_no",
    "order_lines": "order_key",
    "rejected_rows": "load_no",
}


def build_order_load_writer(
    feed: DataFrame, warehouse: Warehouse, log_folder: str, run_date: date | None = None
) -> DataStreamWriter:
    """Build a writer that validates and loads a stream of complete deliveries arriving in order.

    The result is the same as loading each delivery separately, even if several share a micro-batch. Without
    ``run_date``, each batch is validated as of its processing date.

    Small folders are compacted as they accumulate, with headers sorted by order number. The check for previously
    loaded orders reads only that column, and only the key ranges present in the batch.
    """

    def process_batch(batch_df: DataFrame, progress: dict) -> None:
        _compact_small_folders(warehouse)
        now, tables = datetime.now(), warehouse.snapshot()
        orders = filter_by_key_ranges(
            tables["orders"], cast_columns(batch_df, ORDER_FEED), "order_no"
        )
        pruned_tables = Tables(
            warehouse.spark, lambda name: orders if name == "orders" else tables[name]
        )
        with AuditLog(
            warehouse.spark,
            log_folder,
            datetime.combine(run_date or now.date(), now.time()),
        ) as log:
            batch = {ORDER_FEED.name: batch_df}
            load_batch(
                warehouse,
                batch,
                log.at.date(),
                log,
                turn=DELIVERY_KEY,
                state=progress,
                stored=pruned_tables,
            )

    return for_each_new_batch(feed, warehouse.store, process_batch)


class DistinctLines:
    """An append-only table of valid, typed order lines, deduplicated across the whole stream.

    Duplicates can arrive arbitrarily late, so there is no watermark and state is never evicted. To keep the state
    off-heap, ``writer`` switches the session to the RocksDB state store.
    """

    _SCHEMA = (
        "order_no string, order_date date, reseller_id bigint, region_id string, product_id bigint, "
        "quantity decimal(18,4), unit_price decimal(18,4)"
    )

    def __init__(self, spark: SparkSession, root: str):
        self._store = TableStore(spark, root, {"lines": self._SCHEMA})

    def writer(self, feed: DataFrame, run_date: date) -> DataStreamWriter:
        for key, value in ROCKSDB_STATE_SETTINGS.items():
            feed.sparkSession.conf.set(key, value)
        valid_df = filter_by_value_rules(
            cast_columns(feed, ORDER_FEED), ORDER_FEED, run_date
        )
        pre_deduped = valid_df.select(*ORDER_FEED.columns).mapInArrow(
            _deduplicate_within_partition, self._SCHEMA
        )
        return write_to_store(
            pre_deduped.dropDuplicates(),
            self._store,
            lambda txn, df: txn.append("lines", df),
        )

    def read(self) -> DataFrame:
        return self._store.read("lines")


class ErrorRateMonitor:
    """The rate of invalid lines over four-week sliding windows of deliveries, starting every Monday.

    Each window needs only one row of state, so windows never expire and late rows are never dropped.
    """

    _SCHEMA = (
        "window_start date, row_count bigint, faulty_rows bigint, fault_rate double"
    )

    def __init__(self, spark: SparkSession, root: str):
        self._windows = UpsertTable(spark, root, self._SCHEMA, key="window_start")

    def writer(self, feed: DataFrame, run_date: date) -> DataStreamWriter:
        # Windows are aligned to 1970-01-01, a Thursday, so a four-day offset starts them on Monday.
        windows = (
            cast_columns(feed, ORDER_FEED)
            .select(
                "delivered_at",
                violates_any(value_rules(ORDER_FEED, run_date)).alias("is_faulty"),
            )
            .groupBy(F.window("delivered_at", "28 days", "7 days", startTime="4 days"))
            .agg(
                F.count("*").alias("row_count"),
                F.count_if("is_faulty").alias("faulty_rows"),
            )
            .withColumn("window_start", F.col("window.start").cast("date"))
            .withColumn("fault_rate", F.col("faulty_rows") / F.col("row_count"))
        )
        return self._windows.writer(windows)

    def read(self) -> DataFrame:
        return self._windows.read()


def _compact_small_folders(warehouse: Warehouse) -> None:
    txn = warehouse.store.begin()
    if any(
        [
            txn.merge_folders(table, methodcaller("orderBy", key))
            for table, key in _COMPACTION_SORT_KEYS.items()
        ]
    ):
        txn.commit()


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch. Streaming deduplication has no map-side step, so a hot key would cause skew."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
