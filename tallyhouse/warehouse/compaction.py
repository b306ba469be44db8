"""Compaction of the small files written by incremental loads into larger files partitioned by month."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.storage import files
from tallyhouse.storage.table_store import Change, partition_of
from tallyhouse.warehouse.tables import PRIMARY_KEYS, Tables, Warehouse

DATED_TABLES = ("production", "orders", "order_lines")


def compact_by_month(warehouse: Warehouse, target_bytes: int = 128 << 20) -> list[str]:
    """Merge data loaded since the last compaction into monthly partitions, in files of about ``target_bytes``.

    Other partitions are left untouched. The new files replace the old ones in a single commit, after their checksums
    are verified. Return the names of the rewritten tables, or an empty list if there is nothing new to compact.
    """
    transaction = warehouse.store.begin()
    compacted_tables = [
        table
        for table in DATED_TABLES
        if _compact_table(warehouse, transaction, table, target_bytes)
    ]
    if compacted_tables:
        transaction.commit()
    return compacted_tables


def monthly_files(tables: Tables, table: str) -> DataFrame:
    """Return a table's ``row_count``, total ``quantity`` (if applicable) and number of ``files`` per ``month``."""
    df = _with_day_and_month(
        tables[table].withColumn("file", F.input_file_name()), table, tables
    )
    quantity = (
        F.sum("quantity") if "quantity" in df.columns else F.lit(None).cast("bigint")
    )
    return df.groupBy(F.lit(table).alias("table_name"), "month").agg(
        F.count("*").alias("row_count"),
        quantity.alias("quantity"),
        F.count_distinct("file").alias("files"),
    )


def _compact_table(
    warehouse: Warehouse, transaction: Change, table: str, target_bytes: int
) -> bool:
    store = warehouse.store
    tables = warehouse.snapshot(transaction.base)
    folders = transaction.base.folders.get(table, [])
    unpartitioned = [folder for folder in folders if partition_of(folder) is None]
    if not unpartitioned:
        return False
    months = {
        row.month
        for row in _with_day_and_month(store.scan(table, unpartitioned), table, tables)
        .select("month")
        .distinct()
        .collect()
    }
    old_folders = [
        *unpartitioned,
        *(folder for folder in folders if partition_of(folder) in months),
    ]
    total_bytes = sum(
        files.total_bytes(store.spark, store.locate(folder)) for folder in old_folders
    )
    sort_columns = ("month", "day", PRIMARY_KEYS[table])
    rows = _with_day_and_month(
        store.scan(table, old_folders), table, tables
    ).repartitionByRange(max(ceil(total_bytes / target_bytes), 1), *sort_columns)
    new_folders = transaction.rewrite(
        table, old_folders, rows, partition_by="month", order=sort_columns[1:]
    )
    if _checksum(store.scan(table, new_folders)) != _checksum(
        store.scan(table, old_folders)
    ):
        raise RuntimeError(
            f"the rewritten rows of {table} differ from the stored ones; nothing was replaced"
        )
    return True


def _with_day_and_month(rows: DataFrame, table: str, tables: Tables) -> DataFrame:
    """Add ``day`` and ``month`` columns. Order lines use their header's date; orphaned lines get the month "none"."""
    if table == "order_lines":
        rows = rows.join(
            tables["orders"].select("order_key", "order_date"), "order_key", "left"
        )
    day = F.col("production_date" if table == "production" else "order_date")
    return rows.withColumns(
        {"day": day, "month": F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("none"))}
    )


def _checksum(rows: DataFrame) -> Sequence:
    """Return the row count and the sum of row hashes, both independent of row order and file layout."""
    return rows.agg(
        F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    ).first()
