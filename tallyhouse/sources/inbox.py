"""Ingest order files from the inbox. Source files are never moved or modified."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.csv_text import DEFAULT_DIALECT, Dialect
from tallyhouse.sources.folder import FILE_CHANGED, fetch, list_folder
from tallyhouse.sources.large_files import read_in_chunks
from tallyhouse.sources.order_files import OrderFiles, is_order_file, read_order_files
from tallyhouse.storage.scratch import materialize

BYTES_PER_TASK = 32 << 20


def read_inbox(
    spark: SparkSession,
    folder: str,
    consumed: DataFrame | None = None,
    listing: DataFrame | None = None,
    piece_bytes: int = BYTES_PER_TASK,
    dialect: Dialect = DEFAULT_DIALECT,
) -> OrderFiles:
    """Validate and read the ``.csv`` files in ``folder`` (or a ``listing`` of it), skipping those in ``consumed``.

    Small files are batched into tasks, and files larger than ``piece_bytes`` are split across tasks. Unreadable
    files get a status with the failure reason. Files that change size during the read are deferred to the next run.
    """
    listing = list_folder(spark, folder) if listing is None else listing
    pending_df = listing.filter(is_order_file(F.col("file_name")))
    if consumed is not None:
        pending_df = pending_df.join(consumed, listing.columns, "left_anti")
    pending_df = materialize(pending_df)

    size = F.col("size_bytes")
    total_bytes, has_large_files = pending_df.agg(
        F.zeroifnull(F.sum(size)), F.bool_or(size > piece_bytes)
    ).first()
    num_tasks = max(
        spark.sparkContext.defaultParallelism, total_bytes // BYTES_PER_TASK
    )

    small_files_df = pending_df.filter(size <= piece_bytes).withColumns(
        {"start": F.lit(0), "end": size}
    )
    files = read_order_files(fetch(small_files_df, folder, num_tasks), dialect=dialect)
    if has_large_files:
        fetch_from_folder = partial(fetch, folder=folder, tasks=num_tasks)
        large_files = read_in_chunks(
            pending_df.filter(size > piece_bytes),
            fetch_from_folder,
            piece_bytes,
            dialect,
        )
        files = OrderFiles(
            files.verdicts.unionByName(large_files.verdicts),
            files.rows.unionByName(large_files.rows),
        )
    return OrderFiles(
        files.verdicts.filter(~F.col("problem").eqNullSafe(FILE_CHANGED)), files.rows
    )
