"""Read order files that are too large for one task in chunks, with the same result as a whole-file read.

Each file is validated from a scan of its chunks and from its header, which is also read in chunks, so an invalid file
is never loaded whole. A valid file is split at record boundaries, and each split is parsed with the header prepended.
"""

from collections.abc import Callable
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.csv_text import Dialect, split_fields
from tallyhouse.sources.folder import FILE_CHANGED, LISTING_SCHEMA, read_range
from tallyhouse.sources.headers import resolve_headers
from tallyhouse.sources.order_files import (
    FILE_READ,
    FILE_STATUS_COLUMNS,
    OrderFiles,
    read_order_files,
    with_file_status,
)
from tallyhouse.sources.piece_scan import (
    LAYOUT_SCHEMA,
    SCAN_SCHEMA,
    build_file_layout,
    scan_piece,
)
from tallyhouse.specs import ORDER_FEED
from tallyhouse.storage.scratch import materialize

type Fetch = Callable[..., DataFrame]

_MAX_HEADER_NAME_LENGTH = 4096


def read_in_chunks(
    listing_df: DataFrame, fetch: Fetch, piece_bytes: int, dialect: Dialect
) -> OrderFiles:
    """Validate and read the listed files in chunks of about ``piece_bytes``. ``fetch`` is bound to their folder."""
    layouts_df = _compute_file_layouts(listing_df, fetch, piece_bytes, dialect)
    files_df = layouts_df.join(
        _validate_headers(layouts_df, fetch, piece_bytes, dialect), "file_name", "left"
    )
    files_df = materialize(
        files_df.withColumn("problem", F.coalesce("problem", "failure")).drop("failure")
    )
    valid_df = with_file_status(files_df.withColumn("data_rows", F.lit(0))).where(
        F.col("verdict") == FILE_READ
    )
    splits = read_order_files(
        fetch(_explode_byte_ranges(valid_df, "parts"), read=_read_range_with_header),
        ["start"],
        dialect,
    )

    by_file = splits.verdicts.groupBy("file_name")
    totals_df = by_file.agg(
        F.sum("data_rows").alias("rows"),
        _highest_priority_failure("problem").alias("failure"),
    )
    final_cols = {
        "problem": F.coalesce("problem", "failure"),
        "data_rows": F.zeroifnull("rows"),
    }
    status_df = with_file_status(
        files_df.join(totals_df, "file_name", "left").withColumns(final_cols)
    ).select(*FILE_STATUS_COLUMNS)

    preceding_splits = (
        Window.partitionBy("file_name")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = splits.verdicts.join(
        status_df.where(F.col("verdict") == FILE_READ), "file_name", "left_semi"
    ).select(
        F.col("file_name").alias("source_file"),
        "start",
        F.zeroifnull(F.sum("data_rows").over(preceding_splits)).alias("before"),
    )
    rows_df = splits.rows.join(offsets_df, ["source_file", "start"])
    return OrderFiles(
        status_df,
        rows_df.withColumn("source_row", F.expr("before + source_row")).drop(
            "start", "before"
        ),
    )


def _compute_file_layouts(
    listing_df: DataFrame, fetch: Fetch, piece_bytes: int, dialect: Dialect
) -> DataFrame:
    """Return each file with its ``LAYOUT_SCHEMA`` columns. Only a small summary of each chunk is shuffled."""
    output_schema = StructType.fromDDL(f"{LISTING_SCHEMA}, {LAYOUT_SCHEMA}")
    arrow_schema = to_arrow_schema(output_schema)

    def merge_scans(table: pa.Table) -> pa.Table:
        chunks = table.sort_by("start").to_pylist()
        if failures := {chunk["failure"] for chunk in chunks} - {None}:
            layout = {
                "problem": FILE_CHANGED if FILE_CHANGED in failures else max(failures)
            }
        else:
            layout = build_file_layout(
                [chunk["content"] for chunk in chunks], chunks[0]["size_bytes"]
            )
        return pa.Table.from_pylist([chunks[0] | layout], arrow_schema)

    start, size = F.col("start"), F.col("size_bytes")
    chunks_df = listing_df.withColumn(
        "start", F.explode(F.sequence(F.lit(0), size - 1, F.lit(piece_bytes)))
    )
    chunks_df = chunks_df.withColumn("end", F.least(start + piece_bytes, size))
    scans_df = fetch(chunks_df, read=partial(scan_piece, dialect), returns=SCAN_SCHEMA)
    return materialize(
        scans_df.groupBy("file_name").applyInArrow(merge_scans, output_schema)
    )


def _validate_headers(
    layouts_df: DataFrame, fetch: Fetch, piece_bytes: int, dialect: Dialect
) -> DataFrame:
    """Check each header for ``ambiguous`` and ``missing`` columns. A file with no LF is treated as one header line.

    An oversized byte range holds a single overlong name. It cannot match a column, so it is not fetched.
    """
    ranges_df = _explode_byte_ranges(layouts_df, "names")
    is_oversized = F.col("end") - F.col("start") > max(
        2 * piece_bytes, _MAX_HEADER_NAME_LENGTH
    )
    fetched_df = fetch(
        ranges_df.withColumn("endless", is_oversized).withColumn(
            "end", F.expr("if(endless, start, end)")
        )
    )
    text = F.when(
        ~F.col("endless"),
        F.regexp_replace(dialect.decode(F.col("content")), r"\r?\n\z", ""),
    )
    names_df = fetched_df.withColumn(
        "name", F.explode_outer(resolve_headers(split_fields(text, dialect.separator)))
    )
    counts_df = names_df.groupBy("file_name", "name").agg(
        F.count("name").alias("times"),
        _highest_priority_failure("failure").alias("failure"),
    )
    required_present = F.collect_set(
        F.when(F.col("name").isin(ORDER_FEED.required), F.col("name"))
    )
    return counts_df.groupBy("file_name").agg(
        (F.max("times") > 1).alias("ambiguous"),
        F.array_except(F.lit(ORDER_FEED.required), required_present).alias("missing"),
        _highest_priority_failure("failure").alias("failure"),
    )


def _explode_byte_ranges(layouts_df: DataFrame, ranges_col: str) -> DataFrame:
    ranges_df = layouts_df.select(
        "file_name",
        "delivered_at",
        "size_bytes",
        "header_end",
        F.explode(ranges_col).alias("range"),
    )
    return ranges_df.withColumns(
        {"start": F.col("range")[0], "end": F.col("range")[1]}
    ).drop("range")


def _read_range_with_header(file: BinaryIO, row: dict) -> bytes:
    return read_range(file, {"start": 0, "end": row["header_end"]}) + read_range(
        file, row
    )


def _highest_priority_failure(failure_col: str) -> Column:
    return F.when(
        F.bool_or(F.col(failure_col) == FILE_CHANGED), FILE_CHANGED
    ).otherwise(F.max(failure_col))
