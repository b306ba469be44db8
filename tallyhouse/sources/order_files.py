"""Parse and validate order files, using each file's own header.

Input is a DataFrame of ``file_name``, ``delivered_at`` and ``content``; files fetched from a folder also include
their listed ``size_bytes`` and any ``failure``. Headers are treated as data, so a single shuffle-free plan handles
any number of column layouts, and a malformed file only affects its own row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.csv_text import (
    DEFAULT_DIALECT,
    Dialect,
    split_fields,
    split_records,
)
from tallyhouse.sources.headers import resolve_headers
from tallyhouse.specs import ORDER_FEED
from tallyhouse.storage.audit_log import to_audit_events
from tallyhouse.storage.scratch import materialize

FILE_READ = "file_read"
IGNORED = "ignored"
UNREADABLE = "file_unreadable"
AMBIGUOUS_COLUMNS = "ambiguous_columns"
MISSING_COLUMNS = "missing_columns"

# Parse errors that make a file unreadable, in the order they are checked.
NOT_TEXT = "not UTF-8 text"
UNCLOSED_QUOTE = "a quote is never closed"
NO_HEADER = "no header"
TOO_MANY_FIELDS = "a record has more fields than the header"
PARSE_ERRORS = (NOT_TEXT, UNCLOSED_QUOTE, NO_HEADER, TOO_MANY_FIELDS)

FILE_STATUS_SCHEMA = (
    "file_name string, delivered_at timestamp_ntz, size_bytes bigint, "
    "verdict string, data_rows bigint, missing_names string, problem string"
)
ROW_SCHEMA = (
    "source_file string, source_row bigint, delivered_at timestamp_ntz, "
    + "".join(f"{name} string, " for name in ORDER_FEED.columns)
    + "extras array<struct<name: string, value: string>>"
)
FILE_STATUS_COLUMNS = [column.split()[0] for column in FILE_STATUS_SCHEMA.split(", ")]


@dataclass(frozen=True)
class OrderFiles:
    """One status row per file in ``verdicts``, and the raw ``rows`` of the files that were read successfully."""

    verdicts: DataFrame
    rows: DataFrame


def is_order_file(file_name: Column) -> Column:
    return file_name.rlike(r"(?i)\.csv\z")


def parse_files(
    files_df: DataFrame,
    passthrough_cols: Sequence[str] = (),
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Parse and validate each file, returning ``FILE_STATUS_SCHEMA`` plus ``raw_header``, ``header`` and ``records``.

    Input columns named in ``passthrough_cols`` are preserved.
    """
    if "failure" not in files_df.columns:
        files_df = files_df.withColumns(
            {"size_bytes": F.length("content").cast("bigint"), "failure": F.lit(None)}
        )
    header = F.col("header")
    records = F.col("records")
    separator = dialect.separator
    parsed_df = (
        files_df.withColumn("text", dialect.decode(F.col("content")))
        .withColumn(
            "lines",
            F.when(
                is_order_file(F.col("file_name")),
                split_records(F.col("text"), separator),
            ),
        )
        .withColumn("raw_header", split_fields(F.get("lines", 0), separator))
        .withColumn(
            "records", F.slice("lines", 2, F.greatest(F.size("lines"), F.lit(0)))
        )
        .withColumn("header", resolve_headers(F.col("raw_header")))
    )

    def has_too_many_fields(record: Column) -> Column:
        # Counting separators is a cheap pre-check that rules out nearly every record.
        separator_count = F.octet_length(record) - F.octet_length(
            F.replace(record, F.lit(separator))
        )
        return (separator_count >= F.size(header)) & (
            F.size(split_fields(record, separator)) > F.size(header)
        )

    error_checks = (
        F.isnull("text"),
        F.isnull("lines"),
        header.isNull(),
        F.exists(records, has_too_many_fields),
    )
    validation_cols = {
        "problem": F.when(
            is_order_file(F.col("file_name")),
            F.coalesce("failure", *map(F.when, error_checks, PARSE_ERRORS)),
        ),
        "ambiguous": F.size(F.array_distinct(header)) < F.size(header),
        "missing": F.array_except(F.lit(ORDER_FEED.required), header),
        "data_rows": F.size(records),
    }
    return with_file_status(parsed_df.withColumns(validation_cols)).select(
        *FILE_STATUS_COLUMNS, *passthrough_cols, "raw_header", "header", "records"
    )


def with_file_status(validation_df: DataFrame) -> DataFrame:
    """Derive the status columns of ``FILE_STATUS_SCHEMA`` from ``problem``, ``data_rows``, ``ambiguous`` and ``missing``.

    ``verdict`` is the first status that applies: ignored (not named ``.csv``), file_unreadable (``problem`` is set),
    ambiguous_columns (two headers resolve to the same name), missing_columns, or file_read.
    """
    status = (
        F.when(~is_order_file(F.col("file_name")), IGNORED)
        .when(F.isnotnull("problem"), UNREADABLE)
        .when(F.col("ambiguous"), AMBIGUOUS_COLUMNS)
        .when(F.size("missing") > 0, MISSING_COLUMNS)
        .otherwise(FILE_READ)
    )
    missing_names = F.array_join(F.array_sort("missing"), ",")
    # The explode blocks predicate pushdown, which would duplicate the parsing in downstream filters on the status.
    return (
        validation_df.withColumn("verdict", F.explode(F.array(status)))
        .withColumn(
            "data_rows",
            F.when(F.col("verdict") == FILE_READ, F.col("data_rows").cast("bigint")),
        )
        .withColumn(
            "missing_names", F.when(F.col("verdict") == MISSING_COLUMNS, missing_names)
        )
    )


def validate_files(files_df: DataFrame) -> DataFrame:
    """Return the validation status of each file, with the columns of ``FILE_STATUS_SCHEMA``."""
    return parse_files(files_df).select(*FILE_STATUS_COLUMNS)


def read_order_files(
    files_df: DataFrame,
    passthrough_cols: Sequence[str] = (),
    dialect: Dialect = DEFAULT_DIALECT,
) -> OrderFiles:
    """Validate and read the files in a single pass over their bytes.

    Rows follow ``ROW_SCHEMA``. Values remain strings, and empty or missing fields are null. ``extras`` holds
    the other non-empty fields, sorted by name. See ``parse_files`` for ``passthrough_cols``.
    """
    # Row 0 is a placeholder for the file itself, so files with no data rows still get a status.
    valid_records = F.when(F.col("verdict") == FILE_READ, F.col("records")).otherwise(
        F.array()
    )
    file_cols = [*FILE_STATUS_COLUMNS, *passthrough_cols]
    # Look up column positions once per file rather than once per record.
    layout_cols = {
        f"_at_{name}": F.array_position("header", name).cast("int") - 1
        for name in ORDER_FEED.columns
    }
    layout_cols["_names"] = F.when(
        F.exists("header", lambda name: ~name.isin(ORDER_FEED.columns)), F.col("header")
    )
    parsed_df = parse_files(files_df, passthrough_cols, dialect).withColumns(
        layout_cols
    )
    records_df = parsed_df.select(
        *file_cols,
        *layout_cols,
        F.posexplode(F.array_prepend(valid_records, "")).alias("source_row", "record"),
    )
    materialized_df = materialize(
        records_df.withColumn(
            "fields", split_fields(F.col("record"), dialect.separator)
        ).select(
            *file_cols,
            F.col("source_row").cast("bigint"),
            *(_get_field_by_header(name).alias(name) for name in ORDER_FEED.columns),
            _extra_fields().alias("extras"),
        )
    )
    return OrderFiles(
        verdicts=materialized_df.filter(F.col("source_row") == 0).select(*file_cols),
        rows=materialized_df.filter(F.col("source_row") > 0).select(
            F.col("file_name").alias("source_file"),
            "source_row",
            "delivered_at",
            *ORDER_FEED.columns,
            "extras",
            *passthrough_cols,
        ),
    )


def files_of_feed(feed: DataFrame, consumed: DataFrame | None = None) -> OrderFiles:
    """Build ``OrderFiles`` from already parsed feed rows, excluding the deliveries listed in ``consumed``."""
    if consumed is not None:
        consumed_df = consumed.withColumnRenamed("file_name", "source_file")
        feed = feed.join(consumed_df, ["source_file", "delivered_at"], "left_anti")
    status_df = (
        feed.groupBy(F.col("source_file").alias("file_name"), "delivered_at")
        .agg(F.count("*").alias("data_rows"))
        .withColumn("verdict", F.lit(FILE_READ))
        .to(StructType.fromDDL(FILE_STATUS_SCHEMA))
    )
    return OrderFiles(status_df, feed)


def rejected_files(status_df: DataFrame) -> DataFrame:
    """Return the files to quarantine."""
    return status_df.filter(~F.col("verdict").isin(FILE_READ, IGNORED))


def file_events(status_df: DataFrame) -> DataFrame:
    """Return one audit event per order file, using its status as the event name."""
    status = F.col("verdict")
    message = (
        F.when(status == FILE_READ, F.format_string("%d rows read", "data_rows"))
        .when(
            status == MISSING_COLUMNS,
            F.format_string("no column for %s", "missing_names"),
        )
        .when(status == AMBIGUOUS_COLUMNS, "two headers stand for the same column")
        .otherwise(F.col("problem"))
    )
    return to_audit_events(
        status_df.filter(status != IGNORED), status, F.col("file_name"), message
    )


def count_header_variants(files_df: DataFrame) -> DataFrame:
    """Return each raw header name in the readable files, with its resolved name and file count."""
    readable_df = parse_files(files_df).filter(
        ~F.col("verdict").isin(IGNORED, UNREADABLE)
    )
    header_pairs = F.array_distinct(F.arrays_zip("raw_header", "header"))
    return (
        readable_df.select(F.inline(header_pairs).alias("raw_name", "resolved_name"))
        .groupBy(
            "raw_name",
            "resolved_name",
            F.col("resolved_name").isin(ORDER_FEED.columns).alias("is_known"),
        )
        .agg(F.count("*").alias("file_count"))
    )


def _get_field_by_header(name: str) -> Column:
    return F.nullif(F.get("fields", f"_at_{name}"), F.lit(""))


def _extra_fields() -> Column:
    """Collect non-empty fields outside the feed schema. ``_names`` is the header, or null if it has no extra columns."""
    named_fields = F.zip_with(
        "_names",
        "fields",
        lambda name, value: F.struct(name.alias("name"), value.alias("value")),
    )
    extras = F.filter(
        named_fields,
        lambda field: ~field["name"].isin(ORDER_FEED.columns) & (field["value"] != ""),
    )
    return F.coalesce(F.sort_array(extras), F.array())
