"""Recovery of order files quarantined only for using semicolon delimiters or a Windows encoding."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.functions.csv_text import Dialect
from tallyhouse.functions.numbers import round_quantity
from tallyhouse.operators.sets import union_by_name
from tallyhouse.quality.validation import Judged, filter_valid_rows
from tallyhouse.sources.inbox import read_inbox
from tallyhouse.sources.order_files import (
    FILE_READ,
    NOT_TEXT,
    OrderFiles,
    rejected_files,
)
from tallyhouse.specs import ORDER_FEED, FieldKind
from tallyhouse.storage.audit_log import AuditLog, to_audit_events
from tallyhouse.storage.scratch import materialize
from tallyhouse.warehouse.batch import BatchResult, load_batch
from tallyhouse.warehouse.tables import Warehouse

# Fallback CSV dialects, tried in order. A file is read as Windows-1252 only if it is not valid UTF-8.
DIALECTS = (
    Dialect("utf-8", ";"),
    Dialect("windows-1252", ","),
    Dialect("windows-1252", ";"),
)

_SEPARATOR_NAMES = {",": "comma", ";": "semicolon"}
_DELIVERY_KEY = ["file_name", "delivered_at", "size_bytes"]


def recover_files(
    warehouse: Warehouse, inbox: str, run_date: date, log: AuditLog
) -> BatchResult:
    """Retry the warehouse's rejected deliveries with the fallback ``DIALECTS`` and load those that parse.

    Headers are never inferred and the files are not modified. Each file is retried once: the ``recoveries`` table
    records its dialect and what was loaded, with a null ``encoding`` if it remains quarantined.
    """
    tables = warehouse.snapshot()
    pending_files = materialize(
        rejected_files(tables["deliveries"]).join(
            tables["recoveries"], _DELIVERY_KEY, "left_anti"
        )
    )
    recovered = _reread_rejected_files(pending_files, inbox)

    def build_recovery_records(
        validated: Judged, counts: Sequence[Row]
    ) -> dict[str, DataFrame]:
        valid_by_file = filter_valid_rows(validated[ORDER_FEED.name]).groupBy(
            F.col("source_file").alias("file_name"), "delivered_at"
        )
        totals = valid_by_file.agg(
            F.count("*").alias("loaded_rows"),
            F.sum(round_quantity(F.col("quantity"))).alias("ordered"),
        )
        attempts = pending_files.select(*_DELIVERY_KEY).join(
            recovered.verdicts, _DELIVERY_KEY, "left"
        )
        return {
            "recoveries": attempts.join(totals, _DELIVERY_KEY[:2], "left").fillna(
                0, ["loaded_rows", "ordered"]
            )
        }

    result = load_batch(
        warehouse,
        {ORDER_FEED.name: recovered.rows},
        run_date,
        log,
        records=build_recovery_records,
    )
    message = F.format_string(
        "read as %s with %s; %d rows", "encoding", "separator", "data_rows"
    )
    log.record(
        to_audit_events(
            recovered.verdicts, "file_recovered", F.col("file_name"), message
        )
    )
    return result


def _reread_rejected_files(pending_files: DataFrame, inbox: str) -> OrderFiles:
    file_statuses, rows = [], []
    for dialect in DIALECTS:
        candidates = pending_files.filter(
            F.col("problem").eqNullSafe(NOT_TEXT) == (dialect.encoding != "utf-8")
        )
        files = read_inbox(
            pending_files.sparkSession,
            inbox,
            listing=candidates.select(*_DELIVERY_KEY),
            dialect=dialect,
        )
        dialect_cols = {
            "encoding": F.lit(dialect.encoding),
            "separator": F.lit(_SEPARATOR_NAMES[dialect.separator]),
        }
        file_statuses.append(
            files.verdicts.filter(F.col("verdict") == FILE_READ).withColumns(
                dialect_cols
            )
        )
        pending_files = pending_files.join(
            file_statuses[-1], _DELIVERY_KEY, "left_anti"
        )
        # Semicolon-delimited files are assumed to use decimal commas.
        numeric_cols = (
            ORDER_FEED.of_kind(FieldKind.QUANTITY, FieldKind.MONEY)
            if dialect.separator == ";"
            else []
        )
        rows.append(
            files.rows.withColumns(
                {name: F.translate(name, ",", ".") for name in numeric_cols}
            )
        )
    return OrderFiles(union_by_name(file_statuses), union_by_name(rows))
