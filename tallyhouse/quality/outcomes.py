"""Rejected rows, audit events and row counts derived from validation results."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.functions.dates import week_start
from tallyhouse.operators.sets import union_by_name
from tallyhouse.quality.validation import ALREADY_LOADED, DUPLICATE_ROW, KEPT, Judged
from tallyhouse.quality.values import CONSTRAINT_VIOLATION, violated_rules, format_rules
from tallyhouse.specs import MASTER_TABLES, ORDER_FEED
from tallyhouse.storage.audit_log import AuditLog, to_audit_events

COUNTS_SCHEMA = "table_name string, extracted bigint, rejected bigint, cleaned bigint, refused bigint, loaded bigint"


def rejected_rows(validated_tables: Judged) -> DataFrame:
    """Return the lineage, ``reason`` and failing column of each rejected row across all tables.

    For master rows, ``source`` is the table name and ``source_row`` is the id.
    """
    return union_by_name(
        df.filter(F.col("outcome") != KEPT).select(
            *_lineage_columns(name),
            F.col("outcome").alias("reason"),
            F.col("fault_column").alias("column_name"),
        )
        for name, df in validated_tables.items()
    )


def reject_events(validated_tables: Judged) -> DataFrame:
    """Build an audit event for each rejected row, plus one for each of its unparseable dates and numbers."""
    rejection = F.struct(
        F.col("fault_column").alias("column_name"), F.col("outcome").alias("reason")
    )
    violations = union_by_name(
        df.filter(F.col("outcome") != KEPT).select(
            *_lineage_columns(name),
            F.inline(
                F.array_append(
                    violated_rules(format_rules(MASTER_TABLES.get(name, ORDER_FEED))),
                    rejection,
                )
            ),
        )
        for name, df in validated_tables.items()
    )
    row_label = F.when(F.col("table_name") == ORDER_FEED.name, "row").otherwise("id")
    message = F.concat_ws(
        ", column ", F.concat_ws(" ", row_label, "source_row"), "column_name"
    )
    return to_audit_events(violations, F.col("reason"), F.col("source"), message)


def stage_counts(validated_tables: Judged) -> DataFrame:
    """Return one ``COUNTS_SCHEMA`` row per table. ``refused`` counts rows that fail only warehouse constraints."""
    violates_constraint = F.col("outcome") == CONSTRAINT_VIOLATION
    is_valid = F.col("outcome") == KEPT
    return union_by_name(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("extracted"),
            F.count_if(~violates_constraint & ~is_valid).alias("rejected"),
            F.count_if(violates_constraint | is_valid).alias("cleaned"),
            F.count_if(violates_constraint).alias("refused"),
            F.count_if(is_valid).alias("loaded"),
        )
        for name, df in validated_tables.items()
    )


def batch_counts(validated_df: DataFrame, batch_column: str) -> DataFrame:
    """Count the lines extracted, rejected and loaded, and the orders loaded, in each batch of the feed."""
    is_late, is_duplicate, is_valid = (
        F.col("outcome") == outcome for outcome in (ALREADY_LOADED, DUPLICATE_ROW, KEPT)
    )
    return validated_df.groupBy(batch_column).agg(
        F.count("*").alias("extracted"),
        F.count_if(is_late).alias("already_loaded"),
        F.count_if(is_duplicate).alias("duplicate_rows"),
        F.count_if(~(is_late | is_duplicate | is_valid)).alias("other_rejected"),
        F.count_if(is_valid).alias("lines_loaded"),
        F.count_distinct(
            F.when(is_valid, F.col("order_no")), "order_date", "reseller_id"
        ).alias("orders_loaded"),
    )


def log_counts(log: AuditLog, counts: Iterable[Row], stages: Iterable[str]) -> None:
    """Log the ``stages`` columns of each ``stage_counts`` row as audit events."""
    for row in counts:
        for stage in stages:
            log.note(stage, row.table_name, f"{row[stage]} rows")


def _lineage_columns(table_name: str) -> list[Column]:
    if table_name == ORDER_FEED.name:
        source = F.col("source_file")
        row = F.col("source_row")
        week = week_start(F.col("delivered_at"))
    else:
        source = F.lit(table_name)
        row = F.col(MASTER_TABLES[table_name].key)
        week = F.lit(None).cast("date")
    columns = {
        "table_name": F.lit(table_name),
        "source": source,
        "source_row": row,
        "delivery_week": week,
    }
    return [column.alias(name) for name, column in columns.items()]
