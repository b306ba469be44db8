"""Jobs that cast, validate and run diagnostics on the inputs in a data directory."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.sets import union_by_name
from tallyhouse.quality import diagnostics, duplicates
from tallyhouse.quality.outcomes import (
    COUNTS_SCHEMA,
    log_counts,
    rejected_rows,
    stage_counts,
)
from tallyhouse.quality.validation import (
    DUPLICATE_KEY,
    KEPT,
    UNKNOWN_REFERENCE,
    judge_feed,
    filter_valid_rows,
)
from tallyhouse.quality.values import (
    cast_columns,
    violates_any,
    list_violations,
    value_rules,
)
from tallyhouse.session import run_concurrently, create_literal_df
from tallyhouse.sources.master import read_master
from tallyhouse.specs import FEED_SORT_COLUMNS, MASTER_TABLES, ORDER_FEED, PRODUCTS
from tallyhouse.storage.audit_log import to_audit_events
from tallyhouse.storage.scratch import materialize, write_table
from tallyhouse.warehouse.headers import header_conflicts
from tallyhouse.workspace import RUN_DATE, Workspace


def typed_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed's text and parse its dates, ids and numbers. Unparseable values become null."""
    return Workspace(spark, data_dir).typed_feed().drop("delivered_at")


def reject_trail(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
) -> DataFrame:
    """Write every invalid value with its file, row, column and raw text, for resellers to correct."""
    workspace = Workspace(spark, data_dir, output, run_date)
    violations = list_violations(
        workspace.raw_feed(), ORDER_FEED, FEED_SORT_COLUMNS, workspace.run_date
    )
    return write_table(violations, f"{workspace.output}/reject_trail")


def validate_order_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
) -> DataFrame:
    """Validate every order line and write the typed rows to ``order_feed/status=kept`` or ``=rejected``."""
    workspace = Workspace(spark, data_dir, output, run_date)
    outcome = F.col("outcome")
    validated_df = workspace.judged_feed().withColumn(
        "status", F.when(outcome == KEPT, KEPT).otherwise("rejected")
    )
    written_df = write_table(
        validated_df,
        f"{workspace.output}/order_feed",
        partition_by="status",
        compact=True,
    )
    unknown_column = F.when(outcome == UNKNOWN_REFERENCE, F.col("fault_column"))
    return written_df.select(
        *FEED_SORT_COLUMNS, "outcome", unknown_column.alias("unknown_column")
    )


def validate_master_data(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
) -> DataFrame:
    """Validate new master data, writing valid rows to ``kept/<table>`` and invalid rows to ``rejected``."""
    workspace = Workspace(spark, data_dir, output, run_date)
    validated_tables = workspace.judged_master()
    results = {
        f"kept/{name}": filter_valid_rows(df) for name, df in validated_tables.items()
    } | {"rejected": rejected_rows(validated_tables)}
    write_tasks = {
        path: partial(write_table, df, f"{workspace.output}/{path}")
        for path, df in results.items()
    }
    written_tables = run_concurrently(spark, write_tasks)
    outcomes = [
        written_tables[f"kept/{name}"].select(
            F.lit(name), MASTER_TABLES[name].key, F.lit(KEPT)
        )
        for name in validated_tables
    ]
    outcomes.append(
        written_tables["rejected"].select("table_name", "source_row", "reason")
    )
    return union_by_name(
        df.toDF("table_name", "source_id", "outcome") for df in outcomes
    )


def run_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
) -> DataFrame:
    """Reconcile a run: count and log the rows extracted, rejected, cleaned, refused and loaded per table."""
    workspace = Workspace(spark, data_dir, output, run_date)
    master = run_concurrently(
        spark,
        {
            name: partial(materialize, df)
            for name, df in workspace.judged_master().items()
        },
    )
    feed = judge_feed(
        workspace.raw_feed(), workspace.tables, master, workspace.run_date
    )
    counts = stage_counts({**master, ORDER_FEED.name: feed}).collect()
    with workspace.open_log() as log:
        log_counts(
            log, counts, ("extracted", "rejected", "cleaned", "refused", "loaded")
        )
    return create_literal_df(spark, counts, COUNTS_SCHEMA)


def repeated_feed_lines(
    spark: SparkSession,
    data_dir: str,
    match_columns: Sequence[str] = tuple(ORDER_FEED.required),
) -> DataFrame:
    """Find duplicate lines within or across files, with the location of their first occurrence."""
    return duplicates.repeated_lines(
        Workspace(spark, data_dir).typed_feed(), match_columns
    )


def master_key_dedup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
) -> DataFrame:
    """Union source and warehouse products, keep one valid row per id (source first) and log the duplicates."""
    workspace = Workspace(spark, data_dir, output, run_date)
    products_by_origin = {
        "source": read_master(workspace.source, "products"),
        "warehouse": workspace.tables["products"],
    }
    combined_df = union_by_name(
        cast_columns(df, PRODUCTS).select(
            *PRODUCTS.columns, F.lit(origin).alias("origin"), F.lit(rank).alias("rank")
        )
        for rank, (origin, df) in enumerate(products_by_origin.items())
    )
    valid_df = combined_df.filter(
        ~violates_any(value_rules(PRODUCTS, workspace.run_date))
    )
    deduplicated_df, dropped_df = duplicates.deduplicate_by_key(
        valid_df, PRODUCTS.key, ["rank"]
    )
    message = F.format_string("id %d of the %s list", PRODUCTS.key, "origin")
    with workspace.open_log() as log:
        log.record(to_audit_events(dropped_df, DUPLICATE_KEY, PRODUCTS.name, message))
    return deduplicated_df.drop("rank")


def order_header_conflicts(
    spark: SparkSession, data_dir: str, run_date: date | str = RUN_DATE
) -> DataFrame:
    """Report order numbers with conflicting dates or resellers, and how their lines are assigned."""
    return header_conflicts(
        filter_valid_rows(Workspace(spark, data_dir, run_date=run_date).judged_feed())
    )


def unknown_reference_worklist(
    spark: SparkSession, data_dir: str, run_date: date | str = RUN_DATE
) -> DataFrame:
    """List the unknown reseller and product ids that block order lines, to prioritize master data fixes."""
    workspace = Workspace(spark, data_dir, run_date=run_date)
    parent_tables = {
        field.name: read_master(workspace.source, field.parent)
        for field in ORDER_FEED.fields
        if field.parent
    }
    return diagnostics.find_blocking_ids(workspace.judged_feed(), parent_tables)


def partly_loaded_orders(
    spark: SparkSession, data_dir: str, run_date: date | str = RUN_DATE
) -> DataFrame:
    """Find orders that would be partially loaded, since their rejected lines cannot be resubmitted later."""
    return diagnostics.find_partial_orders(
        Workspace(spark, data_dir, run_date=run_date).judged_feed()
    )


def dropped_late_lines(
    spark: SparkSession, data_dir: str, run_date: date | str = RUN_DATE
) -> DataFrame:
    """Classify late-arriving lines of already loaded orders as harmless replays or lost amendments."""
    workspace = Workspace(spark, data_dir, run_date=run_date)
    return diagnostics.classify_late_lines(
        workspace.typed_feed(), workspace.tables, workspace.run_date
    )


def reseller_feed_quality(
    spark: SparkSession, data_dir: str, run_date: date | str = RUN_DATE
) -> DataFrame:
    """Score each reseller's deliveries on invalid values, lateness and region mismatches."""
    workspace = Workspace(spark, data_dir, run_date=run_date)
    return diagnostics.reseller_scorecard(
        workspace.typed_feed(), workspace.tables["resellers"], workspace.run_date
    )


def missed_weekly_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the weekly deliveries of previously active resellers."""
    workspace = Workspace(spark, data_dir)
    return diagnostics.find_delivery_gaps(
        workspace.typed_feed(), workspace.tables["resellers"]
    )


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-identical files that were redelivered under a different name."""
    return duplicates.find_duplicate_files(Workspace(spark, data_dir).inbox_files())


def linked_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the files that share order numbers, since they must be corrected and reloaded together."""
    return duplicates.group_files_by_shared_orders(
        Workspace(spark, data_dir).typed_feed()
    )


def duplicate_reseller_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match reseller names to find duplicate registrations that key checks cannot detect."""
    return duplicates.find_near_duplicate_resellers(
        read_master(Workspace(spark, data_dir).source, "resellers")
    )
