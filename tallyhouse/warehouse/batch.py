"""Batch validation and loading, shared by scheduled runs, backfills and streaming jobs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row

from tallyhouse.quality.outcomes import (
    log_counts,
    reject_events,
    rejected_rows,
    stage_counts,
)
from tallyhouse.quality.validation import (
    Judged,
    judge_feed,
    validate_master_tables,
    filter_valid_rows,
)
from tallyhouse.session import run_concurrently, in_background
from tallyhouse.sources.order_files import file_events
from tallyhouse.specs import FEED_SORT_COLUMNS, ORDER_FEED
from tallyhouse.storage.audit_log import AuditLog
from tallyhouse.storage.scratch import (
    materialize,
    materialize_and_clean_up,
    short_lived_scratch,
)
from tallyhouse.warehouse.headers import conflict_events
from tallyhouse.warehouse.loading import Load
from tallyhouse.warehouse.tables import Tables, Warehouse

type Records = Callable[[Judged, Sequence[Row]], Mapping[str, DataFrame]]


@dataclass(frozen=True)
class BatchResult:
    """The validated input (``judged``), its stage ``counts``, and each table's ``added`` rows and ``loaded`` count."""

    judged: Judged
    counts: Sequence[Row]
    added: Tables
    loaded: Mapping[str, int]


def validate_batch(
    batch: Mapping[str, DataFrame],
    tables: Tables,
    run_date: date,
    turn: Sequence[str] = (),
) -> tuple[Judged, list[Row]]:
    """Validate and materialize the raw master tables and ``order_feed``. Return them with their ``stage_counts``."""

    def validate_master() -> Judged:
        master_dfs = validate_master_tables(batch, tables, run_date)
        return run_concurrently(
            tables.spark,
            {name: partial(materialize, df) for name, df in master_dfs.items()},
        )

    # Start master validation outside the feed's scratch scope, so its output survives the feed's cleanup.
    with in_background(tables.spark, validate_master) as master_future:
        validated = {}
        if ORDER_FEED.name in batch:
            validate_feed = partial(
                judge_feed,
                batch[ORDER_FEED.name],
                tables,
                master_future.result,
                run_date,
                turn,
            )
            validated[ORDER_FEED.name] = materialize_and_clean_up(
                tables.spark, validate_feed, compact=True
            )
        validated = {**master_future.result(), **validated}
    return validated, stage_counts(validated).collect() if validated else []


def load_batch(
    warehouse: Warehouse,
    batch: Mapping[str, DataFrame],
    run_date: date,
    log: AuditLog,
    *,
    deliveries: DataFrame | None = None,
    records: Records | None = None,
    turn: Sequence[str] = (),
    state: Mapping[str, Any] | None = None,
    stored: Tables | None = None,
    on_written: Callable[[str], None] | None = None,
) -> BatchResult:
    """Validate ``batch``, then atomically commit its valid rows, rejected rows and new high-water marks.

    ``deliveries`` holds the status of each source file, ``records`` builds rows for other metadata tables from the
    validated batch and its counts, and ``state`` is any additional checkpoint state. All are part of the same commit,
    so a failed batch can be retried without losing or duplicating rows. ``stored`` optionally provides cheaper access
    to the existing warehouse data. See ``judge_feed`` for ``turn`` and ``Load`` for ``on_written``.
    """
    load = Load(warehouse, on_written)
    base_commit = warehouse.store.head()
    validated, counts = validate_batch(
        batch, stored or warehouse.snapshot(base_commit), run_date, turn
    )
    log_counts(log, counts, ("extracted", "cleaned"))
    if not any(row.extracted for row in counts):
        log.note("no_input", "run", "there were no new rows")

    valid_dfs = {
        row.table_name: filter_valid_rows(validated[row.table_name])
        for row in counts
        if row.loaded
    }
    dfs_with_rejects = {
        row.table_name: validated[row.table_name]
        for row in counts
        if row.loaded < row.extracted
    }
    writes = {
        "rows": partial(
            load.add_rows, valid_dfs, list(dict.fromkeys([*turn, *FEED_SORT_COLUMNS]))
        )
    }
    if dfs_with_rejects:
        writes["rejects"] = partial(
            load.record, "rejected_rows", rejected_rows(dfs_with_rejects)
        )
    if deliveries is not None:
        writes["deliveries"] = partial(load.record, "deliveries", deliveries)
    if records:
        writes |= {
            table: partial(load.record, table, df)
            for table, df in records(validated, counts).items()
        }
    with short_lived_scratch(warehouse.spark):
        write_results = run_concurrently(warehouse.spark, writes)
    loaded_counts = load.commit(**(state or {}))

    # Log after the commit, so a retried batch does not report its files and rows twice.
    if deliveries is not None:
        log.record(file_events(write_results["deliveries"]))
    if dfs_with_rejects:
        log.record(
            reject_events(dfs_with_rejects),
            at_least=sum(row.extracted - row.loaded for row in counts),
        )
    if "orders" in loaded_counts:
        log.record(conflict_events(load.appended["orders"]))
    for name, count in loaded_counts.items():
        log.note("loaded", name, f"{count} rows")
    return BatchResult(validated, counts, warehouse.added(base_commit), loaded_counts)
