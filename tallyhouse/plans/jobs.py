"""End-to-end jobs over a data folder, including restart and redelivery simulations."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import week_start
from tallyhouse.operators.sets import union_by_name
from tallyhouse.plans.etl import RunResult, run_etl, run_feed
from tallyhouse.plans.recovery import recover_files
from tallyhouse.quality import validation, values
from tallyhouse.quality.outcomes import log_counts, reject_events, batch_counts
from tallyhouse.reports.regions import regional_orders, regional_revenue
from tallyhouse.reports.stock import stock_levels
from tallyhouse.sources import order_files
from tallyhouse.sources.folder import restore_inbox
from tallyhouse.sources.inbox import read_inbox
from tallyhouse.sources.master import extract_master
from tallyhouse.specs import ORDER_FEED
from tallyhouse.warehouse.batch import validate_batch, load_batch
from tallyhouse.warehouse.tables import SCHEMAS, Tables, collect_table_stats
from tallyhouse.workspace import RUN_DATE, Workspace

_FILE_AND_ROW_EVENTS = (
    order_files.FILE_READ,
    order_files.UNREADABLE,
    order_files.AMBIGUOUS_COLUMNS,
    order_files.MISSING_COLUMNS,
    values.BAD_FORMAT,
    values.MISSING_VALUE,
    values.NEGATIVE_VALUE,
    values.FUTURE_DATE,
    values.CONSTRAINT_VIOLATION,
    validation.DUPLICATE_KEY,
    validation.ALREADY_LOADED,
    validation.DUPLICATE_ROW,
    validation.UNKNOWN_REFERENCE,
)


class _SimulatedCrash(Exception):
    """Raised to simulate a crash partway through a run."""


def incremental_etl_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
) -> DataFrame:
    """Run an incremental load of the inbox and new master data, and return the resulting stock levels."""
    workspace = Workspace(spark, data_dir, output, run_date)
    result = _run_on_inbox(workspace, workspace.warehouse().store.root)
    return (
        result.snapshot.stock
        if result.snapshot
        else stock_levels(result.warehouse.snapshot())
    )


def first_etl_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
) -> DataFrame:
    """Run the initial load of a new warehouse from the inbox and the source, and return revenue by region."""
    workspace = Workspace(spark, data_dir, output, run_date)
    return regional_revenue(
        regional_orders(
            _run_on_inbox(
                workspace, f"{workspace.output}/warehouse"
            ).warehouse.snapshot()
        )
    )


def reprocess_quarantined_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
) -> DataFrame:
    """Run the ETL, then load the files quarantined only for using semicolon delimiters or a Windows encoding."""
    workspace = Workspace(spark, data_dir, output, run_date)
    warehouse = _run_on_inbox(workspace, workspace.warehouse().store.root).warehouse
    with workspace.open_log() as log:
        recover_files(warehouse, f"{workspace.output}/inbox", workspace.run_date, log)
    return warehouse["recoveries"].drop("delivered_at", "size_bytes")


def audit_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
) -> DataFrame:
    """Read and validate a run's input without loading it, and count the logged file and row events by source."""
    workspace = Workspace(spark, data_dir, output, run_date)
    files = read_inbox(
        spark, restore_inbox(workspace.inbox_files(), f"{workspace.output}/inbox")
    )
    with workspace.open_log() as log:
        master_data = extract_master(workspace.source, workspace.tables.marks(), log)
        validated, counts = validate_batch(
            {**master_data, ORDER_FEED.name: files.rows},
            workspace.tables,
            workspace.run_date,
        )
        log_counts(log, counts, ("extracted", "cleaned"))
        log.record(order_files.file_events(files.verdicts))
        log.record(reject_events(validated))
    events = log.read().filter(F.col("event").isin(*_FILE_AND_ROW_EVENTS))
    return events.groupBy("event", "source").agg(F.count("*").alias("event_count"))


def weekly_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
) -> DataFrame:
    """Backfill in a single pass, with the same result as loading week by week, and return the counts per week."""
    workspace = Workspace(spark, data_dir, output, run_date)
    warehouse = workspace.warehouse()
    with workspace.open_log() as log:
        batch = extract_master(workspace.source, warehouse.marks(), log)
        batch[ORDER_FEED.name] = workspace.raw_feed().withColumn(
            "week_start", week_start(F.col("delivered_at"))
        )
        validated_feed = load_batch(
            warehouse, batch, workspace.run_date, log, turn=["week_start"]
        ).judged[ORDER_FEED.name]
    return batch_counts(validated_feed, "week_start")


def etl_restart_after_stop(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
) -> DataFrame:
    """Simulate a crash between writing order headers and order lines.

    Return the row counts visible to readers before the run, after the crash and after a restart.
    """
    workspace = Workspace(spark, data_dir, output, run_date)
    warehouse = workspace.warehouse()
    run = partial(
        run_feed,
        source=workspace.source,
        warehouse=warehouse.store.root,
        output=workspace.output,
        run_date=workspace.run_date,
    )

    def crash_after_headers(table: str) -> None:
        if table == "orders":
            raise _SimulatedCrash

    counts_before = counts_after_crash = _count_table_rows(warehouse.snapshot())
    try:
        run(workspace.raw_feed(), on_written=crash_after_headers)
    except _SimulatedCrash:
        counts_after_crash = _count_table_rows(warehouse.snapshot())
        run(workspace.raw_feed())

    final_tables = warehouse.snapshot()
    total_quantity = F.zeroifnull(F.sum("quantity"))
    return union_by_name(
        final_tables[name].agg(
            F.lit(name).alias("table_name"),
            F.lit(counts_before[name]).cast("bigint").alias("rows_before"),
            F.lit(counts_after_crash[name]).cast("bigint").alias("rows_while_stopped"),
            F.count("*").alias("rows_after"),
            (
                total_quantity
                if "quantity" in final_tables[name].columns
                else F.lit(None)
            )
            .cast("bigint")
            .alias("quantity_after"),
        )
        for name in SCHEMAS
    )


def etl_redelivery_runs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
) -> DataFrame:
    """Simulate delivering the same feed three times, the first during a source outage, and count outcomes per run."""
    workspace = Workspace(spark, data_dir, output, run_date)
    run = partial(
        run_feed,
        warehouse=workspace.warehouse().store.root,
        output=workspace.output,
        run_date=workspace.run_date,
    )
    outcomes = []
    for run_no, source in enumerate(
        [f"{workspace.output}/unavailable_source", workspace.source, workspace.source],
        start=1,
    ):
        validated_feed = run(
            workspace.raw_feed(), source=source, redeliver=True
        ).batch.judged[ORDER_FEED.name]
        outcomes.append(validated_feed.select(F.lit(run_no).alias("run_no"), "outcome"))
    return (
        union_by_name(outcomes)
        .groupBy("run_no", "outcome")
        .agg(F.count("*").alias("row_count"))
    )


def _run_on_inbox(workspace: Workspace, warehouse: str) -> RunResult:
    inbox = restore_inbox(workspace.inbox_files(), f"{workspace.output}/inbox")
    return run_etl(
        workspace.spark,
        inbox=inbox,
        source=workspace.source,
        warehouse=warehouse,
        output=workspace.output,
        run_date=workspace.run_date,
    )


def _count_table_rows(tables: Tables) -> dict[str, int]:
    return {
        name: stats.row_count
        for name, stats in collect_table_stats(
            {name: tables[name] for name in SCHEMAS}
        ).items()
    }
