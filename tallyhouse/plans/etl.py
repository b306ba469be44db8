"""The scheduled ETL pipeline: extract, validate and load new data, then publish a stock snapshot."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import as_date
from tallyhouse.quality.validation import Judged
from tallyhouse.reports.publish import Snapshot, publish
from tallyhouse.reports.summaries import StockSummary
from tallyhouse.session import run_concurrently, in_background
from tallyhouse.sources.databases import open_source
from tallyhouse.sources.inbox import read_inbox
from tallyhouse.sources.master import MasterSource, extract_master
from tallyhouse.sources.order_files import (
    FILE_READ,
    OrderFiles,
    files_of_feed,
    rejected_files,
)
from tallyhouse.specs import ORDER_FEED
from tallyhouse.storage.audit_log import AuditLog
from tallyhouse.warehouse.batch import BatchResult, load_batch
from tallyhouse.warehouse.tables import Warehouse


@dataclass(frozen=True)
class RunResult:
    """The result of an ETL run.

    ``batch.counts`` holds the row counts per table and stage. ``snapshot`` is ``None`` if there was nothing to publish.
    """

    warehouse: Warehouse
    batch: BatchResult
    log: AuditLog
    snapshot: Snapshot | None

    @property
    def status(self) -> str:
        """Return "loaded" if any row was loaded, else "all_rejected" if any row or file was rejected, else "idle"."""
        return self.batch.added["runs"].first().status

    @property
    def refused_files(self) -> DataFrame:
        """Return the validation results for the files quarantined by this run."""
        return rejected_files(self.batch.added["deliveries"])


def run_etl(
    spark: SparkSession,
    *,
    inbox: str,
    source: str | MasterSource,
    warehouse: str,
    output: str,
    run_date: date | str | None = None,
) -> RunResult:
    """Incrementally load unprocessed order files from ``inbox`` and master data from ``source``.

    The warehouse is created if it is missing. The audit log is written to ``<output>/log`` and stock snapshots
    to ``<output>/exports``. Rows dated after ``run_date`` (default: today) are rejected. Runs are idempotent and
    safe to retry at any point: no input is marked as consumed before the commit, and none is reloaded after it.
    """
    read_files = partial(
        read_inbox, spark, inbox, consumed=Warehouse(spark, warehouse)["deliveries"]
    )
    return _run_pipeline(spark, read_files, source, warehouse, output, run_date)


def run_feed(
    feed: DataFrame,
    *,
    source: str | MasterSource,
    warehouse: str,
    output: str,
    run_date: date | str | None = None,
    redeliver: bool = False,
    on_written: Callable[[str], None] | None = None,
) -> RunResult:
    """Run the same pipeline as ``run_etl`` on a DataFrame of raw order rows.

    With ``redeliver``, rows from consumed deliveries are revalidated, so orders that were blocked by missing
    master data can be loaded. ``on_written`` is called with the name of each warehouse table once it is written.
    """
    spark = feed.sparkSession
    read_files = partial(
        files_of_feed,
        feed,
        consumed=None if redeliver else Warehouse(spark, warehouse)["deliveries"],
    )
    return _run_pipeline(
        spark, read_files, source, warehouse, output, run_date, on_written
    )


def _run_pipeline(
    spark: SparkSession,
    read_files: Callable[[], OrderFiles],
    source: str | MasterSource,
    warehouse: str,
    output: str,
    run_date: date | str | None,
    on_written: Callable[[str], None] | None = None,
) -> RunResult:
    run_date = as_date(run_date or date.today())
    source = open_source(spark, source) if isinstance(source, str) else source
    target = Warehouse(spark, warehouse)
    with AuditLog(
        spark, f"{output}/log", datetime.combine(run_date, datetime.now().time())
    ) as log:
        if not target.exists():
            target.create()
            log.note("warehouse_created", "run", "all source rows are new")
        extract_tasks = {
            "master": partial(extract_master, source, target.marks(), log),
            "files": read_files,
        }
        master_data, files = run_concurrently(spark, extract_tasks).values()
        run_no = target.store.head().state.get("last_run", 0) + 1
        result = load_batch(
            target,
            master_data | {ORDER_FEED.name: files.rows},
            run_date,
            log,
            deliveries=files.verdicts,
            records=partial(_build_run_record, run_no, run_date, files.verdicts),
            state={"last_run": run_no},
            on_written=on_written,
        )
        with in_background(spark, log.flush):
            return RunResult(
                target,
                result,
                log,
                _publish_new_loads(target, f"{output}/exports", log),
            )


def _build_run_record(
    run_no: int,
    run_date: date,
    verdicts: DataFrame,
    judged: Judged,
    counts: Sequence[Row],
) -> dict[str, DataFrame]:
    extracted, loaded = (
        sum(table_counts[stage] for table_counts in counts)
        for stage in ("extracted", "loaded")
    )
    run_stats = dict(
        run_no=run_no,
        run_date=run_date,
        extracted=extracted,
        rejected=extracted - loaded,
        loaded=loaded,
    )
    is_read = F.col("verdict") == FILE_READ
    record = verdicts.agg(
        F.count_if(is_read).alias("files_read"),
        F.count_if(~is_read).alias("files_refused"),
    )
    record = record.withColumns(
        {name: F.lit(value) for name, value in run_stats.items()}
    )
    has_rejections = F.col("rejected") + F.col("files_refused") > 0
    status = (
        F.when(F.col("loaded") > 0, "loaded")
        .when(has_rejections, "all_rejected")
        .otherwise("idle")
    )
    return {"runs": record.withColumn("status", status)}


def _publish_new_loads(
    warehouse: Warehouse, folder: str, log: AuditLog
) -> Snapshot | None:
    """Publish a snapshot if rows were loaded since the last one, whether by this run or by an interrupted run."""
    transaction = warehouse.store.begin()
    last_load = transaction.base.state.get("last_load")
    if last_load == transaction.base.state.get("last_published"):
        return None
    stock_totals = (
        StockSummary(warehouse, f"{warehouse.store.root}/stock_summary")
        .refresh()
        .read()
    )
    snapshot = publish(warehouse, folder, log, stock_totals)
    transaction.commit(last_published=last_load)
    return snapshot
