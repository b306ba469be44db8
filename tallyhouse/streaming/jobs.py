"""Jobs that replay a data folder's tables through the streams, restarting from the checkpoint between batches."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.reports.regions import line_totals, line_total_aggregates
from tallyhouse.sources.folder import restore_inbox
from tallyhouse.sources.master import extract_master
from tallyhouse.sources.staging import InboxStaging
from tallyhouse.specs import ORDER_PARENTS
from tallyhouse.streaming.inbox import build_inbox_staging_writer
from tallyhouse.streaming.orders import (
    DistinctLines,
    ErrorRateMonitor,
    build_order_load_writer,
)
from tallyhouse.streaming.replay import Replay, split_into_batches, run_replay
from tallyhouse.streaming.revenue import WeeklyRevenue
from tallyhouse.streaming.sink import catch_up
from tallyhouse.streaming.stock import OversellAlerts, StockBalance
from tallyhouse.warehouse.batch import load_batch
from tallyhouse.warehouse.tables import ORDER_TABLES, PRIMARY_KEYS
from tallyhouse.workspace import RUN_DATE, Workspace


def stream_inbox_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the rows of each incoming order file exactly once and return a per-file summary."""
    workspace = Workspace(spark, data_dir, output)
    staging = InboxStaging(spark, f"{workspace.output}/staging")
    inbox = f"{workspace.output}/inbox"
    writer = build_inbox_staging_writer(inbox, staging)
    for file_batch in split_into_batches(workspace.inbox_files(), _delivery_day()):
        restore_inbox(file_batch, inbox)
        catch_up(writer)
    counts = (
        staging.store.read("staged_rows")
        .groupBy(F.col("source_file").alias("file_name"))
        .agg(
            F.count("*").alias("staged_rows"),
            F.count_distinct("order_no").alias("order_numbers"),
        )
    )
    return (
        staging.store.read("deliveries")
        .select("file_name", "verdict")
        .join(counts, "file_name", "left")
        .fillna(0)
    )


def stream_order_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
) -> DataFrame:
    """Load each delivery as it arrives, rejecting previously loaded orders, and summarize the new orders."""
    workspace = Workspace(spark, data_dir, output, run_date)
    warehouse = workspace.warehouse(ORDER_TABLES)
    with workspace.open_log() as log:
        load_batch(
            warehouse,
            extract_master(workspace.source, warehouse.marks(ORDER_PARENTS), log),
            workspace.run_date,
            log,
        )
    base_commit = warehouse.store.head()
    feed = _replay_feed(workspace)
    run_replay(
        build_order_load_writer(
            feed.stream, warehouse, f"{workspace.output}/log", workspace.run_date
        ),
        feed,
    )

    added = warehouse.added(base_commit)
    headers = added["orders"].join(
        line_totals(added["order_lines"]), "order_key", "left"
    )
    return headers.groupBy("order_no").agg(
        F.count("*").alias("header_count"), *line_total_aggregates()
    )


def stream_line_dedup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
) -> DataFrame:
    """Deduplicate valid order lines, emitting each exactly once no matter how late its duplicates arrive."""
    workspace = Workspace(spark, data_dir, output, run_date)
    lines = DistinctLines(spark, f"{workspace.output}/distinct_lines")
    feed = _replay_feed(workspace)
    run_replay(lines.writer(feed.stream, workspace.run_date), feed)
    return lines.read()


def stream_reject_rate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
) -> DataFrame:
    """Monitor the rate of invalid order lines over a four-week sliding window of deliveries."""
    workspace = Workspace(spark, data_dir, output, run_date)
    monitor = ErrorRateMonitor(spark, f"{workspace.output}/fault_rate")
    feed = _replay_feed(workspace)
    run_replay(monitor.writer(feed.stream, workspace.run_date), feed)
    return monitor.read()


def stream_stock_balance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a stock balance table from streams of production lots and order lines."""
    workspace = Workspace(spark, data_dir, output)
    balance = StockBalance(spark, f"{workspace.output}/stock")
    lots = _replay_table(workspace, "production")
    lines = _replay_table(workspace, "order_lines")
    run_replay(
        balance.writer(lots.stream, lines.stream, workspace.tables["products"]),
        lots,
        lines,
    )
    return balance.read()


def stream_negative_stock_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert for the first order line that oversells each product."""
    workspace = Workspace(spark, data_dir, output)
    alerts = OversellAlerts(spark, f"{workspace.output}/alerts")
    lines = _replay_table(workspace, "order_lines")
    run_replay(
        alerts.writer(
            lines.stream, workspace.tables["products"], workspace.tables["production"]
        ),
        lines,
    )
    return alerts.read()


def stream_weekly_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the order header and line streams to maintain weekly revenue by region, including late orders."""
    workspace = Workspace(spark, data_dir, output)
    revenue = WeeklyRevenue(spark, f"{workspace.output}/weekly_revenue")
    orders = _replay_table(workspace, "orders")
    lines = _replay_table(workspace, "order_lines")
    run_replay(
        revenue.writer(orders.stream, lines.stream, workspace.tables.snapshot()),
        orders,
        lines,
    )
    return revenue.read()


def _delivery_day() -> Column:
    return F.unix_date(F.col("delivered_at").cast("date"))


def _replay_feed(workspace: Workspace) -> Replay:
    return Replay(
        workspace.raw_feed(), _delivery_day(), f"{workspace.output}/landing/order_feed"
    )


def _replay_table(workspace: Workspace, name: str) -> Replay:
    return Replay(
        workspace.tables[name],
        F.col(PRIMARY_KEYS[name]),
        f"{workspace.output}/landing/{name}",
    )
