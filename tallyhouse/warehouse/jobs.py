"""Jobs that load, merge into and audit the warehouse in a data directory. Loads write to a copy of it."""

from collections.abc import Sequence
from dataclasses import astuple
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.sets import union_by_name
from tallyhouse.reports.stock import changed_shortages, restated_stock, stock_levels
from tallyhouse.reports.summaries import RevenueSummary
from tallyhouse.reports.views import ReportViews
from tallyhouse.session import create_literal_df
from tallyhouse.sources.master import extract_master, read_master
from tallyhouse.specs import MASTER_TABLES, ORDER_FEED
from tallyhouse.storage.database import Database, embedded_database
from tallyhouse.warehouse.amendments import amend_orders
from tallyhouse.warehouse.audits import integrity_violations, skipped_rows, source_drift
from tallyhouse.warehouse.batch import BatchResult, load_batch
from tallyhouse.warehouse.merging import merge_products
from tallyhouse.warehouse.relational import RelationalWarehouse
from tallyhouse.warehouse.shared_views import REPORT_VIEWS
from tallyhouse.warehouse.tables import ORDER_TABLES, SCHEMAS, collect_table_stats
from tallyhouse.warehouse.versions import ResellerHistory
from tallyhouse.workspace import CLOSING_DAY, RUN_DATE, Workspace

_VIEW_TOTALS_SQL = " UNION ALL ".join(
    f"SELECT '{view}', count(*), CAST(zeroifnull(sum({metric})) AS decimal(38,2)) FROM {view}"
    for view, metric in zip(REPORT_VIEWS, ("stock", "ordered", "revenue"), strict=True)
)


def load_master_data(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
) -> DataFrame:
    """Append valid new master rows, and return each table's row counts and its old and new high-water marks."""
    workspace = Workspace(spark, data_dir, output, run_date)
    warehouse = workspace.warehouse(MASTER_TABLES)
    old_marks = warehouse.marks()
    counts = _load(workspace, MASTER_TABLES).loaded
    new_marks = warehouse.marks()
    stats = collect_table_stats({name: warehouse[name] for name in MASTER_TABLES})
    return create_literal_df(
        spark,
        [
            (
                name,
                counts.get(name, 0),
                stats[name].row_count,
                old_marks[name],
                new_marks[name],
            )
            for name in MASTER_TABLES
        ],
        "table_name string, rows_loaded bigint, rows_after bigint, mark_before bigint, mark_after bigint",
    )


def load_products(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
) -> DataFrame:
    """Append valid new products, continuing the surrogate key sequence from earlier runs."""
    return _load(Workspace(spark, data_dir, output, run_date), ["products"]).added[
        "products"
    ]


def load_production(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
) -> DataFrame:
    """Load new products, then append valid new production lots with product ids replaced by surrogate keys."""
    return _load(
        Workspace(spark, data_dir, output, run_date), ["products", "production"]
    ).added["production"]


def load_order_headers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
) -> DataFrame:
    """Load the feed and return the order headers derived from it."""
    return _load(Workspace(spark, data_dir, output, run_date), ORDER_TABLES).added[
        "orders"
    ]


def load_order_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
) -> DataFrame:
    """Load the feed and return its order lines, with foreign keys to orders and products."""
    return _load(Workspace(spark, data_dir, output, run_date), ORDER_TABLES).added[
        "order_lines"
    ]


def database_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
    database: Database | None = None,
) -> DataFrame:
    """Validate and load new data, then sync the warehouse to a relational database that enforces key constraints.

    Return each table's batch size, its counts of already present, inserted and rejected rows, and its final
    row count. If ``database`` is omitted, an embedded database is created, which only works in local mode.
    """
    workspace = Workspace(spark, data_dir, output, run_date)
    target = RelationalWarehouse(
        database or embedded_database(spark, f"{workspace.output}/database")
    )
    target.create()
    counts = _load(workspace, SCHEMAS).loaded
    with workspace.open_log() as log:
        results = target.sync(workspace.warehouse().snapshot(), log)
    stats = collect_table_stats({name: target[name] for name in SCHEMAS})
    return create_literal_df(
        spark,
        [
            (name, counts.get(name, 0), *astuple(result), stats[name].row_count)
            for name, result in results.items()
        ],
        "table_name string, batch_rows bigint, present bigint, inserted bigint, refused bigint, rows_after bigint",
    )


def product_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
) -> DataFrame:
    """Upsert the full source product list, updating names and costs while preserving surrogate keys."""
    workspace = Workspace(spark, data_dir, output, run_date)
    return merge_products(
        workspace.warehouse(["products"]),
        read_master(workspace.source, "products"),
        workspace.run_date,
    )


def revenue_summary_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
) -> DataFrame:
    """Materialize a monthly revenue summary, load the feed, and merge the new rows into the summary."""
    workspace = Workspace(spark, data_dir, output, run_date)
    summary = RevenueSummary(
        workspace.warehouse(ORDER_TABLES), f"{workspace.output}/revenue_summary"
    ).refresh()
    _load(workspace, ORDER_TABLES)
    return summary.refresh().read()


def stock_restatement(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
    day: date | str = CLOSING_DAY,
) -> DataFrame:
    """Load all new data, and show how late-arriving orders and backdated lots change the stock reported for ``day``."""
    workspace = Workspace(spark, data_dir, output, run_date)
    snapshot_before = workspace.warehouse().snapshot()
    return restated_stock(snapshot_before, _load(workspace, SCHEMAS).added, day)


def shortage_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
) -> DataFrame:
    """Load all new data, and report which shortages it creates, increases, reduces or resolves."""
    workspace = Workspace(spark, data_dir, output, run_date)
    stock_before_df = stock_levels(workspace.warehouse().snapshot())
    _load(workspace, SCHEMAS)
    return changed_shortages(
        stock_before_df, stock_levels(workspace.warehouse().snapshot())
    )


def retry_skipped_master_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
) -> DataFrame:
    """Revalidate skipped source rows below the high-water marks, load those now valid, and return the outcomes."""
    workspace = Workspace(spark, data_dir, output, run_date)
    warehouse = workspace.warehouse(MASTER_TABLES)
    skipped_dfs = skipped_rows(
        {name: read_master(workspace.source, name) for name in MASTER_TABLES}, warehouse
    )
    with workspace.open_log() as log:
        validated = load_batch(warehouse, skipped_dfs, workspace.run_date, log).judged
    return union_by_name(
        df.select(
            F.lit(name).alias("table_name"),
            F.col(MASTER_TABLES[name].key).alias("source_id"),
            "outcome",
        )
        for name, df in validated.items()
    )


def apply_order_amendments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
) -> DataFrame:
    """Merge amendments into previously loaded order lines, and return the outcome of each."""
    workspace = Workspace(spark, data_dir, output, run_date)
    return amend_orders(
        workspace.warehouse(["products", "orders", "order_lines"]),
        workspace.typed_feed(),
        workspace.run_date,
    )


def reseller_versions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    merge_date: date | str = RUN_DATE,
) -> DataFrame:
    """Update the SCD Type 2 reseller history with the renames, region changes and deletions found on ``merge_date``."""
    workspace = Workspace(spark, data_dir, output, merge_date)
    history = ResellerHistory(spark, f"{workspace.output}/reseller_history")
    new_regions_df = read_master(
        workspace.source, "regions", workspace.tables.marks(["regions"])["regions"]
    )
    history.merge(
        read_master(workspace.source, "resellers"),
        new_regions_df,
        workspace.tables,
        workspace.run_date,
    )
    return history.store.read("versions")


def shared_live_views(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
) -> DataFrame:
    """Publish the report views once, and return the totals another session reads before and after a load."""
    workspace = Workspace(spark, data_dir, output, run_date)
    ReportViews(workspace.warehouse()).create()
    dashboard_session = spark.newSession()
    dashboard_session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    totals = [
        ("before", *row) for row in dashboard_session.sql(_VIEW_TOTALS_SQL).collect()
    ]
    _load(workspace, SCHEMAS)
    totals += [
        ("after", *row) for row in dashboard_session.sql(_VIEW_TOTALS_SQL).collect()
    ]
    return create_literal_df(
        spark,
        totals,
        "stage string, view_name string, row_count bigint, total decimal(38,2)",
    )


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count broken foreign keys and other integrity violations that file-based tables do not prevent."""
    return integrity_violations(Workspace(spark, data_dir).tables.snapshot())


def source_warehouse_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the source updates, deletions and skipped rows that incremental extraction by high-water mark misses."""
    workspace = Workspace(spark, data_dir)
    return source_drift(
        {name: read_master(workspace.source, name) for name in MASTER_TABLES},
        workspace.tables.snapshot(),
    )


def _load(workspace: Workspace, tables: Sequence[str]) -> BatchResult:
    """Run an incremental load for the given warehouse tables."""
    warehouse = workspace.warehouse(tables)
    with workspace.open_log() as log:
        batch = extract_master(
            workspace.source,
            warehouse.marks(name for name in tables if name in MASTER_TABLES),
            log,
        )
        if "orders" in tables:
            batch[ORDER_FEED.name] = workspace.raw_feed()
        return load_batch(warehouse, batch, workspace.run_date, log)
