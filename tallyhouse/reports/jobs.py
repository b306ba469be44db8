"""Jobs that build, publish and export reports from the warehouse in a data directory."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.reports.catalog import revenue_report
from tallyhouse.reports.export import read_exports
from tallyhouse.reports.history import OrderHistory
from tallyhouse.reports.periods import Period
from tallyhouse.reports.publish import publish, warn_of_negative_stock
from tallyhouse.reports.regions import (
    period_revenue,
    regional_orders,
    regional_quantities,
    regional_revenue,
)
from tallyhouse.reports.stock import oversold, stock_levels
from tallyhouse.reports.views import ReportViews
from tallyhouse.session import run_concurrently
from tallyhouse.storage.audit_log import AuditLog
from tallyhouse.storage.scratch import materialize
from tallyhouse.workspace import RUN_DATE, RUN_TIME, Workspace

EXPORT_TIME = datetime.combine(RUN_DATE, RUN_TIME)

DEFAULT_PERIODS = (
    Period("2024-09-30", "2024-03-01"),
    Period(start="2024-10-01"),
    Period(end="2023-06-30"),
)

SHORTAGE_EXPOSURE_SQL = """
    SELECT demand.region_name,
           count(*) AS products,
           sum(demand.ordered) AS ordered,
           count_if(supply.stock < 0) AS short_products,
           sum(if(supply.stock < 0, demand.ordered, 0)) AS short_ordered
    FROM v_cmds_par_region AS demand
    JOIN v_stock AS supply USING (product_id)
    GROUP BY demand.region_name
"""


def stock_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current stock of each product: total produced minus total ordered."""
    return stock_levels(Workspace(spark, data_dir).tables)


def stock_as_of(
    spark: SparkSession, data_dir: str, as_of_date: date | str = date(2024, 6, 28)
) -> DataFrame:
    """Return the stock of each product at the end of ``as_of_date``."""
    return stock_levels(Workspace(spark, data_dir).tables, as_of_date)


def negative_stock_alert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
) -> DataFrame:
    """List products whose ordered quantity exceeds production, and log the count."""
    workspace = Workspace(spark, data_dir, output, run_date)
    oversold_df = materialize(oversold(stock_levels(workspace.tables)))
    with workspace.open_log() as log:
        warn_of_negative_stock(oversold_df, log)
    return oversold_df.orderBy("product_id")


def quantity_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered quantity per region and product."""
    return regional_quantities(Workspace(spark, data_dir).tables)


def quantity_by_region_period(
    spark: SparkSession, data_dir: str, periods: Sequence[Period] = DEFAULT_PERIODS
) -> DataFrame:
    """Return the ordered quantity per region and product for each of the ``periods``."""
    return regional_quantities(Workspace(spark, data_dir).tables, periods)


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue and order count per region."""
    return regional_revenue(regional_orders(Workspace(spark, data_dir).tables))


def revenue_by_region_period(
    spark: SparkSession, data_dir: str, periods: Sequence[Period] = DEFAULT_PERIODS
) -> DataFrame:
    """Return the revenue and order count per region name for each of the ``periods``."""
    return period_revenue(regional_orders(Workspace(spark, data_dir).tables), periods)


def report_views(
    spark: SparkSession, data_dir: str, query: str = SHORTAGE_EXPOSURE_SQL
) -> DataFrame:
    """Publish the reports as views and run ``query`` on them. The default shows regional exposure to oversold products."""
    return ReportViews(Workspace(spark, data_dir).warehouse()).create().select(query)


def report_csv_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    periods: Sequence[Period] = DEFAULT_PERIODS,
    export_time: datetime = EXPORT_TIME,
) -> DataFrame:
    """Export revenue by region, overall and for each of the ``periods``, and return the records written."""
    workspace = Workspace(spark, data_dir, output)
    orders = materialize(regional_orders(workspace.tables))
    reports = [revenue_report(orders, period) for period in (None, *periods)]
    export_tasks = {
        report.name: partial(report.export, f"{workspace.output}/exports", export_time)
        for report in reports
    }
    return read_exports(spark, list(run_concurrently(spark, export_tasks).values()))


def publish_stock_snapshot(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    export_time: datetime = EXPORT_TIME,
) -> DataFrame:
    """Refresh the views, warn of negative stock, export all stock levels, and return the records written."""
    workspace = Workspace(spark, data_dir, output)
    with AuditLog(spark, f"{workspace.output}/log", export_time) as log:
        snapshot = publish(workspace.tables, f"{workspace.output}/exports", log)
    return read_exports(spark, [snapshot.path]).drop("export_name")


def order_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Denormalize lines with their order, reseller, region and product into a table partitioned by month."""
    workspace = Workspace(spark, data_dir, output)
    history = OrderHistory(spark, f"{workspace.output}/order_history")
    history.write(workspace.tables)
    return history.read()
