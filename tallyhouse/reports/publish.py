"""Post-load steps: refresh the views, warn about negative stock and export a stock snapshot."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.reports.export import export_report
from tallyhouse.reports.stock import oversold, product_totals, stock_from_totals
from tallyhouse.reports.views import ReportViews
from tallyhouse.session import in_background
from tallyhouse.storage.audit_log import AuditLog, describe_error
from tallyhouse.storage.scratch import materialize
from tallyhouse.warehouse.tables import Tables

# Downstream consumers depend on this snapshot name and these column headers.
SNAPSHOT_NAME = "etat_stocks"
SNAPSHOT_HEADERS = ("id_produit", "nom_produit", "total_prod", "total_cmds", "stock")


@dataclass(frozen=True)
class Snapshot:
    """A stock report and the path it was exported to."""

    path: str
    stock: DataFrame

    @property
    def oversold(self) -> DataFrame:
        return oversold(self.stock)


def publish(
    tables: Tables, folder: str, audit_log: AuditLog, totals: DataFrame | None = None
) -> Snapshot:
    """Refresh the views and export a full stock snapshot, using the audit log's timestamp.

    Pass up-to-date ``totals`` from a ``StockSummary`` to avoid scanning production lots and order lines.
    """
    try:
        with in_background(tables.spark, ReportViews(tables).create):
            totals = materialize(product_totals(tables)) if totals is None else totals
            stock = stock_from_totals(tables["products"], totals)
            warn_of_negative_stock(stock, audit_log)
            path = export_report(
                stock, folder, SNAPSHOT_NAME, audit_log.at, SNAPSHOT_HEADERS
            )
    except Exception as error:
        audit_log.note("publish_failed", "stock", describe_error(error))
        raise
    audit_log.note(
        "published", "stock", f"views refreshed and stock exported to {path}"
    )
    return Snapshot(path, stock)


def warn_of_negative_stock(stock: DataFrame, audit_log: AuditLog) -> None:
    """Log the number of oversold products in a stock report, if there are any."""
    if count := oversold(stock).count():
        audit_log.note(
            "negative_stock", "stock", f"{count} products have negative stock"
        )
