"""Standard report definitions, with the export names and column headers that downstream consumers expect."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import as_date
from tallyhouse.reports.export import export_report
from tallyhouse.reports.periods import Period
from tallyhouse.reports.regions import (
    period_revenue,
    regional_quantities,
    regional_revenue,
)
from tallyhouse.reports.stock import stock_levels
from tallyhouse.warehouse.tables import Tables


@dataclass(frozen=True)
class Report:
    name: str
    headers: tuple[str, ...]
    rows: DataFrame

    def export(self, folder: str, export_time: datetime) -> str:
        return export_report(self.rows, folder, self.name, export_time, self.headers)


def stock_report(tables: Tables, as_of_date: date | str | None = None) -> Report:
    headers = ("id_produit", "produit", "total_prod", "total_cmds", "stock")
    return Report(
        f"stock_global_{'actuel' if as_of_date is None else as_date(as_of_date)}",
        headers,
        stock_levels(tables, as_of_date),
    )


def quantity_report(tables: Tables, period: Period | None = None) -> Report:
    if period is None:
        headers = ("region", "id_produit", "produit", "total_commande")
        return Report(
            "commandes_par_region_global", headers, regional_quantities(tables)
        )
    headers = ("region", "id_produit", "produit", "total_commandes")
    return Report(
        f"commandes_par_region_{period.label}",
        headers,
        regional_quantities(tables, [period]).drop("period"),
    )


def revenue_report(orders: DataFrame, period: Period | None = None) -> Report:
    """Build the revenue report from ``regional_orders`` output, so multiple periods can share one scan of the lines."""
    if period is None:
        headers = ("id_region", "region", "chiffre_affaires", "nb_commandes")
        return Report(
            "chiffre_affaires_par_region_global", headers, regional_revenue(orders)
        )
    headers = ("region", "total_chiffre_affaires", "nb_commandes")
    revenue_df = period_revenue(orders, [period]).drop("period")
    return Report(f"chiffre_affaires_par_region_{period.label}", headers, revenue_df)
