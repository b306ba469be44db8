"""SQL views for querying the warehouse tables and the predefined reports."""

from collections.abc import Mapping
from string import Template
from typing import Any, Self

from pyspark.sql import DataFrame

from tallyhouse.warehouse.shared_views import REPORT_VIEWS, publish_views
from tallyhouse.warehouse.tables import SCHEMAS, Tables, Warehouse


class ReportViews:
    """Manages the ``REPORT_VIEWS`` and a ``wh_<table>`` view for each table.

    Views over a ``Warehouse`` are registered in the catalog, are visible to other sessions and automatically reflect
    later commits. Any other ``Tables`` instance gets temporary views backed by its DataFrames.
    """

    def __init__(self, tables: Tables):
        self._tables = tables
        self._spark = tables.spark

    def create(self) -> Self:
        """Create or replace all views."""
        table_views = {name: f"wh_{name}" for name in SCHEMAS}
        if isinstance(self._tables, Warehouse):
            for view in (*table_views.values(), *REPORT_VIEWS):
                self._spark.catalog.dropTempView(view)
            publish_views(self._tables.store, list(SCHEMAS))
            return self
        for name, view in table_views.items():
            self._tables[name].createOrReplaceTempView(view)
        for name, query in REPORT_VIEWS.items():
            self._spark.sql(
                Template(query).substitute(table_views)
            ).createOrReplaceTempView(name)
        return self

    def require(self, *names: str) -> None:
        """Check that the given views exist, raising a ``LookupError`` that lists any missing ones."""
        missing = [name for name in names if not self._spark.catalog.tableExists(name)]
        if missing:
            raise LookupError(f"no such view: {', '.join(missing)}")

    def read(self, name: str) -> DataFrame:
        self.require(name)
        return self._spark.table(name)

    def select(
        self, query: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run a query, binding ``parameters`` to its ``:name`` markers. Non-query statements fail to parse."""
        self.require(*REPORT_VIEWS)
        return self._spark.sql(
            f"SELECT * FROM (\n{query.strip().rstrip(';')}\n)", dict(parameters or {})
        )
