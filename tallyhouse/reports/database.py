"""Run the standard reports directly against a warehouse in a relational database.

Rows are read in parallel, partitioned by key range. All aggregations and comparisons run in Spark, so the
database's numeric types and collation cannot affect the results.
"""

from collections.abc import Sequence
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import as_date
from tallyhouse.reports.periods import Period
from tallyhouse.reports.regions import (
    period_revenue,
    regional_orders,
    regional_quantities,
    regional_revenue,
)
from tallyhouse.reports.stock import stock_levels
from tallyhouse.sources.databases import is_database, open_source
from tallyhouse.sources.master import SourceTable
from tallyhouse.warehouse.tables import SCHEMAS, Tables

_REPORTS = {
    "stock_on_hand": lambda tables, as_of_date, periods: stock_levels(tables),
    "stock_as_of": lambda tables, as_of_date, periods: stock_levels(
        tables, as_date(as_of_date or "")
    ),
    "quantity_by_region": lambda tables, as_of_date, periods: regional_quantities(
        tables
    ),
    "quantity_by_region_period": lambda tables, as_of_date, periods: regional_quantities(
        tables, periods
    ),
    "revenue_by_region": lambda tables, as_of_date, periods: regional_revenue(
        regional_orders(tables)
    ),
    "revenue_by_region_period": lambda tables, as_of_date, periods: period_revenue(
        regional_orders(tables), periods
    ),
}


def report_from_database(
    spark: SparkSession,
    address: str,
    report_name: str,
    as_of_date: date | str | None = None,
    periods: Sequence[Period] = (),
) -> DataFrame:
    """Return the named report in its standard order. Raises ``ValueError`` without a valid required date or period."""
    if report_name not in _REPORTS:
        raise ValueError(
            f"there is no report {report_name!r}; choose from {', '.join(_REPORTS)}"
        )
    return _REPORTS[report_name](database_tables(spark, address), as_of_date, periods)


def database_tables(spark: SparkSession, address: str) -> Tables:
    """Return a snapshot of the warehouse tables at a JDBC URL or in a SQLite file.

    Raises ``ConnectionError`` if the database is unreachable, and ``LookupError`` if a table is missing.
    """
    if not is_database(address):
        raise ValueError("the address must be a JDBC URL or the path of a SQLite file")
    source = open_source(spark, address)
    if not source.is_available():
        raise ConnectionError(f"cannot reach {source.label}")

    def read_table(name: str) -> DataFrame:
        column_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(SCHEMAS[name])
        }
        try:
            df = source.read(SourceTable(name, name, column_types), None)
        except (PySparkException, Py4JJavaError) as error:
            raise LookupError(
                f"cannot read the table {name} in {source.label}"
            ) from error
        return df.select(
            *(
                F.col(column).cast(data_type)
                for column, data_type in column_types.items()
            )
        )

    return Tables(spark, read_table).snapshot()
