"""Denormalized order history: one row per order line, partitioned by month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import as_date, month_label
from tallyhouse.functions.numbers import line_amount
from tallyhouse.storage.table_store import TableStore
from tallyhouse.warehouse.tables import Tables

_SCHEMA = (
    "line_key bigint, order_no string, order_date date, reseller_id bigint, reseller_name string, "
    "region_id bigint, region_name string, product_id bigint, product_name string, "
    "quantity int, unit_price decimal(18,4), amount decimal(38,4), month string"
)


class OrderHistory:
    """Order lines joined with their order, reseller, region and product. Months use the ``YYYY-MM`` format."""

    def __init__(self, spark: SparkSession, root: str):
        self._store = TableStore(spark, root, {"history": _SCHEMA})

    def write(self, tables: Tables, months: Sequence[str] = ()) -> None:
        """Write all months, or overwrite only the partitions for ``months`` and leave the others untouched."""
        orders = tables["orders"]
        month_starts = [_month_start(month) for month in months]
        partition_values = [start.isoformat()[:7] for start in month_starts]
        if months:
            order_date = F.col("order_date")
            in_date_range = order_date.between(
                min(month_starts), F.last_day(F.lit(max(month_starts)))
            )
            orders = orders.filter(
                in_date_range & month_label(order_date).isin(partition_values)
            )
        # Join the name columns last so the lines are still narrow when they are shuffled.
        history_df = (
            tables["order_lines"]
            .join(orders, "order_key")
            .join(tables["products"], "product_key")
            .join(
                tables["resellers"].join(tables["regions"], "region_id"), "reseller_id"
            )
            .withColumns(
                {"amount": line_amount(), "month": month_label(F.col("order_date"))}
            )
        )
        transaction = self._store.begin()
        transaction.replace_partitions(
            "history", history_df, "month", emptied=partition_values
        )
        transaction.commit()

    def read(self, month: str | None = None) -> DataFrame:
        if month is None:
            return self._store.read("history").drop("month")
        return self._store.read_partition(
            "history", _month_start(month).isoformat()[:7]
        ).drop("month")


def _month_start(month: str) -> date:
    return as_date(f"{month}-01")
