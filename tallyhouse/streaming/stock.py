"""Stock balances and oversell alerts, from streams of production lots and order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.ordered import running_totals
from tallyhouse.reports.stock import to_stock_movements, movement_aggregates
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.table_store import Change, TableStore
from tallyhouse.streaming.sink import UpsertTable, write_to_store


class StockBalance:
    """A table of current stock for every known product with at least one stock movement."""

    _SCHEMA = "product_id bigint, produced bigint, ordered bigint, stock bigint, movements bigint"

    def __init__(self, spark: SparkSession, root: str):
        self._stock = UpsertTable(spark, root, self._SCHEMA, key="product_id")

    def writer(
        self, lots: DataFrame, lines: DataFrame, products: DataFrame
    ) -> DataStreamWriter:
        """Build a writer for the ``lots`` and ``lines`` streams, which may be out of order. ``products`` is static."""
        return self._stock.writer(
            to_stock_movements(lots, lines)
            .groupBy("product_key")
            .agg(*movement_aggregates(), F.count("*").alias("movements"))
            .join(products, "product_key")
            .select("product_id", "produced", "ordered", "movements")
            .withColumn("stock", F.col("produced") - F.col("ordered"))
        )

    def read(self) -> DataFrame:
        return self._stock.read()


class OversellAlerts:
    """A table with one alert per product, for the first order line that makes its stock negative.

    Balances are stored in a table because per-key streaming state would send all lines of a hot product
    to one task. Each batch is aggregated by product, and a distributed running total is computed only for
    products that could be oversold in that batch. Each batch appends only its deltas; a product's balance
    is the sum of its rows, which are rolled up during compaction.
    """

    _SCHEMAS = {
        "balances": "product_key bigint, product_id bigint, balance bigint",
        "alerts": "product_id bigint, line_key bigint, stock bigint",
    }

    def __init__(self, spark: SparkSession, root: str):
        self._store = TableStore(spark, root, self._SCHEMAS)

    def writer(
        self, lines: DataFrame, products: DataFrame, production: DataFrame
    ) -> DataStreamWriter:
        """Build a writer for ``lines``, a stream in ``line_key`` order. Opening stock is total ``production``."""
        produced = production.groupBy("product_key").agg(
            F.sum("quantity").alias("balance")
        )
        opening_balances = (
            products.select("product_key", "product_id")
            .join(produced, "product_key", "left")
            .fillna(0)
        )

        def merge_batch(txn: Change, batch_df: DataFrame) -> None:
            if not txn.base.version:
                txn.append("balances", opening_balances)
            txn.merge_folders("balances", _sum_balances)
            demand = batch_df.groupBy("product_key").agg(
                F.sum("quantity").alias("net"),
                F.sum(F.greatest("quantity", F.lit(0))).alias("gross"),
            )
            affected_balances = materialize(
                _sum_balances(txn.read("balances").join(demand, "product_key"))
            )
            unalerted = affected_balances.join(
                txn.read("alerts"), "product_id", "left_anti"
            )
            at_risk = unalerted.filter(F.col("balance") < F.col("gross"))
            if not at_risk.isEmpty():
                txn.merge_folders("alerts", lambda alerts: alerts.orderBy("product_id"))
                txn.append(
                    "alerts", _first_oversell(batch_df.join(at_risk, "product_key"))
                )
            txn.append(
                "balances", affected_balances.withColumn("balance", -F.col("net"))
            )

        return write_to_store(
            lines.select("line_key", "product_key", "quantity"),
            self._store,
            merge_batch,
        )

    def read(self) -> DataFrame:
        return self._store.read("alerts")


def _sum_balances(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*changes.drop("balance").columns).agg(
        F.sum("balance").alias("balance")
    )


def _first_oversell(lines: DataFrame) -> DataFrame:
    lines = lines.select("product_id", "line_key", "quantity", "balance")
    return (
        running_totals(lines, ["product_id"], ["line_key"], {"taken": "quantity"})
        .withColumn("stock", F.col("balance") - F.col("taken"))
        .filter(F.col("stock") < 0)
        .groupBy("product_id")
        .agg(
            F.min("line_key").alias("line_key"),
            F.min_by("stock", "line_key").alias("stock"),
        )
    )
