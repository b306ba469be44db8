"""Execution context for the built-in jobs: an input data directory and an output directory.

The data directory contains one Parquet table per name, stored as ``<name>.parquet``:

- ``inbox_files``: an archive of delivered files, with ``file_name``, ``delivered_at`` and ``content``;
- ``order_feed``: raw order lines already extracted from their files;
- ``src_regions``, ``src_resellers``, ``src_products``, ``src_production``: the source system's tables;
- ``wh_regions`` to ``wh_order_lines``: the six warehouse tables.

Jobs treat the data directory as read-only. Load jobs write to their own copy of the warehouse.
"""

from collections.abc import Iterable
from datetime import date, datetime, time
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import as_date
from tallyhouse.quality.validation import Judged, judge_feed, validate_master_tables
from tallyhouse.quality.values import cast_columns
from tallyhouse.session import run_concurrently
from tallyhouse.sources.master import ParquetSource, read_master
from tallyhouse.specs import FEED_SORT_COLUMNS, MASTER_TABLES, ORDER_FEED, ORDER_PARENTS
from tallyhouse.storage.audit_log import AuditLog
from tallyhouse.storage.scratch import materialize, scratch_folder
from tallyhouse.warehouse.tables import SCHEMAS, Tables, Warehouse

# Jobs default to a fixed run date and time so that their results are reproducible.
RUN_DATE = date(2025, 12, 31)
RUN_TIME = time(18, 30)
CLOSING_DAY = date(2024, 12, 29)

INBOX_SCHEMA = "file_name string, delivered_at timestamp_ntz, content binary"
FEED_SCHEMA = (
    "source_file string, source_row bigint, delivered_at timestamp_ntz, "
    + ", ".join(f"{name} string" for name in ORDER_FEED.columns)
)


class Workspace:
    """A job's inputs and outputs. Without ``output``, results stay in scratch storage until the application exits."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str | None = None,
        run_date: date | str = RUN_DATE,
    ):
        self.spark = spark
        self.run_date = as_date(run_date)
        self.source = ParquetSource(spark, data_dir)
        self.tables = Tables(
            spark, lambda name: self._read(f"wh_{name}", SCHEMAS[name])
        )
        self._data_dir = data_dir
        self._output = output

    @cached_property
    def output(self) -> str:
        return self._output or scratch_folder(self.spark, "job")

    def open_log(self) -> AuditLog:
        return AuditLog(
            self.spark, f"{self.output}/log", datetime.combine(self.run_date, RUN_TIME)
        )

    def inbox_files(self) -> DataFrame:
        return self._spread(self._read("inbox_files", INBOX_SCHEMA), ["file_name"])

    def raw_feed(self) -> DataFrame:
        return self._spread(self._read("order_feed", FEED_SCHEMA), FEED_SORT_COLUMNS)

    def typed_feed(self) -> DataFrame:
        return cast_columns(self.raw_feed(), ORDER_FEED)

    def judged_master(self, table_names: Iterable[str] = MASTER_TABLES) -> Judged:
        """Read and validate the source rows above the warehouse's high-water marks."""
        new_rows = {
            name: read_master(self.source, name, watermark)
            for name, watermark in self.tables.marks(table_names).items()
        }
        return validate_master_tables(new_rows, self.tables, self.run_date)

    def judged_feed(self) -> DataFrame:
        """Validate the entire feed as a single batch, together with the new master rows."""

        def materialize_parents() -> Judged:
            validated = self.judged_master(ORDER_PARENTS)
            parent_names = (field.parent for field in ORDER_FEED.fields)
            return run_concurrently(
                self.spark,
                {
                    name: partial(materialize, validated[name])
                    for name in parent_names
                    if name
                },
            )

        return judge_feed(
            self.raw_feed(), self.tables, materialize_parents, self.run_date
        )

    def warehouse(self, table_names: Iterable[str] = SCHEMAS) -> Warehouse:
        """Return the warehouse in the output directory, creating it from a copy of the given tables if needed."""
        warehouse = Warehouse(self.spark, f"{self.output}/warehouse")
        if not warehouse.exists():
            warehouse.create({name: self._path(f"wh_{name}") for name in table_names})
        return warehouse

    def _path(self, table: str) -> str:
        return f"{self._data_dir}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))

    def _spread(self, df: DataFrame, partition_columns: Iterable[str]) -> DataFrame:
        """Repartition a table with too few input splits so that parsing uses all cores."""
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(parallelism, *partition_columns)
            if 2 * df.rdd.getNumPartitions() <= parallelism
            else df
        )
