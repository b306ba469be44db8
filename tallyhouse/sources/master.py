"""Incrementally extract the master rows added to the source system since the last load."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import run_concurrently
from tallyhouse.storage import files
from tallyhouse.storage.audit_log import AuditLog, describe_error
from tallyhouse.storage.scratch import materialize

type Marks = Mapping[str, int | None]

_UNCAST_TYPES = ("string", "decimal", "float", "double")


@dataclass(frozen=True)
class SourceTable:
    """A table definition in the source system. The first column is a monotonically increasing id."""

    name: str
    target: str
    columns: Mapping[str, str]
    renames: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.columns))


# Source-to-warehouse mapping of table and column names.
SOURCE_TABLES = {
    table.target: table
    for table in (
        SourceTable(
            "region", "regions", {"region_id": "bigint", "region_name": "string"}
        ),
        SourceTable(
            "revendeur",
            "resellers",
            {
                "revendeur_id": "bigint",
                "revendeur_name": "string",
                "region_id": "bigint",
            },
            {"revendeur_id": "reseller_id", "revendeur_name": "reseller_name"},
        ),
        SourceTable(
            "produit",
            "products",
            {
                "product_id": "bigint",
                "product_name": "string",
                "cout_unitaire": "double",
            },
            {"cout_unitaire": "unit_cost"},
        ),
        SourceTable(
            "production",
            "production",
            {
                "production_id": "bigint",
                "product_id": "bigint",
                "quantity": "bigint",
                "date_production": "string",
            },
            {"date_production": "production_date"},
        ),
    )
}


class MissingColumnsError(ValueError):
    """Raised when a source table is missing required columns."""


class MasterSource(Protocol):
    """Interface for reading master tables from a source system."""

    spark: SparkSession
    label: str

    def is_available(self) -> bool: ...

    def read(self, table: SourceTable, watermark: int | None) -> DataFrame:
        """Read the table with its source column names. Rows with an id up to ``watermark`` may be omitted."""
        ...


class ParquetSource:
    """A folder with one ``src_<table>.parquet`` per master table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.label = self._folder = folder

    def is_available(self) -> bool:
        return files.exists(self.spark, self._folder)

    def read(self, table: SourceTable, watermark: int | None) -> DataFrame:
        return self.spark.read.parquet(f"{self._folder}/src_{table.target}.parquet")


def read_master(
    source: MasterSource, table_name: str, watermark: int | None = None
) -> DataFrame:
    """Return a master table's raw rows with an id above ``watermark``, using the warehouse column names.

    Except for the id, string and fractional columns keep their source types so validation can parse and round them.
    """
    table = SOURCE_TABLES[table_name]
    df = source.read(table, watermark)
    dtypes = {column.lower(): dtype for column, dtype in df.dtypes}
    if missing := sorted(table.columns.keys() - dtypes.keys()):
        raise MissingColumnsError(f"no column for {','.join(missing)}")
    raw_dtypes = {
        c: dtypes[c]
        for c in table.columns
        if c != table.key and dtypes[c].startswith(_UNCAST_TYPES)
    }
    df = df.select(
        *(
            F.col(column).try_cast(dtype).alias(column)
            for column, dtype in (table.columns | raw_dtypes).items()
        )
    )
    if watermark is not None:
        df = df.filter(F.col(table.key) > watermark)
    return df.withColumnsRenamed(dict(table.renames))


def extract_master(
    source: MasterSource, marks: Marks, log: AuditLog
) -> dict[str, DataFrame]:
    """Snapshot the rows above each table's watermark, so that a live source is read exactly once.

    Tables that are missing, unreadable or lack a required column are logged and skipped, as is the whole
    extract if the source is unavailable. A skipped table keeps its watermark and is retried on the next run.
    """
    if not source.is_available():
        log.note("source_unavailable", source.label, "no master data was read")
        return {}

    def snapshot_table(name: str) -> DataFrame | None:
        try:
            df = materialize(read_master(source, name, marks[name]))
        except MissingColumnsError as error:
            log.note("missing_columns", name, str(error))
            return None
        except (PySparkException, Py4JJavaError, OSError) as error:
            log.note("table_unreadable", name, describe_error(error))
            return None
        log.note(
            "table_read",
            name,
            "all rows" if marks[name] is None else f"rows above id {marks[name]}",
        )
        table = SOURCE_TABLES[name]
        for source_name, target_name in {
            table.name: table.target,
            **table.renames,
        }.items():
            if source_name != target_name:
                log.note("renamed", name, f"{source_name} to {target_name}")
        return df

    snapshots = run_concurrently(
        source.spark, {name: partial(snapshot_table, name) for name in marks}
    )
    return {name: df for name, df in snapshots.items() if df is not None}
