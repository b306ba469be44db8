"""Relational database sources for master data, read in parallel by key range."""

import sqlite3
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from pathlib import Path
from types import NoneType

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.sources.master import MasterSource, ParquetSource, SourceTable
from tallyhouse.storage.database import Database

_SQLITE_SUFFIXES = (".db", ".sqlite", ".sqlite3")
_ROWS_PER_BATCH = 10_000


def is_database(location: str) -> bool:
    return location.startswith("jdbc:") or location.endswith(_SQLITE_SUFFIXES)


def open_source(
    spark: SparkSession, location: str, properties: Mapping[str, str] | None = None
) -> MasterSource:
    """Return the master data source for a JDBC URL, a SQLite file or a folder of Parquet tables."""
    if location.startswith("jdbc:"):
        return JdbcSource(Database(spark, location, properties))
    if location.endswith(_SQLITE_SUFFIXES):
        return SqliteSource(spark, location)
    return ParquetSource(spark, location)


class JdbcSource:
    """A source for any database with a JDBC driver on Spark's classpath."""

    def __init__(self, database: Database):
        self._database = database
        self.spark = database.spark
        self.label = database.label

    def is_available(self) -> bool:
        try:
            with self._database.connect():
                return True
        except (Py4JJavaError, PySparkException):
            return False

    def read(self, table: SourceTable, watermark: int | None) -> DataFrame:
        return self._database.read(table.name, table.key, watermark)


class SqliteSource:
    """A read-only SQLite source. The file must be accessible at the same path on every executor."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.label = self._path = str(Path(path).absolute())
        spark.dataSource.register(SqliteTable)

    def is_available(self) -> bool:
        return Path(self._path).is_file()

    def read(self, table: SourceTable, watermark: int | None) -> DataFrame:
        options = {
            "table": table.name,
            "key": table.key,
            "partitions": self.spark.sparkContext.defaultParallelism,
        }
        if watermark is not None:
            options["above"] = watermark
        return (
            self.spark.read.format(SqliteTable.name())
            .options(**options)
            .load(self._path)
        )


class SqliteTable(DataSource):
    """A data source for one SQLite table. All columns are read as strings, since SQLite does not enforce types."""

    @classmethod
    def name(cls) -> str:
        return "sqlite_table"

    def schema(self) -> StructType:
        with _connect(self.options["path"]) as connection:
            cursor = connection.execute(
                f"SELECT * FROM {_quote(self.options['table'])} LIMIT 0"
            )
            return StructType(
                [StructField(column[0], StringType()) for column in cursor.description]
            )

    def reader(self, schema: StructType) -> DataSourceReader:
        return _SqliteRangeReader(dict(self.options))


class _SqliteRangeReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self._path = options["path"]
        self._table = _quote(options["table"])
        self._key = _quote(options["key"])
        self._above = int(options["above"]) if "above" in options else None
        self._partitions = int(options["partitions"])

    def partitions(self) -> list[InputPartition]:
        query = f"SELECT min({self._key}), max({self._key}) FROM {self._table} WHERE ?1 IS NULL OR {self._key} > ?1"
        with _connect(self._path) as connection:
            min_key, max_key = connection.execute(query, (self._above,)).fetchone()
        if min_key is None:
            return [InputPartition((1, 0))]
        stride = (max_key - min_key) // self._partitions + 1
        return [
            InputPartition((start, min(start + stride - 1, max_key)))
            for start in range(min_key, max_key + 1, stride)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        query = f"SELECT * FROM {self._table} WHERE {self._key} BETWEEN ? AND ?"
        with _connect(self._path) as connection:
            cursor = connection.execute(query, partition.value)
            schema = pa.schema(
                (column[0], pa.string()) for column in cursor.description
            )
            while rows := cursor.fetchmany(_ROWS_PER_BATCH):
                yield pa.record_batch(
                    [_to_string_array(column) for column in zip(*rows)], schema
                )


def _to_string_array(values: Sequence) -> pa.Array:
    """Convert values to an Arrow string array, with fast paths for the common all-integer and all-string cases."""
    value_types = set(map(type, values)) - {NoneType}
    if value_types == {int}:
        return pa.array(values, pa.int64()).cast(pa.string())
    return pa.array(values if value_types <= {str} else _texts(values), pa.string())


def _texts(values: Sequence) -> list[str | None]:
    return [None if value is None else str(value) for value in values]


def _connect(path: str) -> closing[sqlite3.Connection]:
    return closing(sqlite3.connect(f"{Path(path).as_uri()}?mode=ro", uri=True))


def _quote(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'
