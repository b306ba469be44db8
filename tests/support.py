"""Helpers for building small test inputs and comparing results."""

import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import create_literal_df
from tallyhouse.sources.master import SOURCE_TABLES
from tallyhouse.warehouse.tables import SCHEMAS, Tables
from tallyhouse.workspace import FEED_SCHEMA, INBOX_SCHEMA

FOLDER_SCHEMAS = {
    "inbox_files": INBOX_SCHEMA,
    "order_feed": FEED_SCHEMA,
    **{
        f"src_{name}": ", ".join(map(" ".join, table.columns.items()))
        for name, table in SOURCE_TABLES.items()
    },
    **{f"wh_{name}": schema for name, schema in SCHEMAS.items()},
}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,4)": pa.decimal128(18, 4),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(rows: Sequence[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema. Dates, timestamps and decimals may be given as strings."""
    fields = [column.split() for column in schema.split(", ")]
    columns = [pa.array([row[index] for row in rows]) for index in range(len(fields))]
    return pa.table(
        {
            name: column.cast(_ARROW_TYPES[dtype])
            for (name, dtype), column in zip(fields, columns)
        }
    )


def make_df(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    return create_literal_df(spark, as_tuples(arrow_table(rows, schema)), schema)


def make_tables(spark: SparkSession, **rows: Sequence[Sequence]) -> Tables:
    return Tables(spark, lambda name: make_df(spark, rows.get(name, []), SCHEMAS[name]))


def write_folder(
    path: Path, rows: Mapping[str, Sequence[Sequence]], on_top_of: str | None = None
) -> str:
    """Write every table to a data folder as Parquet, in shuffled row order."""
    path.mkdir(exist_ok=True)
    for name, schema in FOLDER_SCHEMAS.items():
        table = arrow_table(rows.get(name, []), schema)
        if on_top_of:
            table = pa.concat_tables(
                [pq.read_table(f"{on_top_of}/{name}.parquet").cast(table.schema), table]
            )
        permutation = random.Random(0).sample(range(len(table)), len(table))
        pq.write_table(
            table.take(pa.array(permutation, pa.int64())), path / f"{name}.parquet"
        )
    return str(path)


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{table}'")
        return connection.sql(sql).to_arrow_table()


def as_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as a sorted list of tuples, nulls first."""
    return sorted(
        as_tuples(result), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order. Only floats are compared with a tolerance."""
    assert actual.schema.names == expected.schema.names
    actual_rows = rows_of(actual)
    expected_rows = rows_of(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        if row != expected_row:
            assert row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual_rows) == len(expected_rows)
