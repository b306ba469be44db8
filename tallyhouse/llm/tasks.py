"""Helpers for applying Python functions to Arrow batches in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tallyhouse.operators.ordered import running_totals
from tallyhouse.session import settings
from tallyhouse.storage.scratch import materialize, materialize_and_clean_up

# Python objects use far more memory than Arrow data, so limit how much of a batch is converted at once.
_SLICE_BYTES = 1 << 19
# Executors and their Python workers each retain buffers several times the size of the largest batch processed.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def map_values(func: Callable, return_type: str, *input_cols: Column | str) -> Column:
    """Return a column that applies ``func`` to each row's ``input_cols`` using an Arrow UDF."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        batch = pa.table(
            list(columns), names=[str(index) for index in range(len(columns))]
        )
        results = [
            pa.array([func(*row) for row in batch_to_rows(chunk)], arrow_type)
            for chunk in split_batch(batch)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(process_batch, spark_type)(*input_cols)


def flat_map(
    df: DataFrame,
    keep_cols: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Pass ``keep_cols`` through and call ``func`` on each row's other columns, emitting one row per result tuple.

    Each task gets its own copy of ``func``, so it can keep state across rows.
    """
    output_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_type)
    keep_cols = list(keep_cols)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in split_batch(batch)):
            source_indices, results = [], []
            for index, row in enumerate(batch_to_rows(chunk.drop_columns(keep_cols))):
                results += func(*row)
                source_indices += [index] * (len(results) - len(source_indices))
            if results:
                passthrough = [chunk[name].take(source_indices) for name in keep_cols]
                yield pa.record_batch(
                    passthrough + rows_to_batch(results, arrow_schema).columns,
                    names=keep_cols + arrow_schema.names,
                )

    return df.mapInArrow(
        process_batches, StructType([*df.select(*keep_cols).schema, *output_type])
    )


def use_small_batches(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits the Arrow batches sent to Python to a few megabytes."""
    return settings(spark, _SMALL_BATCH_CONF)


def materialize_in_small_batches(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``materialize_and_clean_up`` with small Arrow batches, for jobs that process text in Python."""
    with use_small_batches(spark):
        return materialize_and_clean_up(spark, build_df)


def batch_to_rows(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def rows_to_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(columns, schema)],
        schema=schema,
    )


def iter_broadcast_blocks(
    df: DataFrame, row_size: Column, max_block_size: int
) -> Iterator[list[Row]]:
    """Collect the distinct rows of a lookup table in one or more blocks small enough to broadcast.

    Excluding its first row, each block's total ``row_size`` is at most ``max_block_size``. Sizes must be positive.
    """
    with_sizes = df.distinct().withColumn("_size", row_size)
    total_size = with_sizes.agg(F.sum("_size")).first()[0] or 0
    if total_size <= max_block_size:
        yield with_sizes.drop("_size").collect()
        return
    with_offsets = materialize(
        running_totals(with_sizes, [], df.columns, {"_end": "_size"})
    )
    for start in range(0, total_size, max_block_size):
        yield with_offsets.where(
            F.col("_end").between(start + 1, start + max_block_size)
        ).select(*df.columns).collect()


def split_batch(
    batch: pa.RecordBatch | pa.Table, target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch | pa.Table]:
    """Split a batch into non-empty slices averaging ``target_bytes`` bytes."""
    rows_per_slice = max(1, batch.num_rows * target_bytes // max(batch.nbytes, 1))
    return (
        batch.slice(start, rows_per_slice)
        for start in range(0, batch.num_rows, rows_per_slice)
    )
