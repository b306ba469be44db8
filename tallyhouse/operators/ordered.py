"""Distributed row numbers, running totals and fills for windows too large for one task.

Rows are range-partitioned into slices of roughly equal size, one per shuffle partition, regardless of
group boundaries, so a skewed group spans many slices. Each slice is processed independently and then
adjusted by the aggregate of the preceding slices. These offsets take at most one row per slice.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import create_literal_df
from tallyhouse.storage.scratch import materialize

SLICE_COLUMN = "_slice"

type Ordering = Sequence[str | Column]


def assign_range_slices(rows: DataFrame, order: Ordering) -> DataFrame:
    """Add the range partition ID as ``SLICE_COLUMN``, which is non-decreasing along ``order``.

    Range boundaries are sampled, so the result is materialized to give every downstream step the same slices.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn(SLICE_COLUMN, F.spark_partition_id())
    )


def add_row_numbers(
    rows: DataFrame, order: Ordering, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start`` as ``output_col``, sorted by ``order``, which must have no ties."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    with_ids = materialize(
        sorted_rows.withColumns(
            {
                SLICE_COLUMN: F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    offsets = []
    for slice_id, min_id, row_count in sorted(
        with_ids.groupBy(SLICE_COLUMN).agg(F.min(output_col), F.count("*")).collect()
    ):
        offsets.append((slice_id, start - min_id))
        start += row_count
    offsets_df = create_literal_df(
        rows.sparkSession, offsets, f"{SLICE_COLUMN} int, _shift bigint"
    )
    numbered = with_ids.join(F.broadcast(offsets_df), SLICE_COLUMN).withColumn(
        output_col, F.col(output_col) + F.col("_shift")
    )
    return numbered.drop(SLICE_COLUMN, "_shift")


def add_row_numbers_by_block(
    rows: DataFrame,
    order: Sequence[str],
    output_col: str,
    start: int = 1,
    block_size: int = 4096,
) -> DataFrame:
    """Like ``add_row_numbers``, for materialized rows whose last ``order`` column is an integer, e.g. a file row number.

    Rows are bucketed into blocks by that column. Only the block counts are globally sorted and materialized,
    which avoids an extra copy of the rows.
    """
    block_keys = [*order[:-1], "_block"]
    rows = rows.withColumn("_block", F.floor(F.col(order[-1]) / block_size))
    block_ends = running_totals(
        materialize(rows.groupBy(*block_keys).count()),
        [],
        block_keys,
        {"_end": "count"},
    )
    block_offsets = block_ends.select(
        *block_keys, (F.col("_end") - F.col("count") + start - 1).alias(output_col)
    )
    block_row_number = F.row_number().over(
        Window.partitionBy(*block_keys).orderBy(order[-1])
    )
    return (
        rows.join(block_offsets, block_keys)
        .withColumn(output_col, F.col(output_col) + block_row_number)
        .drop("_block")
    )


def running_totals(
    rows: DataFrame, by: Sequence[str], order: Ordering, totals: Mapping[str, str]
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each ``name: column`` in ``totals``.

    Sums are computed per ``by`` group, and the group keys must not be null. ``order`` must have no
    ties within a group.
    """
    return _prefix_scan(
        rows,
        by,
        order,
        totals,
        F.sum,
        lambda local_sum, offset: local_sum + F.zeroifnull(offset),
    )


def running_maxima(
    rows: DataFrame, by: Sequence[str], order: Ordering, maxima: Mapping[str, str]
) -> DataFrame:
    """Like ``running_totals``, but add the cumulative maximum, ignoring nulls."""
    return _prefix_scan(rows, by, order, maxima, F.max, F.greatest)


def _prefix_scan(
    rows: DataFrame,
    by: Sequence[str],
    order: Ordering,
    outputs: Mapping[str, str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    if not by:
        return _prefix_scan(
            rows.withColumn("_all", F.lit(0)),
            ["_all"],
            order,
            outputs,
            aggregate,
            combine,
        ).drop("_all")
    sliced = assign_range_slices(rows, [*by, *order])
    slice_keys = [*by, SLICE_COLUMN]
    carry_cols = {name: f"_before_{name}" for name in outputs}

    slice_window = Window.partitionBy(*by).orderBy(SLICE_COLUMN)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_df = (
        sliced.groupBy(*slice_keys)
        .agg(*(aggregate(column).alias(name) for name, column in outputs.items()))
        .withColumns(
            {
                carry_cols[name]: aggregate(name).over(preceding_window)
                for name in outputs
            }
        )
        .withColumn("_continues", F.row_number().over(slice_window) > 1)
        .filter("_continues")
        .select(*slice_keys, *carry_cols.values())
    )

    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    results = {
        name: combine(aggregate(column).over(running_window), F.col(carry_cols[name]))
        for name, column in outputs.items()
    }
    # Only the first group in a slice can continue from an earlier slice, which bounds the broadcast size.
    return (
        sliced.join(F.broadcast(carry_df), slice_keys, "left")
        .withColumns(results)
        .drop(SLICE_COLUMN, *carry_cols.values())
    )
