"""Derivation of order headers and their surrogate keys from numbered lines, without reshuffling the lines.

Headers are numbered in the order of their first lines. If an order's lines are contiguous, its key follows from the
number of headers started so far, counted in a bitmap with one bit per line. Other orders are joined on order number.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookups import broadcast_if_small, skew_join, screen
from tallyhouse.operators.ordered import running_totals
from tallyhouse.storage.scratch import materialize

# An order is exploded into one row per bitmap word it spans, so longer orders fall back to the join.
_MAX_RUN_LENGTH = 1 << 16


def assign_order_keys(
    lines_df: DataFrame, first_key: int
) -> tuple[DataFrame, DataFrame]:
    """Derive a header per order number, date and reseller, keyed from ``first_key`` in ``line_key`` order.

    Expects materialized lines. Return the headers and lines. Each line gets its order number's highest ``order_key``.
    """
    headers_df = materialize(_headers_with_positions(lines_df), compact=True)
    bitmap_df = broadcast_if_small(materialize(_starts(headers_df, first_key)))
    headers_df = _with_order_key_as_of(headers_df, "first_line", bitmap_df)
    non_contiguous_df = materialize(_non_contiguous_orders(headers_df))
    candidates_df, contiguous_df = screen(
        _with_order_key_as_of(lines_df, "line_key", bitmap_df),
        non_contiguous_df,
        ["order_no"],
    )
    joined_df = skew_join(candidates_df, non_contiguous_df, ["order_no"], "left")
    resolved_df = joined_df.withColumn(
        "order_key", F.coalesce("_last_key", "order_key")
    ).drop("_last_key")
    return headers_df, contiguous_df.unionByName(resolved_df)


def _headers_with_positions(lines_df: DataFrame) -> DataFrame:
    """Return each header with its ``first_line`` and ``run`` length, which is null if non-contiguous or too long."""
    first_line = F.min("line_key")
    line_count = F.count("*")
    run_length = F.when(
        (F.max("line_key") - first_line + 1 == line_count)
        & (line_count <= _MAX_RUN_LENGTH),
        line_count,
    )
    return lines_df.groupBy("order_no", "order_date", "reseller_id").agg(
        first_line.alias("first_line"), run_length.alias("run")
    )


def _starts(headers_df: DataFrame, first_key: int) -> DataFrame:
    """Build a bitmap of header starts: one word per 64 lines, with the key of the last header starting before it."""
    first_line = F.col("first_line")
    words_df = (
        headers_df.withColumn(
            "_word",
            F.explode(
                F.sequence(
                    _word(first_line),
                    _word(first_line + F.zeroifnull(F.col("run") - 1)),
                )
            ),
        )
        .withColumn("_begins", (F.col("_word") == _word(first_line)).cast("bigint"))
        .groupBy("_word")
        .agg(
            F.bit_or(F.expr("shiftleft(_begins, int(first_line & 63))")).alias(
                "_starts"
            )
        )
    )
    totals_df = running_totals(
        words_df.withColumn("_count", F.bit_count("_starts")),
        [],
        ["_word"],
        {"_end": "_count"},
    )
    return totals_df.select(
        "_word",
        "_starts",
        (F.col("_end") - F.col("_count") + first_key - 1).alias("_key_before"),
    )


def _with_order_key_as_of(
    df: DataFrame, line_key_column: str, bitmap_df: DataFrame
) -> DataFrame:
    """Add the ``order_key`` of the last header that starts at or before the line in ``line_key_column``."""
    start_count = F.bit_count(
        F.expr(f"shiftleft(_starts, int(63 - ({line_key_column} & 63)))")
    )
    joined_df = df.join(
        bitmap_df, _word(F.col(line_key_column)) == F.col("_word"), "left"
    )
    return joined_df.select(
        *df.columns, (F.col("_key_before") + start_count).alias("order_key")
    )


def _non_contiguous_orders(headers_df: DataFrame) -> DataFrame:
    """Return the highest key of each order number with multiple headers, non-contiguous lines or too many lines."""
    needs_join = (F.count("*") > 1) | (F.count("run") == 0)
    orders_df = headers_df.groupBy("order_no").agg(
        F.when(needs_join, F.max("order_key")).alias("_last_key")
    )
    return orders_df.filter(F.isnotnull("_last_key"))


def _word(line_key: Column) -> Column:
    return F.shiftright(line_key, 6)
