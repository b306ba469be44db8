"""Bitmap-based flagging of rows in a wide materialized table, without shuffling the table.

Each row has a stable position. Queries shuffle only the columns they need and return the matching positions as a
bitmap of 64-bit words. Bitmaps take one bit per row and flag, so they can be broadcast to the table.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.sets import union_by_name
from tallyhouse.storage.scratch import materialize

_POSITION = "_position"
_WORDS_PER_BLOCK = 64


def store_with_positions(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with a unique position that stays stable in all downstream steps."""
    return materialize(
        rows.withColumn(_POSITION, F.monotonically_increasing_id()), compact=True
    )


def build_position_bitmap(rows: DataFrame, *keys: str) -> DataFrame:
    """Build a bitmap of the positions in ``rows`` for each value of ``keys``, with one output row per 64-bit word."""
    return rows.groupBy(*keys, _word().alias("_word")).agg(
        F.bit_or(_position_bit_mask()).alias("_bits")
    )


def flag_positions(
    rows: DataFrame,
    bitmaps: Mapping[str, DataFrame],
    max_broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Add a boolean column for each ``name: bitmap`` in ``bitmaps``, true where the row's position is set.

    If the bitmaps exceed ``max_broadcast_bytes``, fall back to shuffling the rows once, in equal-sized blocks.
    """

    def get_block_start(word_index: Column) -> Column:
        return word_index - word_index % _WORDS_PER_BLOCK

    def build_dense_bitmap(name: str) -> Column:
        word_indices = F.sequence(
            F.col("_block"), F.col("_block") + _WORDS_PER_BLOCK - 1
        )
        return F.transform(
            word_indices,
            lambda word_index: F.zeroifnull(F.col("_words")[word_index][name]),
        ).alias(name)

    blocks = materialize(
        union_by_name(
            bitmap.select("_word", F.col("_bits").alias(name))
            for name, bitmap in bitmaps.items()
        )
        .withColumn("_block", get_block_start(F.col("_word")))
        .repartition("_block")
        .groupBy("_block", "_word")
        .agg(F.struct(*(F.bit_or(name).alias(name) for name in bitmaps)).alias("_bits"))
        .groupBy("_block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias(
                "_words"
            )
        )
        .select("_block", *map(build_dense_bitmap, bitmaps))
    )
    can_broadcast = (
        blocks.count() * len(bitmaps) * _WORDS_PER_BLOCK * 8 <= max_broadcast_bytes
    )
    word_offset = (_word() % _WORDS_PER_BLOCK).cast("int")
    return (
        rows.join(
            blocks.hint("broadcast" if can_broadcast else "shuffle_hash"),
            get_block_start(_word()) == F.col("_block"),
            "left",
        )
        .withColumns(
            {
                name: F.zeroifnull(F.get(name, word_offset)).bitwiseAND(
                    _position_bit_mask()
                )
                != 0
                for name in bitmaps
            }
        )
        .drop("_block")
    )


def _word() -> Column:
    return F.shiftright(_POSITION, 6)


def _position_bit_mask() -> Column:
    return F.expr(f"shiftleft(1L, int({_POSITION} & 63))")
