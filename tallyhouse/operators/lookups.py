"""Skew-tolerant lookup joins and join pre-filters."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` so that adaptive query execution (AQE) can always split skewed partitions of ``df``.

    AQE skips skew handling if ``lookup_df`` is aggregated by those keys, or if the next step groups or joins by
    them, because either shares the join's partitioning. Adding a hash of the keys as a join key matches the same
    rows but gives the join its own partitioning. A small ``lookup_df`` is still broadcast.
    """
    _require_same_types(df, lookup_df, keys)
    left, right = (
        side.withColumn("_hash", F.xxhash64(*keys)) for side in (df, lookup_df)
    )
    return left.join(right, ["_hash", *keys], how).drop("_hash")


def broadcast_if_small(lookup_df: DataFrame, max_rows: int = 4_000_000) -> DataFrame:
    """Mark ``lookup_df`` for broadcast if it has at most ``max_rows`` rows, so that joining it needs no shuffle.

    The default limit assumes a key plus one or two numeric columns, or about 200 MB in total.
    """
    return F.broadcast(lookup_df) if lookup_df.count() <= max_rows else lookup_df


def filter_by_key_ranges(
    df: DataFrame, lookup_df: DataFrame, key: str, num_ranges: int = 32
) -> DataFrame:
    """Pre-filter a stored table for a join, using a few ranges that cover all ``key`` values in ``lookup_df``.

    The range predicates are pushed down to the scan, so most of a long history is skipped if files are sorted by key.
    """
    partitioned_keys = (
        lookup_df.select(key).dropna().distinct().repartitionByRange(num_ranges, key)
    )
    bounds = (
        partitioned_keys.withColumn("_slice", F.spark_partition_id())
        .groupBy("_slice")
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return df.filter(
        reduce(
            or_,
            (F.col(key).between(low, high) for _, low, high in bounds),
            F.lit(False),
        )
    )


def screen(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], num_words: int = 2**20
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches and definite non-matches for ``lookup_df`` on ``keys``.

    Use this before a selective join to avoid shuffling non-matches. The lookup keys are broadcast as a Bloom filter
    of at most ``num_words`` 64-bit words. False positives increase as it fills, but there are no false negatives.
    """
    _require_same_types(df, lookup_df, keys)
    key_hash = F.xxhash64(*keys)
    word_index = F.shiftrightunsigned(key_hash, 18) % num_words
    bit_offsets = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit_mask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
            for offset in bit_offsets
        ),
    )
    bloom_filter = lookup_df.groupBy(word_index.alias("_seen_word")).agg(
        F.bit_or(bit_mask).alias("_seen_bits")
    )
    probed = df.join(
        F.broadcast(bloom_filter), word_index == F.col("_seen_word"), "left"
    )
    might_match = F.zeroifnull("_seen_bits").bitwiseAND(bit_mask) == bit_mask
    return probed.filter(might_match).drop(*bloom_filter.columns), probed.filter(
        ~might_match
    ).drop(*bloom_filter.columns)


def semi_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose keys exist in ``lookup_df``. Tolerates key skew on both sides."""
    return skew_join(df, lookup_df.select(*keys).distinct(), keys, "left_semi")


def flag_matches(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's keys exist in ``lookup_df``, without duplicating rows."""
    lookup_keys = lookup_df.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return skew_join(df, lookup_keys, keys, "left").withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def _require_same_types(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> None:
    if df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise TypeError(
            f"{', '.join(keys)} must have the same types on both sides, or their hashes would differ"
        )
