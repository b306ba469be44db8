"""Duplicate row detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookups import screen
from tallyhouse.storage.scratch import materialize


def point_to_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    among: Column | None = None,
) -> DataFrame:
    """Add a struct ``output_col`` holding the ``order`` values of the first row with the same ``keys``.

    The struct is null on the first occurrence itself. Key comparison is null-safe, and ``order`` must be
    unique within a group. Rows that do not satisfy ``among`` count as neither duplicates nor first occurrences.

    First occurrences are found by aggregation, which reduces a large group of duplicates before the shuffle,
    whereas a window would sort it in one task. For most rows only a key hash is shuffled: full keys
    are compared, and first occurrences joined back, only where the hash may be duplicated.
    """
    is_eligible = F.lit(True) if among is None else among
    sort_key = F.struct(*order)
    fingerprint = F.xxhash64(*keys)
    group_key = F.struct(*keys)
    hashed = df.withColumn("_fingerprint", F.when(is_eligible, fingerprint))
    duplicate_hashes = (
        hashed.filter(is_eligible)
        .groupBy("_fingerprint")
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    candidates, non_duplicates = (
        part.drop("_fingerprint")
        for part in screen(hashed, materialize(duplicate_hashes), ["_fingerprint"])
    )
    first_occurrences = (
        candidates.filter(is_eligible)
        .groupBy(*keys)
        .agg(F.min(sort_key).alias(output_col), F.count("*").alias("_copies"))
        .filter(F.col("_copies") > 1)
        .select(
            fingerprint.alias("_fingerprint"), group_key.alias("_group"), output_col
        )
    )
    join_condition = (fingerprint == F.col("_fingerprint")) & (
        group_key == F.col("_group")
    )
    # Broadcasting would not help: first occurrences are as wide as the candidates and nearly as numerous.
    return (
        candidates.join(first_occurrences.hint("merge"), join_condition, "left")
        .withColumn(
            output_col,
            F.when(is_eligible & (sort_key != F.col(output_col)), F.col(output_col)),
        )
        .drop("_fingerprint", "_group")
        .unionByName(non_duplicates, allowMissingColumns=True)
    )
