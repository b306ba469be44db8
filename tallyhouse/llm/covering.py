"""Cluster 64-bit fingerprints by Hamming distance using covering locality-sensitive hashing (no false negatives).

See Pagh, "Locality-sensitive Hashing without False Negatives" (2016).
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import cycle

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import flat_map, map_values
from tallyhouse.operators.components import contract_to_stars
from tallyhouse.operators.lookups import skew_join
from tallyhouse.storage.scratch import materialize

_BITS = 64
_BUCKET_KEY = ["mask", "bits"]


def covering_masks(radius: int, fixed: int = 0) -> list[int]:
    """Return signed bitmasks such that any ``radius`` bits outside ``fixed`` are all excluded by at least one mask.

    Each free bit is assigned a non-zero binary vector of length ``radius + 1``. Each non-zero vector defines a mask:
    the bits with which its inner product is odd. For any ``radius`` vectors, some vector is orthogonal to all of them.
    Unit vectors are assigned first, so every mask extends ``fixed`` as long as more than ``radius`` bits are free.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    bit_vectors = list(
        zip((bit for bit in range(_BITS) if not fixed >> bit & 1), cycle(vectors))
    )
    masks = {
        sum(1 << bit for bit, bit_vec in bit_vectors if (bit_vec & vec).bit_count() % 2)
        for vec in vectors
    }
    return sorted(
        fixed | int.from_bytes(mask.to_bytes(_BITS // 8), signed=True) for mask in masks
    )


def group_by_hamming_distance(
    fingerprints: DataFrame, radius: int, bucket_size: int = 512
) -> DataFrame:
    """Assign each distinct ``fingerprint`` a ``group``: the smallest fingerprint in its connected component.

    Edges connect fingerprints that differ in at most ``radius`` bits. Fingerprints that are equal under a mask share
    a bucket, and each bucket emits only a spanning forest of its edges. Buckets with more than ``bucket_size`` members
    are split again with masks over the bits in which their members can still differ.
    """
    if radius < 0 or bucket_size < 2**radius:
        raise ValueError(
            "radius must not be negative, and bucket_size must be at least 2 ** radius"
        )
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    entries = _assign_buckets(
        distinct, F.lit(covering_masks(radius)).cast("array<bigint>")
    )
    edges = []
    while True:
        sizes = materialize(
            entries.groupBy(*_BUCKET_KEY).count().filter(F.col("count") > 1)
        )
        small = sizes.filter(F.col("count") <= bucket_size)
        oversized = sizes.filter(F.col("count") > bucket_size)
        buckets = (
            skew_join(entries, small, _BUCKET_KEY)
            .groupBy(*_BUCKET_KEY)
            .agg(F.collect_list("fingerprint").alias("members"))
        )
        edges.append(
            flat_map(
                buckets.select("members"),
                [],
                partial(_link_bucket_members, radius),
                "high bigint, low bigint",
            )
        )
        if oversized.isEmpty():
            break
        refined = oversized.withColumn(
            "finer",
            map_values(partial(covering_masks, radius), "array<bigint>", "mask"),
        )
        entries = materialize(
            _assign_buckets(
                skew_join(entries, materialize(refined), _BUCKET_KEY), F.col("finer")
            ).distinct()
        )

    stars = contract_to_stars(
        reduce(DataFrame.unionByName, edges).distinct()
    ).withColumnRenamed("high", "fingerprint")
    group = F.coalesce("low", "fingerprint").alias("group")
    return distinct.join(stars, "fingerprint", "left").select("fingerprint", group)


def _assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
    entries = df.select("fingerprint", F.explode(masks).alias("mask"))
    return entries.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _link_bucket_members(radius: int, members: list[int]) -> Iterator[tuple[int, int]]:
    """Yield edges linking members to the smallest fingerprint in their connected component within the bucket."""
    unvisited = np.sort(np.array(members, np.int64))
    while len(unvisited) > 1:
        root, unvisited = int(unvisited[0]), unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            within_radius = (
                np.bitwise_count((unvisited ^ frontier.pop()).view(np.uint64)) <= radius
            )
            neighbors, unvisited = (
                unvisited[within_radius].tolist(),
                unvisited[~within_radius],
            )
            frontier += neighbors
            yield from ((member, root) for member in neighbors)
