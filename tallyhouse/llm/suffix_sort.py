"""Distributed merge sort of suffixes that also computes the longest common prefix (LCP) of adjacent suffixes.

Each task sorts its input, splits it at shared range bounds and front-codes the sorted runs. Whole runs are shuffled,
and the runs in each range are then merged with a loser tree.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from math import ceil
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.sorted_runs import Entry, front_encode, front_decode, merge_runs
from tallyhouse.llm.tasks import rows_to_batch, batch_to_rows

_SAMPLES_PER_RANGE = 32
_SORT_BATCH_SIZE = 1 << 16
_SORT_COLUMNS = ("suffix", "seed_length")


def scan_sorted(
    suffixes: DataFrame,
    scan: Callable[[Iterator[Entry]], Iterable[tuple]],
    schema: str,
    range_size: int = 1 << 16,
    max_ranges: int = 1024,
) -> DataFrame:
    """Sort a materialized DataFrame by its binary ``suffix`` and return the rows ``scan`` produces for each range.

    An entry's payload is a tuple of the remaining columns. Suffixes with the same first ``seed_length`` bytes go to
    the same range, and each range holds up to roughly ``range_size`` suffixes. If that needs more than ``max_ranges``
    ranges, seeds are hashed into independently sorted shards with the same bounds, which caps the number of bounds.
    """
    row_count = suffixes.count()
    num_partitions = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    required_ranges = max(ceil(row_count / range_size), 1)
    num_ranges = min(max(required_ranges, num_partitions), max_ranges)
    num_shards = ceil(required_ranges / num_ranges)
    bounds = _sample_range_bounds(suffixes, row_count, num_ranges)

    payload_types = {
        name: dtype for name, dtype in suffixes.dtypes if name not in _SORT_COLUMNS
    }
    sharded = suffixes.select(
        F.pmod(F.xxhash64(_seed_prefix()), F.lit(num_shards)).alias("shard"),
        *_SORT_COLUMNS,
        *payload_types,
    )
    if num_shards > 1:
        # Cluster rows by shard; a task with a few rows from every shard would only emit single-suffix runs.
        sharded = sharded.repartition(
            "shard", F.pmod(F.xxhash64(*payload_types), F.lit(num_ranges))
        ).sortWithinPartitions("shard")

    columns = {"shared": "int", "tails": "binary", **payload_types}
    run_type = StructType.fromDDL(
        "part int, "
        + ", ".join(f"{name} array<{dtype}>" for name, dtype in columns.items())
    )
    run_schema = to_arrow_schema(run_type)
    result_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_sorted_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keyed_rows = (
            (
                shard * num_ranges + bisect_right(bounds, suffix[:seed_length]),
                suffix,
                *payload,
            )
            for batch in batches
            for shard, suffix, seed_length, *payload in batch_to_rows(batch)
        )
        for chunk in batched(keyed_rows, _SORT_BATCH_SIZE):
            runs = []
            for range_id, rows in groupby(
                sorted(chunk, key=itemgetter(0, 1)), itemgetter(0)
            ):
                _, sorted_suffixes, *payload = zip(*rows)
                runs.append((range_id, *front_encode(sorted_suffixes), *payload))
            yield rows_to_batch(runs, run_schema)

    def merge_and_scan(table: pa.Table) -> pa.Table:
        runs = [
            front_decode(lcps, tails, zip(*payload))
            for _, lcps, tails, *payload in batch_to_rows(table)
        ]
        return pa.table(rows_to_batch(list(scan(merge_runs(runs))), result_schema))

    # Assign ranges round-robin; hash partitioning would give some tasks several ranges and others none.
    shuffled = sharded.mapInArrow(build_sorted_runs, run_type).repartitionById(
        max(num_ranges, num_partitions), "part"
    )
    return shuffled.groupBy("part").applyInArrow(merge_and_scan, schema)


def _seed_prefix() -> Column:
    return F.substring("suffix", 1, F.col("seed_length"))


def _sample_range_bounds(
    suffixes: DataFrame, row_count: int, num_ranges: int
) -> list[bytes]:
    """Return the quantiles of a small seed sample as range bounds. They affect load balance, never the result."""
    sample_size = num_ranges * _SAMPLES_PER_RANGE
    sample = (
        suffixes.select(_seed_prefix())
        .sample(min(1.0, sample_size / max(row_count, 1)), seed=0)
        .limit(2 * sample_size)
    )
    seeds = sorted(sample.toArrow().column(0).to_pylist())
    return (
        [seeds[len(seeds) * index // num_ranges] for index in range(1, num_ranges)]
        if seeds
        else []
    )
