"""A running balance that skips any change that would make it negative.

Whether a change is skipped depends on all earlier decisions, so this is not a cumulative sum, and a naive
implementation scans each group in a single task. Instead, large groups are range-partitioned into slices
that are scanned in parallel from estimated opening balances. The estimates are then corrected from the
closing balances, and only slices whose decisions would change are rescanned. Each pass finalises at least
one more slice; in practice this converges in two or three passes, because a depleted balance is largely
independent of its opening value.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.ordered import SLICE_COLUMN, Ordering, assign_range_slices
from tallyhouse.session import create_literal_df

# Opening balances by (key, slice id), with at most one entry per slice.
type _Openings = dict[tuple[int, int], int]


@dataclass(frozen=True)
class _SliceScan:
    """Summary of a scan over one group's rows in one slice.

    Its skip decisions remain valid for any opening balance at most ``spare`` lower and less than ``lacking`` higher.
    """

    opening: int
    applied: int
    offered: int
    spare: int | None
    lacking: int | None

    def stands_for(self, opening: int) -> bool:
        offset = opening - self.opening
        return (self.spare is None or offset >= -self.spare) and (
            self.lacking is None or offset < self.lacking
        )

    def closing_from(self, opening: int) -> int:
        """Return the closing balance: exact if the scan is valid for ``opening``, otherwise an estimate."""
        if self.stands_for(opening):
            return opening + self.applied
        closing_if_depleted = (
            self.opening + self.applied - (self.spare if self.lacking is None else 0)
        )
        return max(opening + self.offered, closing_if_depleted)


def with_non_negative_balance(
    df: DataFrame, key: str, order: Ordering, delta_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the running balance per integer ``key`` before each row is applied, starting from 0.

    A row's integer ``delta_col`` is skipped if and only if ``output_col + delta_col`` is negative.
    """
    sliced_df = assign_range_slices(df, [key, *order])

    def add_balance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_slice_key, balance = None, 0
        for batch in batches:
            balances = []
            keys, slice_ids, openings, deltas = (
                batch[c].to_numpy().tolist()
                for c in (key, SLICE_COLUMN, "_opening", delta_col)
            )
            for slice_key, opening, delta in zip(
                zip(keys, slice_ids), openings, deltas
            ):
                if slice_key != current_slice_key:
                    current_slice_key, balance = slice_key, opening
                balances.append(balance)
                if balance + delta >= 0:
                    balance += delta
            yield batch.append_column(output_col, pa.array(balances, pa.int64()))

    def scan_slices(openings: _Openings, how: str) -> DataFrame:
        entries = [(*slice_key, opening) for slice_key, opening in openings.items()]
        openings_df = create_literal_df(
            df.sparkSession,
            entries,
            f"{key} bigint, {SLICE_COLUMN} int, _opening bigint",
        )
        joined_df = sliced_df.join(
            F.broadcast(openings_df), [key, SLICE_COLUMN], how
        ).fillna(0, ["_opening"])
        schema = StructType(list(joined_df.schema)).add(output_col, "long")
        return (
            joined_df.repartition(key, SLICE_COLUMN)
            .sortWithinPartitions(key, SLICE_COLUMN, *order)
            .mapInArrow(add_balance, schema)
        )

    def summarize_scans(scanned_df: DataFrame) -> dict[int, _SliceScan]:
        next_balance = F.col(output_col) + F.col(delta_col)
        summaries = scanned_df.groupBy(SLICE_COLUMN).agg(
            F.max("_opening"),
            F.sum(F.when(next_balance >= 0, F.col(delta_col)).otherwise(0)),
            F.sum(delta_col),
            F.min(F.when(next_balance >= 0, next_balance)),
            F.min(F.when(next_balance < 0, -next_balance)),
        )
        return {
            slice_id: _SliceScan(*stats) for slice_id, *stats in summaries.collect()
        }

    crossings = _find_slice_crossings(sliced_df, key)
    scans = {}
    while True:
        openings, pending = _propagate_balances(crossings, scans)
        if not pending:
            return scan_slices(openings, "left").drop(SLICE_COLUMN, "_opening")
        scans |= summarize_scans(scan_slices(pending, "inner"))


def _find_slice_crossings(sliced_df: DataFrame, key: str) -> list[tuple[int, int, int]]:
    """Return ``(key, slice id, next slice id)`` for each slice boundary that a group spans, in slice order."""
    bounds = sorted(
        sliced_df.groupBy(SLICE_COLUMN)
        .agg(F.min(key).alias("first"), F.max(key).alias("last"))
        .collect()
    )
    return [
        (left.last, left[SLICE_COLUMN], right[SLICE_COLUMN])
        for left, right in pairwise(bounds)
        if left.last == right.first
    ]


def _propagate_balances(
    crossings: list[tuple[int, int, int]], scans: dict[int, _SliceScan]
) -> tuple[_Openings, _Openings]:
    """Carry balances forward across slices. Return the opening balances and the slices that need a scan or rescan."""
    openings, pending = {}, {}
    for key, slice_id, next_slice_id in crossings:
        opening = openings.get((key, slice_id), 0)
        scan = scans.get(slice_id)
        if scan is None or not scan.stands_for(opening):
            pending[key, slice_id] = opening
        openings[key, next_slice_id] = scan.closing_from(opening) if scan else 0
    return openings, pending
