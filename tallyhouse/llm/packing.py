"""Heuristic bin packing of tokenized document pieces into as few training sequences as possible, without truncation.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import count
from math import ceil, inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.bin_search import best_fit_decreasing, improve_packing
from tallyhouse.llm.corpus import unique_column_name
from tallyhouse.llm.tasks import rows_to_batch, materialize_in_small_batches
from tallyhouse.operators.ordered import add_row_numbers, running_totals
from tallyhouse.storage.scratch import materialize

_PLACEMENT_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, group_size: int = 16384
) -> DataFrame:
    """Assign each piece from ``tokens.tokenize_into_pieces`` a ``sequence_id`` and an ``offset``, without gaps.

    Pieces are sorted by length and distributed round-robin into groups of at most ``group_size``, so every group has
    the same length distribution as the corpus. Each group is packed independently, using only the lengths. Pieces are
    then swapped between underfull sequences across groups. Ids of sequences emptied by this step are not reused.

    Pieces of equal length are ordered by id, nulls first, and each duplicate row gets its own placement. Raises
    ``ValueError`` if a length is null, below 1 or above ``capacity``. Empty input returns an empty result. Existing
    ``sequence_id`` and ``offset`` columns are replaced, and other columns are preserved.
    """
    row_col = unique_column_name(pieces, "row")
    numbered_df = pieces.drop("sequence_id", "offset").withColumn(
        row_col, F.monotonically_increasing_id()
    )
    # Materialize so the row ids stay stable across task retries.
    materialized_df = materialize_in_small_batches(
        pieces.sparkSession, lambda: numbered_df
    )
    total, valid_count = materialized_df.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if valid_count < total:
        raise ValueError(
            f"{total - valid_count} pieces are not from 1 to {capacity} tokens long"
        )
    num_groups = max(ceil(total / group_size), 1)

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("rank")
        bins = best_fit_decreasing(table["length"].to_pylist(), capacity)
        return _optimize_placements(
            table, bins, count(table["group"][0].as_py(), num_groups), capacity
        )

    lengths_df = materialized_df.select(
        "length", "doc_id", "piece", F.col(row_col).alias("row")
    )
    groups_df = add_row_numbers(lengths_df, lengths_df.columns, "rank").withColumn(
        "group", F.col("rank") % num_groups
    )
    placements = (
        groups_df.drop("doc_id", "piece")
        .groupBy("group")
        .applyInArrow(pack, from_arrow_schema(_PLACEMENT_SCHEMA))
    )
    if num_groups > 1:
        placements = _swap_across_groups(placements, capacity, group_size)
    return materialized_df.join(
        placements.drop("length").withColumnRenamed("row", row_col), row_col
    ).drop(row_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids``, ``length``, and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces
    )
    return sequences_df.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        "length",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _swap_across_groups(
    placements: DataFrame, capacity: int, group_size: int
) -> DataFrame:
    """Run the swap search over all underfull sequences, unless the sequence count is already at its lower bound.

    If there are too many for one task, they are regrouped by load so the least-filled sequences share a group. This
    repeats until an iteration no longer empties a sequence.
    """

    def repack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        bins = defaultdict(list)
        for item, sequence_id in enumerate(table["sequence_id"].to_pylist()):
            bins[sequence_id].append(item)
        return _optimize_placements(table, list(bins.values()), bins.keys(), capacity)

    full_dfs = []
    prev_free_space = inf
    candidate_count = inf
    while candidate_count > group_size:
        placements = materialize(placements)
        loads_df = placements.groupBy("sequence_id").agg(
            F.sum("length").alias("load"), F.count("*").alias("pieces")
        )
        underfull_df = materialize(loads_df.where(F.col("load") < capacity))
        free_space, candidate_count = underfull_df.agg(
            F.sum(capacity - F.col("load")), F.sum("pieces")
        ).first()
        if not candidate_count or not capacity <= free_space < prev_free_space:
            break
        cumulative_df = running_totals(
            underfull_df, [], ["load", "sequence_id"], {"end": "pieces"}
        )
        groups_df = cumulative_df.select(
            "sequence_id", F.ceil(F.col("end") / group_size).alias("group")
        )
        full_dfs.append(placements.join(underfull_df, "sequence_id", "left_anti"))
        placements = (
            placements.join(groups_df, "sequence_id")
            .groupBy("group")
            .applyInArrow(repack, from_arrow_schema(_PLACEMENT_SCHEMA))
        )
        prev_free_space = free_space
    return reduce(DataFrame.unionByName, full_dfs, placements)


def _optimize_placements(
    table: pa.Table, bins: Sequence[Sequence[int]], ids: Iterable[int], capacity: int
) -> pa.Table:
    """Improve ``bins`` with a swap search and return each piece's placement, taking sequence ids from ``ids``."""
    row_ids = table["row"].to_pylist()
    lengths = table["length"].to_pylist()
    placements = []
    for sequence_id, items in zip(ids, improve_packing(bins, lengths, capacity)):
        offset = 0
        for item in items:
            placements.append((row_ids[item], sequence_id, offset, lengths[item]))
            offset += lengths[item]
    return pa.table(rows_to_batch(placements, _PLACEMENT_SCHEMA))
