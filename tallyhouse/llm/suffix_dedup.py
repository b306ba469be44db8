"""Remove long byte strings that occur more than once, using a sparse suffix array.

1. Each window of ``min_bytes`` selects a *seed*, a minimizer substring that depends only on its content. Identical
   windows select the same seed at the same offset, so only suffixes that start at a seed need sorting.
2. A suffix with a unique seed fingerprint cannot share a long prefix with another and is dropped before the shuffle.
   The rest are shuffled as *pieces*: the suffix and its left context, limited to the windows that selected the seed.
3. The suffixes are merge-sorted. The longest common prefix (LCP) of two suffixes is their match length to the right,
   and their left contexts give the match length to the left. The sum must be at least ``min_bytes``.

Matches are verified on the actual bytes. A fingerprint collision only causes an extra suffix to be shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import KEY, select_keyed_bytes
from tallyhouse.llm.minimizers import find_minimizers, window_hashes
from tallyhouse.llm.sorted_runs import Entry, common_prefix
from tallyhouse.llm.spans import remove_spans, merge_spans
from tallyhouse.llm.suffix_sort import scan_sorted
from tallyhouse.llm.tasks import flat_map, map_values, materialize_in_small_batches
from tallyhouse.operators.lookups import skew_join
from tallyhouse.storage.scratch import materialize

_LOAD_BYTES = 8
_BLOCK_BYTES = 1 << 16
_PIECE_CACHE_SIZE = 1 << 16
_PIECE_SCHEMA = "start int, end int, data binary, seed_at int, crowded boolean"


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 200,
    skew_threshold: int = 1024,
    output: str = "dedup",
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs at another position in the corpus.

    All occurrences are removed, including overlapping ones and those within one text; matches never cross documents.
    Adds the struct from ``spans.remove_spans``. Seeds that occur more than ``skew_threshold`` times are replaced with
    longer ones so that a common passage cannot overload one task. The threshold does not affect the result.

    Nothing is removed from null, empty or short texts, and long texts are processed in full, block by block. Ids do
    not affect matching: rows with a null id are included, and duplicate rows match each other, so the text is removed
    from both. An empty corpus returns an empty result. Other columns pass through.
    """
    if min_bytes < 3 * _LOAD_BYTES:
        raise ValueError(f"min_bytes must be at least {3 * _LOAD_BYTES}")
    spans = materialize_in_small_batches(
        documents.sparkSession,
        lambda: _find_spans(documents, min_bytes, skew_threshold),
    )
    return remove_spans(documents, spans, output)


def _find_spans(documents: DataFrame, min_bytes: int, skew_threshold: int) -> DataFrame:
    seed_lengths = (
        min_bytes // 3 // _LOAD_BYTES * _LOAD_BYTES,
        min_bytes * 4 // 5,
        min_bytes,
    )
    segments = _split_into_blocks(documents, min_bytes)
    piece_dfs = []
    for seed_length in seed_lengths:
        pieces = materialize(
            _find_shared_pieces(segments, min_bytes, seed_length, skew_threshold)
        )
        needs_longer_seed = F.col("crowded") & F.lit(seed_length < min_bytes)
        piece_dfs.append(
            pieces.filter(~needs_longer_seed).withColumn(
                "seed_length", F.lit(seed_length)
            )
        )
        segments = pieces.filter(needs_longer_seed)
        if segments.isEmpty():
            break

    pieces = reduce(DataFrame.unionByName, piece_dfs)
    suffixes = pieces.filter(F.isnotnull("seed_at")).select(
        F.substr("data", F.col("seed_at") + 1).alias("suffix"),
        "seed_length",
        F.substring("data", 1, F.col("seed_at")).alias("context"),
        *KEY,
        (F.col("start") + F.col("seed_at")).alias("position"),
    )
    scan = partial(_scan_sorted_suffixes, min_bytes, seed_lengths[0])
    duplicate_spans = scan_sorted(
        suffixes, scan, "doc_id bigint, text_hash bigint, start int, end int"
    )
    return merge_spans(
        duplicate_spans.unionByName(
            pieces.filter(F.isnull("seed_at")).select(*duplicate_spans.columns)
        )
    )


def _split_into_blocks(documents: DataFrame, min_bytes: int) -> DataFrame:
    """Split texts into overlapping blocks so that each window is fully contained in exactly one block."""
    texts = select_keyed_bytes(documents).filter(F.length("data") >= min_bytes)
    starts = F.sequence(F.lit(0), F.length("data") - min_bytes, F.lit(_BLOCK_BYTES))
    block = F.substring("data", F.col("start") + 1, _BLOCK_BYTES + min_bytes - 1)
    return texts.withColumn("start", F.explode(starts)).withColumn("data", block)


def _find_shared_pieces(
    segments: DataFrame, min_bytes: int, seed_length: int, skew_threshold: int
) -> DataFrame:
    """Split segments into pieces and return those whose seed occurs more than once."""
    segments = segments.select(
        *KEY, "start", "data", F.xxhash64(*KEY, "start").alias("stretch")
    )
    fingerprints = map_values(
        lambda data: _find_seeds(data, min_bytes, seed_length)[2],
        "array<bigint>",
        "data",
    )
    seeds = materialize(segments.select("stretch", fingerprints.alias("seeds")))
    repeated_seeds = (
        seeds.select(F.explode("seeds").alias("seed"))
        .groupBy("seed")
        .count()
        .filter(F.col("count") > 1)
    )
    matches = skew_join(
        seeds.select("stretch", F.explode(F.array_distinct("seeds")).alias("seed")),
        repeated_seeds,
        ["seed"],
    )
    seeds_by_segment = matches.groupBy("stretch").agg(
        F.collect_set("seed").alias("shared"),
        F.collect_set(F.when(F.col("count") > skew_threshold, F.col("seed"))).alias(
            "crowds"
        ),
    )
    candidates = segments.join(materialize(seeds_by_segment), "stretch").select(
        *KEY, "start", "data", "shared", "crowds"
    )
    return flat_map(
        candidates,
        KEY,
        partial(_extract_pieces, min_bytes, seed_length, {}),
        _PIECE_SCHEMA,
    )


def _find_seeds(
    data: bytes, min_bytes: int, seed_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, seed position and seed fingerprint for each run of windows that share a seed."""
    uint64_values = np.ndarray(
        len(data) - _LOAD_BYTES + 1, "<u8", data, strides=(1,)
    ).copy()
    hashes = window_hashes(uint64_values, seed_length, covered=_LOAD_BYTES)
    run_starts, positions = find_minimizers(hashes, min_bytes - seed_length + 1)
    return run_starts, positions, hashes[positions].view(np.int64)


def _extract_pieces(
    min_bytes: int,
    seed_length: int,
    sent: dict,
    start: int,
    data: bytes,
    shared: list[int],
    crowds: list[int],
) -> Iterator[tuple]:
    """Extract the pieces with a shared seed, combining duplicates before the shuffle.

    Each task emits the first two copies of a piece so they match each other. Later copies are emitted as spans only.
    """
    run_starts, positions, seeds = (
        values.tolist() for values in _find_seeds(data, min_bytes, seed_length)
    )
    run_ends = [run_start + min_bytes - 1 for run_start in run_starts[1:]] + [len(data)]
    is_skewed_by_seed = dict.fromkeys(shared, False) | dict.fromkeys(crowds, True)
    if len(sent) > _PIECE_CACHE_SIZE:
        sent.clear()
    duplicate_spans = []
    for run_start, run_end, position, seed in zip(
        run_starts, run_ends, positions, seeds
    ):
        if seed not in is_skewed_by_seed:
            continue
        piece = data[run_start:run_end]
        if (sent_count := sent.get(piece, 0)) < 2:
            sent[piece] = sent_count + 1
            yield start + run_start, start + run_end, piece, position - run_start, is_skewed_by_seed[
                seed
            ]
        elif duplicate_spans and run_start <= duplicate_spans[-1][1]:
            duplicate_spans[-1][1] = run_end
        else:
            duplicate_spans.append([run_start, run_end])
    for run_start, run_end in duplicate_spans:
        yield start + run_start, start + run_end, None, None, False


def _scan_sorted_suffixes(
    min_bytes: int, shortest_seed: int, entries: Iterator[Entry]
) -> Iterator[tuple]:
    """Group adjacent sorted suffixes with an LCP of at least ``shortest_seed`` and yield their duplicate spans."""
    group, lcps = [], []
    for lcp, _, payload in entries:
        if lcp < shortest_seed:
            yield from _find_repeat_spans(group, lcps, min_bytes)
            group, lcps = [], []
        group.append(payload)
        lcps.append(lcp)
    yield from _find_repeat_spans(group, lcps, min_bytes)


def _find_repeat_spans(
    group: Sequence[tuple], lcps: Sequence[int], min_bytes: int
) -> Iterator[tuple]:
    """Yield the duplicate span of each matching suffix by traversing the LCP intervals top-down.

    All suffixes in an interval match for ``right_len`` bytes to the right. Sorting them by reversed left context
    places each one next to its longest match to the left.
    """
    contexts = [payload[0][::-1] for payload in group]
    left, right = [0] * len(group), [0] * len(group)
    intervals = [(0, len(group))] if len(group) > 1 else []
    while intervals:
        low, high = intervals.pop()
        right_len = min(lcps[low + 1 : high])
        for i, j in pairwise(sorted(range(low, high), key=contexts.__getitem__)):
            left_len = common_prefix(contexts[i], contexts[j])
            if left_len + right_len >= min_bytes:
                left[i], left[j] = max(left[i], left_len), max(left[j], left_len)
                right[i] = right[j] = right_len
        bounds = [
            low,
            *(index for index in range(low + 1, high) if lcps[index] == right_len),
            high,
        ]
        intervals += [
            (start, end) for start, end in pairwise(bounds) if end - start > 1
        ]
    for (_, doc_id, text_hash, position), left_len, right_len in zip(
        group, left, right
    ):
        if right_len:
            yield doc_id, text_hash, position - left_len, position + right_len
