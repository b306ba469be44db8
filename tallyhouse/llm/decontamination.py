"""Detect benchmark contamination by fuzzy matching, allowing word substitutions, insertions and deletions.

An item that allows k edits is split into k + 1 segments. By the pigeonhole principle, every match contains at least one
segment unchanged. Only the words around these exact hits are aligned with the item, using Myers, "A Fast
Bit-Vector Algorithm for Approximate String Matching Based on Dynamic Programming" (1999).
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import compress, count, islice, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import KEY, attach, select_keyed_bytes, text_bytes
from tallyhouse.llm.tasks import (
    iter_broadcast_blocks,
    flat_map,
    materialize_in_small_batches,
)
from tallyhouse.storage.scratch import materialize

# Kana and ideographs are written without spaces, so each counts as a word.
_CJK_CHAR = re.compile(r"([぀-ヿ㐀-鿿])")
_WORD = re.compile(r"\w+")

_PREFIX_WORDS = 4
_MIN_FUZZY_WORDS = 8


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 4,
    block_bytes: int = 4 << 20,
    output: str = "leaks",
) -> DataFrame:
    """Find the benchmark items (``item_id``, ``text``) in each document, with at most ``error_rate`` edits per word.

    Case, punctuation and whitespace are ignored. Adds a struct with a ``contaminated`` flag and the ``matches``,
    closest first. Each match has the item's minimum edit ``distance`` and the first ``end_word`` that achieves it.
    The benchmark is broadcast ``block_bytes`` at a time, with one pass over the corpus per block.

    Items with fewer than eight words must match exactly. Items shorter than ``min_words``, including null and empty
    ones, are not evidence of contamination and are skipped. Duplicate items count once. Null and empty documents are
    never flagged, and long ones are not truncated. Null ids on either side are preserved, and duplicate rows get the
    same result. An empty corpus gives an empty result, and an empty benchmark flags nothing. Other columns pass through.
    """
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError(
            "error_rate must be from 0 up to but not including 1, and min_words at least 1"
        )
    spark = documents.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("bigint"), text_bytes().alias("data")
    )

    def search_block(block: Sequence[tuple]) -> DataFrame:
        index = spark.sparkContext.broadcast(_build_index(block, error_rate, min_words))
        schema = "distance int, item_id bigint, end_word int"
        hits = materialize(
            flat_map(
                select_keyed_bytes(documents),
                KEY,
                lambda data: _find_matches(data, *index.value),
                schema,
            )
        )
        index.destroy()
        return hits

    def search_all_blocks() -> DataFrame:
        hits = reduce(
            DataFrame.unionByName,
            map(
                search_block,
                iter_broadcast_blocks(items, F.length("data") + 8, block_bytes),
            ),
        )
        matches = F.sort_array(
            F.collect_set(F.struct("distance", "item_id", "end_word"))
        )
        return hits.groupBy(*KEY).agg(matches.alias("matches"))

    with_matches = attach(
        documents,
        materialize_in_small_batches(spark, search_all_blocks),
        F.col("matches"),
        output,
    )
    result = F.struct(
        F.isnotnull(output).alias("contaminated"),
        F.coalesce(output, F.array()).alias("matches"),
    )
    return with_matches.withColumn(output, result)


def normalize_words(data: bytes) -> list[str]:
    text = (
        unicodedata.normalize("NFKC", data.decode(errors="replace"))
        .casefold()
        .replace("_", " ")
    )
    return _WORD.findall(text if text.isascii() else _CJK_CHAR.sub(r" \1 ", text))


def find_closest_match(pattern: Sequence, text: Iterable) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, and its earliest end offset."""
    symbol_masks = defaultdict(int)
    for pos, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << pos
    last_bit = 1 << (len(pattern) - 1)
    full_mask = (1 << len(pattern)) - 1
    # One column of the edit distance matrix, encoded as bit vectors of its +1 and -1 vertical deltas.
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & last_bit) - bool(h_neg & last_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def _build_index(
    block: Sequence[tuple], error_rate: float, min_words: int
) -> tuple[list[tuple], dict[int, dict]]:
    """Return the items as (id, words, max edits), and their segments indexed by prefix length and prefix words."""
    items, segments = [], {}
    for item_id, data in block:
        words = normalize_words(data)
        if len(words) < min_words:
            continue
        max_edits = (
            int(error_rate * len(words)) if len(words) >= _MIN_FUZZY_WORDS else 0
        )
        for start, end in pairwise(
            len(words) * i // (max_edits + 1) for i in range(max_edits + 2)
        ):
            prefix = tuple(words[start : min(end, start + _PREFIX_WORDS)])
            segments.setdefault(len(prefix), {}).setdefault(prefix, []).append(
                (len(items), start, end)
            )
        items.append((item_id, words, max_edits))
    return items, segments


def _find_matches(
    data: bytes, items: list[tuple], segments: dict[int, dict]
) -> Iterator[tuple]:
    words = normalize_words(data)
    candidate_offsets = defaultdict(set)
    for prefix_len, by_prefix in segments.items():
        ngrams = zip(*(islice(words, skip, None) for skip in range(prefix_len)))
        for pos in compress(count(), map(by_prefix.__contains__, ngrams)):
            for item_index, start, end in by_prefix[
                tuple(words[pos : pos + prefix_len])
            ]:
                if words[pos : pos + end - start] == items[item_index][1][start:end]:
                    candidate_offsets[item_index].add(pos - start)

    for item_index, offsets in candidate_offsets.items():
        item_id, pattern, max_edits = items[item_index]
        # Merge overlapping regions so that no word is aligned with the same item twice.
        regions = []
        for offset in sorted(offsets):
            if not regions or offset - max_edits > regions[-1][1]:
                regions.append([max(offset - max_edits, 0), 0])
            regions[-1][1] = offset + len(pattern) + max_edits
        alignments = (
            (find_closest_match(pattern, words[start:end]), start)
            for start, end in regions
        )
        distance, end_word = min(
            (distance, start + end) for (distance, end), start in alignments
        )
        if distance <= max_edits:
            yield distance, item_id, end_word
