"""Remove long passages that already occur in an earlier document, using a compacted de Bruijn graph.

1. Each window selects one of its word k-mers as its minimizer, with k just over half the window size. These k-mers
   are the edges of a sparse de Bruijn graph: consecutive ones overlap or are adjacent, and each text is a walk.
2. Edges shared by multiple documents are linked where the graph does not branch, and self-joins compact the links
   into paths. Any occurrence of a path's first edge is an occurrence of the entire path.
3. A duplicate window's minimizer is on such a path, so the window is inside the path or crosses one of its
   boundaries. Each occurrence is verified against the source text: the path as a whole, and boundary windows
   individually. Only passages with matching digests (SHA-256 truncated to 128 bits) are removed.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.corpus import KEY, select_keyed_bytes
from tallyhouse.llm.minimizers import find_minimizers, window_hashes
from tallyhouse.llm.spans import remove_spans, merge_spans
from tallyhouse.llm.tasks import flat_map, map_values, materialize_in_small_batches
from tallyhouse.operators.lookups import skew_join
from tallyhouse.storage.scratch import materialize

_KMER_WALK_SCHEMA = "struct<kmer array<bigint>, at array<int>>"
_DIGEST_CACHE_SIZE = 1 << 19
_IS_SPACE = np.array([bytes([value]).isspace() for value in range(256)])


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, output: str = "dedup"
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are compared exactly, ignoring the whitespace between them. Adds the struct from ``spans.remove_spans``.
    Each removed span includes its trailing whitespace, and the remaining text keeps its formatting.

    Nothing is removed from null, empty or short texts, and long texts are not truncated. Rows with the same id,
    including duplicate rows, are not deduplicated against each other. Rows with a null id have no ordering, so they
    are excluded from matching. An empty corpus returns an empty result. Other columns pass through.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    spans = materialize_in_small_batches(
        documents.sparkSession, lambda: _find_spans(documents, window)
    )
    return remove_spans(documents, spans, output)


def _find_spans(documents: DataFrame, window: int) -> DataFrame:
    k = window // 2 + 1
    texts = (
        select_keyed_bytes(documents)
        .filter(F.isnotnull("doc_id"))
        .withColumn("source", F.xxhash64(*KEY))
    )
    walks = texts.select(
        "doc_id",
        "source",
        map_values(
            partial(_build_kmer_walk, window, k), _KMER_WALK_SCHEMA, "data"
        ).alias("walk"),
    )
    walks = materialize(walks.select("doc_id", "source", "walk.*"))
    next_cols = (
        F.slice(name, 2, F.size(name)).alias(alias)
        for name, alias in (("kmer", "next"), ("at", "next_at"))
    )
    steps = walks.select(
        "doc_id", "source", F.inline(F.arrays_zip("kmer", "at", *next_cols))
    )

    paths = compact_paths(
        materialize(
            find_repeated_edges(steps.withColumn("gap", F.col("next_at") - F.col("at")))
        )
    )
    occurrences = skew_join(steps.select("kmer", "source", "at"), paths, ["kmer"])
    path_spans = occurrences.groupBy("source").agg(
        F.collect_set(F.array("at", F.col("at") + F.col("reach") + k)).alias("paths")
    )
    candidates = texts.join(materialize(path_spans), "source").sortWithinPartitions(
        *KEY
    )
    candidates = candidates.select(*KEY, F.array(*KEY).alias("key"), "data", "paths")
    passages = flat_map(
        candidates,
        KEY,
        _PassageCombiner(window, k),
        "digest binary, start int, end int",
    )

    # Each task emits a digest for only one id, so even very common passages do not cause skew.
    digest_window = Window.partitionBy(
        "digest", F.when(F.isnull("digest"), F.col("text_hash"))
    )
    is_repeat = F.isnull("digest") | (
        F.col("doc_id") > F.min("doc_id").over(digest_window)
    )
    return merge_spans(passages.withColumn("is_repeat", is_repeat).filter("is_repeat"))


def find_repeated_edges(steps: DataFrame) -> DataFrame:
    """Return each ``kmer`` that occurs in multiple documents, with its occurrence count in ``visits``.

    ``next`` and ``gap`` are the successor edge and its distance in words. Both are null unless all occurrences agree.
    """
    has_unique_successor = (
        (F.count("next") == F.count("*"))
        & (F.min("next") == F.max("next"))
        & (F.min("gap") == F.max("gap"))
    )
    edges = steps.groupBy("kmer").agg(
        F.count("*").alias("visits"),
        F.when(has_unique_successor, F.min("next")).alias("next"),
        F.when(has_unique_successor, F.min("gap")).alias("gap"),
        (F.min("doc_id") < F.max("doc_id")).alias("repeated"),
    )
    return edges.filter("repeated").drop("repeated")


def compact_paths(edges: DataFrame) -> DataFrame:
    """Return each maximal nonbranching path's first ``kmer`` and its ``reach``, the word offset of its last edge.

    An edge is the only predecessor of its unique successor if their occurrence counts match. Pointer jumping doubles
    the number of edges a link spans on each iteration. There are no cycles, since links always advance in some text.
    """
    targets = edges.select(F.col("kmer").alias("next"), "visits")
    links = materialize(
        edges.join(targets, ["next", "visits"]).select(
            "kmer", "next", F.col("gap").alias("reach")
        )
    )
    non_heads = links.select(F.col("next").alias("kmer"), F.lit(False).alias("leads"))
    paths = (
        edges.select("kmer").join(links, "kmer", "left").join(non_heads, "kmer", "left")
    )
    paths = materialize(paths.fillna({"reach": 0, "leads": True}))
    has_next = F.isnotnull("next")
    while not paths.filter(F.col("leads") & has_next).isEmpty():
        successors = (
            paths.filter(~F.col("leads"))
            .drop("leads")
            .toDF("next", "beyond", "further")
        )
        extended = paths.join(successors, "next").withColumns(
            {"next": F.col("beyond"), "reach": F.expr("reach + further")}
        )
        paths = materialize(
            extended.select(*paths.columns).unionByName(paths.filter(~has_next))
        )
    return paths.filter("leads").select("kmer", "reach")


def _build_kmer_walk(
    window: int, k: int, data: bytes
) -> tuple[np.ndarray, np.ndarray] | None:
    words = data.split()
    if len(words) < window:
        return None
    hashes = window_hashes(
        np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)), k
    )
    positions = find_minimizers(hashes, window - k + 1)[1].astype(np.int32)
    return hashes[positions].view(np.int64), positions


class _PassageCombiner:
    """Map-side combiner for passages. Input texts must be sorted by key within each partition.

    A passage the task has already seen under a smaller id is a known duplicate and is emitted with a null digest.
    """

    def __init__(self, window: int, k: int):
        self._window, self._k = window, k
        self._holders: dict[bytes, int] = {}
        self._last_key = None

    def __call__(
        self, key: list[int], data: bytes, paths: list[list[int]]
    ) -> Iterator[tuple]:
        if key == self._last_key:
            return
        self._last_key, doc_id, duplicate_spans = key, key[0], []
        if len(self._holders) > _DIGEST_CACHE_SIZE:
            self._holders.clear()
        for digest, start, end in _extract_passages(self._window, self._k, data, paths):
            if self._holders.setdefault(digest, doc_id) == doc_id:
                yield digest, start, end
            elif (
                duplicate_spans
                and duplicate_spans[-1][0] <= start <= duplicate_spans[-1][1]
            ):
                duplicate_spans[-1][1] = max(duplicate_spans[-1][1], end)
            else:
                duplicate_spans.append([start, end])
        yield from ((None, start, end) for start, end in duplicate_spans)


def _extract_passages(
    window: int, k: int, data: bytes, paths: list[list[int]]
) -> Iterator[tuple]:
    """Yield the digest and byte span of each path in a text and of each window that crosses a path boundary."""
    is_space = np.concatenate(
        ([True], _IS_SPACE[np.frombuffer(data, np.uint8)], [True])
    )
    starts, ends = np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T
    normalized = b" ".join(data.split())
    normalized_offsets = [0, *np.cumsum(ends - starts + 1).tolist()]
    raw_offsets = [*starts.tolist(), len(data)]

    crosses_boundary = np.zeros(max(len(starts) - window + 1, 0), bool)
    for start, end in paths:
        crosses_boundary[max(start + k - window, 0) : start] = True
        crosses_boundary[max(end - window + 1, 0) : end - k + 1] = True
    word_spans = [
        (start, end) for start, end in paths if start + window <= end <= len(starts)
    ]
    word_spans += [
        (start, start + window) for start in np.flatnonzero(crosses_boundary).tolist()
    ]

    # Repetitive text produces many identical windows, so merge overlapping spans that share a digest.
    last_span_by_digest: dict[bytes, list[int]] = {}
    for start, end in sorted(word_spans):
        digest = sha256(
            normalized[normalized_offsets[start] : normalized_offsets[end] - 1]
        ).digest()[:16]
        span = last_span_by_digest.setdefault(digest, [start, end])
        if start > span[1]:
            yield digest, raw_offsets[span[0]], raw_offsets[span[1]]
            span[0] = start
        span[1] = end
    for digest, (start, end) in last_span_by_digest.items():
        yield digest, raw_offsets[start], raw_offsets[end]
