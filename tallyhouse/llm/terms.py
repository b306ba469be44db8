"""Extract words and stems from text and select those that predict a label.

A term is a lowercase word or a stem: the first four to seven characters of a word followed by ``*``. Stems let a
model generalize from a word to its inflections and compounds.
"""

import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import text_bytes
from tallyhouse.llm.minhash import find_near_duplicate_groups
from tallyhouse.llm.tasks import (
    iter_broadcast_blocks,
    flat_map,
    materialize_in_small_batches,
    split_batch,
)

_WORD = re.compile(r"\w+")
_WORD_CHARACTER = re.compile(r"\w")
_STEM_LENGTHS = range(4, 8)
_MAX_WORD_LENGTH = 40
_COUNT_BATCH_BYTES = 6 << 20
_FETCH_BATCH_BYTES = 1 << 20
_MARGIN = 2


def distinct_words(data: bytes) -> set[str]:
    return set(_words(data))


def extract_terms(words: Collection[str]) -> set[str]:
    """Return the words and their stems. Words over the length limit contribute only stems, which bounds term size."""
    stems = {
        word[:length] + "*"
        for length in _STEM_LENGTHS
        for word in words
        if len(word) >= length
    }
    return stems.union([word for word in words if len(word) <= _MAX_WORD_LENGTH])


def opening(term: str) -> str:
    """Return the prefix shared by a word and all of its stems."""
    return term[: _STEM_LENGTHS[0]]


class Vocabulary:
    """Matches known terms in a single pass with an Aho-Corasick automaton, without tokenizing the text."""

    def __init__(self, terms: Iterable[str]):
        self._automaton = Automaton()
        for term in set(terms):
            pattern = term.removesuffix("*")
            if term in extract_terms(_WORD.findall(pattern)):
                self._automaton.add_word(
                    pattern, (*self._automaton.get(pattern, ()), term)
                )
        self._automaton.make_automaton()

    def found_in(self, data: bytes) -> set[str]:
        if not len(self._automaton):
            return set()
        text, matches = f" {_lower_text(data)}", set()
        for end_index, terms in self._automaton.iter(text):
            if not _WORD_CHARACTER.match(
                text, end_index - len(terms[0].removesuffix("*"))
            ):
                matches.update(
                    term
                    for term in terms
                    if term.endswith("*")
                    or not _WORD_CHARACTER.match(text, end_index + 1)
                )
        return matches


def select_predictive_terms(df: DataFrame, min_precision: float) -> dict[str, float]:
    """Return the precision of each ``text`` term that significantly predicts ``positive`` in a materialized sample.

    Terms are scored by the log-likelihood ratio of their precision against the overall positive rate. Larger samples
    contain more spurious correlations, so the significance threshold grows with the log of the row count.

    Near-duplicates with the same label count as one row containing the union of their terms. Otherwise, rare but
    irrelevant words in a heavily duplicated text would appear predictive.
    """
    df = df.select("text", "positive", F.xxhash64("text").alias("text_hash"))
    groups = materialize_in_small_batches(
        df.sparkSession, lambda: find_near_duplicate_groups(df, "text_hash", _words)
    )
    df = df.join(F.broadcast(groups), "text_hash", "left").select(
        text_bytes().alias("data"), "positive", "group"
    )
    singletons = df.filter(F.isnull("group"))
    duplicates = df.filter(F.isnotnull("group"))
    observations = singletons.drop("data").union(duplicates.drop("data").distinct())
    total, positives = observations.agg(F.count("*"), F.count_if("positive")).first()
    if not 0 < positives < total:
        return {}
    group_terms = flat_map(
        duplicates,
        ["positive", "group"],
        lambda data: zip(extract_terms(distinct_words(data))),
        "term string",
    )
    group_terms = group_terms.distinct().select(
        "term", F.lit(1).alias("n"), F.when(F.col("positive"), 1).otherwise(0)
    )
    partial_counts = (
        singletons.drop("group")
        .mapInArrow(_count, "term string, n long, hits long")
        .union(group_terms)
    )
    term_counts = partial_counts.groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("hits").alias("hits")
    )
    base_rate = positives / total
    hits = F.col("hits")
    misses = F.col("n") - F.col("hits")
    log_likelihood_ratio = sum(
        F.zeroifnull(count * (F.log(count / F.col("n")) - log(expected)))
        for count, expected in ((hits, base_rate), (misses, 1 - base_rate))
    )
    precision = hits / F.col("n")
    predictive = term_counts.filter(
        (precision >= min_precision)
        & (precision > base_rate)
        & (log_likelihood_ratio >= log(total) + _MARGIN)
    )
    materialized = materialize_in_small_batches(
        df.sparkSession, lambda: predictive.select("term", precision.alias("precision"))
    )
    return dict(
        row
        for block in iter_broadcast_blocks(
            materialized, F.octet_length("term"), _FETCH_BATCH_BYTES
        )
        for row in block
    )


def count_terms(
    texts: Sequence[bytes], is_positive: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency ``n`` and positive document count ``hits`` of each ``term`` in one or more texts.

    Stems are computed once from the distinct words of all texts, rather than per text.
    """
    word_lists = pa.concat_arrays(
        [pa.array([distinct_words(data)], pa.list_(pa.string())) for data in texts]
    )
    doc_indices = pc.list_parent_indices(word_lists).to_numpy()
    encoded = word_lists.flatten().dictionary_encode()
    words = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    lengths = pc.utf8_length(words).to_numpy()[word_ids]

    def aggregate_counts(word_to_term: pa.Array, mask: np.ndarray) -> pa.RecordBatch:
        terms = word_to_term.dictionary_encode()
        doc_term_pairs = np.sort(
            doc_indices[mask] << 32 | terms.indices.to_numpy()[word_ids[mask]]
        )
        doc_term_pairs = doc_term_pairs[np.diff(doc_term_pairs, prepend=-1) != 0]
        term_ids = doc_term_pairs & 0xFFFFFFFF
        num_terms = len(terms.dictionary)
        n = np.bincount(term_ids, minlength=num_terms)
        hits = np.bincount(
            term_ids[is_positive[doc_term_pairs >> 32]], minlength=num_terms
        )
        return pa.record_batch({"term": terms.dictionary, "n": n, "hits": hits}).filter(
            n > 0
        )

    yield aggregate_counts(words, lengths <= _MAX_WORD_LENGTH)
    for length in _STEM_LENGTHS:
        yield aggregate_counts(
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, length), "*", ""
            ),
            lengths >= length,
        )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts, is_positive in (
        chunk.columns
        for batch in batches
        for chunk in split_batch(batch, _COUNT_BATCH_BYTES)
    ):
        yield from count_terms(
            texts.to_pylist(),
            is_positive.fill_null(False).to_numpy(zero_copy_only=False),
        )


def _words(data: bytes) -> list[str]:
    return _WORD.findall(_lower_text(data))


def _lower_text(data: bytes) -> str:
    return data.decode(errors="replace").lower()
