"""Test de Bruijn graph compaction, and compare passage deduplication against brute force."""

import random
from collections import Counter

import pytest

from tallyhouse.llm.substring_dedup import (
    compact_paths,
    remove_repeated_passages,
    find_repeated_edges,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    make_corpus_df,
    apply_random_edits,
    count_findings,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import make_df, rows_of


def test_paths_end_at_branches_and_document_boundaries(spark):
    walks = {
        1: [*range(1, 21), 30],
        2: [40, *range(1, 21)],
        3: [8, 9, 50, 50],
        4: [50, 60, 60],
    }
    edge_rows = [
        (doc_id, kmer, next_kmer, next_kmer and 2)
        for doc_id, walk in walks.items()
        for kmer, next_kmer in zip(walk, [*walk[1:], None])
    ]
    edges = find_repeated_edges(
        make_df(spark, edge_rows, "doc_id bigint, kmer bigint, next bigint, gap int")
    )
    assert rows_of(compact_paths(edges)) == [(1, 12), (8, 2), (10, 20), (50, 0)]


@pytest.mark.parametrize("window", [50, 7])
def test_matches_brute_force(spark, window):
    rng = random.Random(window)
    original = generate_prose(rng, 300)
    passage = generate_prose(rng, window + 10).split()
    texts = [
        original,
        original.replace(" ", "\t \n"),
        *(apply_random_edits(rng, original, n_edits) for n_edits in (1, 2, 4, 9)),
    ]
    texts += [
        original.upper(),
        "la " * (window - 1),
        "la " * window,
        "la di " * 60,
        "x " + "di la " * 40,
    ]
    texts += [" ".join(rng.choices("ab", weights=(15, 1), k=150)) for _ in range(6)]
    for size in [window - 1, window, window + 1] * 8:
        start = rng.randrange(10)
        texts.append(
            " ".join(
                [
                    generate_prose(rng, rng.randint(0, 30)),
                    *passage[start : start + size],
                    generate_prose(rng, 9),
                ]
            )
        )
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual = count_findings(
        remove_repeated_passages(make_corpus_df(spark, rows), window),
        "dedup",
        "dedup.text",
    )
    normalized = Counter(
        (doc_id, " ".join(brute_force.words(text)))
        for doc_id, text in actual.elements()
    )
    assert normalized == Counter(brute_force.repeated_passages(rows, window))


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c d"), (2, "Title\n\na  b\tc d\nThe  end\n")]
    result = remove_repeated_passages(make_corpus_df(spark, rows), window=3)
    assert set(count_findings(result, "dedup", "dedup.text")) == {
        (1, "a b c d"),
        (2, "Title\n\nThe  end\n"),
    }
