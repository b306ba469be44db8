"""Test approximate matching of synthetic benchmark items against dynamic-programming edit distance."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.decontamination import find_closest_match, find_benchmark_items
from tests.llm import brute_force
from tests.llm.corpora import (
    make_corpus_df,
    apply_random_edits,
    count_findings,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import make_df

SCHEMA = "item_id bigint, text string"
FIELDS = ("leaks.contaminated", "string(leaks.matches)")


@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=100))
def test_bit_parallel_edit_distance_matches_brute_force(pattern, text):
    assert find_closest_match(pattern, text) == brute_force.closest_match(pattern, text)


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 500], ids=["one block", "several blocks"]
)
def test_finds_exactly_the_matches_within_max_edit_distance(spark, block_bytes):
    rng = random.Random(7)
    items = [" ".join(generate_prose(rng, size).split()) for size in (9, 10, 24, 70)]
    leaks = [
        apply_random_edits(rng, item, n_edits)
        for item in items
        for n_edits in (0, 1, 2, 3, 5, 8, 18, 25)
    ]
    rows = [
        (n, f"{generate_prose(rng, n % 3 * 9)} {leak} {generate_prose(rng, n % 2 * 9)}")
        for n, leak in enumerate(leaks)
    ]
    rows += [
        (None, " ".join(items)),
        (50, items[2]),
        (50, items[2]),
        (51, f"{generate_prose(rng, 3000)} {items[1]}"),
    ]
    expected = Counter()
    for doc_id, text in rows:
        candidates = [
            brute_force.closest_match(item.split(), text.split()) for item in items
        ]
        matches = sorted(
            (d, n, end)
            for n, (d, end) in enumerate(candidates)
            if d <= len(items[n].split()) // 5
        )
        expected[
            doc_id, bool(matches), str(matches).replace("(", "{").replace(")", "}")
        ] += 1
    benchmark = make_df(spark, list(enumerate(items)) * 2, SCHEMA)
    result = find_benchmark_items(
        make_corpus_df(spark, rows), benchmark, block_bytes=block_bytes
    )
    assert count_findings(result, "leaks", *FIELDS) == expected


def test_handles_edge_case_items_and_documents(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "of the"),
        (4, "Which river, if any, is WIDEST?"),
        (None, "東京は日本の首都です"),
    ]
    rows = [
        (1, "so which  river if\nany is widest"),
        (2, "which river if any is longest"),
        (3, "答え:東京は日本の首都だす。"),
    ]
    result = find_benchmark_items(
        make_corpus_df(spark, rows + make_edge_case_rows()),
        make_df(spark, items, SCHEMA),
    )
    actual = count_findings(result, "leaks", *FIELDS)
    uncontaminated = Counter(
        (doc_id, False, "[]") for doc_id, _ in [rows[1], *make_edge_case_rows()]
    )
    assert actual == uncontaminated + Counter(
        [(1, True, "[{0, 4, 7}]"), (3, True, "[{1, null, 12}]")]
    )


def test_empty_benchmark_flags_no_documents(spark):
    result = find_benchmark_items(
        make_corpus_df(spark, [(1, "some words of no consequence")]),
        make_df(spark, [], SCHEMA),
    )
    assert list(count_findings(result, "leaks", *FIELDS)) == [(1, False, "[]")]
