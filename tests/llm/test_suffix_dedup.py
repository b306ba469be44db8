"""Tests for suffix sorting and substring deduplication against brute-force references."""

import os
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import sorted_runs
from tallyhouse.llm.sorted_runs import front_encode, front_decode, merge_runs
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tallyhouse.llm.suffix_sort import scan_sorted
from tests.llm import brute_force
from tests.llm.corpora import (
    make_corpus_df,
    apply_random_edits,
    count_findings,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import make_df, rows_of

SUMMARY = (
    "octet_length(coalesce(text, ''))",
    "aggregate(dedup.spans, 0, (total, run) -> total + run.end - run.start)",
    "size(dedup.spans)",
    "sha2(dedup.kept, 256)",
)


def merged(runs):
    return list(
        merge_runs([front_decode(*front_encode(run), run) for run in map(sorted, runs)])
    )


@given(
    st.lists(
        st.lists(st.text("\0ab", max_size=6).map(str.encode), max_size=8),
        min_size=1,
        max_size=9,
    )
)
def test_loser_tree_returns_sorted_strings_with_common_prefix_lengths(runs):
    strings = sorted(string for run in runs for string in run)
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *strings], strings)
    ]
    assert merged(runs) == list(zip(prefix_lengths, strings, strings))


def test_loser_tree_does_not_recompare_known_prefixes(monkeypatch):
    rng = random.Random(1)
    runs = [sorted(b"x" * 500 + rng.randbytes(4) for _ in range(50)) for _ in range(8)]
    encoded_runs = [front_encode(run) for run in runs]
    bytes_compared = []
    common_prefix = sorted_runs.common_prefix

    def common_prefix_spy(left, right, known_length):
        bytes_compared.append(common_prefix(left, right, known_length) - known_length)
        return known_length + bytes_compared[-1]

    monkeypatch.setattr(sorted_runs, "common_prefix", common_prefix_spy)
    result = list(
        merge_runs(
            [front_decode(*encoded, run) for encoded, run in zip(encoded_runs, runs)]
        )
    )
    assert sum(bytes_compared) == sum(lcp for lcp, *_ in result) - sum(
        sum(lcps) for lcps, _ in encoded_runs
    )


@pytest.mark.parametrize("most_ranges", [1024, 3], ids=["one sort", "several sorts"])
def test_ranges_are_sorted_bounded_and_keep_equal_seeds_together(spark, most_ranges):
    rng = random.Random(2)
    rows = [(bytes(rng.choices(b"abcd", k=9)), 4, position) for position in range(2000)]

    def collect_range(entries):
        _, strings, positions = zip(*entries)
        yield list(strings), [position for position, in positions]

    suffixes = make_df(
        spark, rows, "suffix binary, seed_length int, place int"
    ).repartition(4)
    ranges = rows_of(
        scan_sorted(
            suffixes,
            collect_range,
            "strings array<binary>, places array<int>",
            100,
            most_ranges,
        )
    )
    assert sorted(pair for part in ranges for pair in zip(*part)) == sorted(
        row[::2] for row in rows
    )
    assert all(
        strings == sorted(strings) and len(strings) < 300 for strings, _ in ranges
    )
    assert (
        max(
            Counter(
                seed
                for strings, _ in ranges
                for seed in {string[:4] for string in strings}
            ).values()
        )
        == 1
    )
    if most_ranges > len(ranges):
        assert [string for strings, _ in ranges for string in strings] == sorted(
            row[0] for row in rows
        )


@pytest.mark.parametrize(
    ("min_bytes", "crowd"), [(200, 1024), (30, 2)], ids=["short seeds", "crowded seeds"]
)
def test_matches_brute_force(spark, min_bytes, crowd):
    rng = random.Random(min_bytes)
    original = generate_prose(rng, 300)
    passage = "".join(rng.choices("abcdefghij", k=min_bytes + 40))
    texts = [
        original,
        original,
        *(apply_random_edits(rng, original, edits) for edits in (1, 3, 9, 20)),
        "a" * 700,
        "ab" * 99,
    ]
    texts += ["".join(rng.choices("ab", weights=(9, 1), k=400)) for _ in range(6)]
    for size in [min_bytes - 1, min_bytes, min_bytes + 1] * 8:
        start = rng.randrange(40)
        texts.append(
            generate_prose(rng, 20)
            + passage[start : start + size]
            + generate_prose(rng, 20)
        )
    cross_block_text = (
        generate_prose(rng, 9000).encode()[:65_500].decode(errors="ignore") + passage
    )
    rows = [*enumerate([*texts, cross_block_text]), *make_edge_case_rows()]
    result = remove_repeated_bytes(make_corpus_df(spark, rows), min_bytes, crowd)
    assert count_findings(result, "dedup", *SUMMARY) == Counter(
        brute_force.repeated_bytes(rows, min_bytes)
    )


def test_text_drops_characters_split_by_span_boundary(spark):
    middle = "0123456789abcdefghijklmnopqrstuv"
    rows = [(1, f"aé{middle}€b"), (2, f"c©{middle}₤d"), (3, None), (4, "é")]
    result = remove_repeated_bytes(make_corpus_df(spark, rows), min_bytes=24)
    assert set(count_findings(result, "dedup", "dedup.kept", "dedup.text")) == {
        (1, b"a\xc3\xacb", "ab"),
        (2, b"c\xc2\xa4d", "cd"),
        (3, b"", None),
        (4, "é".encode(), "é"),
    }


def test_rejects_windows_too_short_for_a_seed(spark):
    with pytest.raises(ValueError, match="at least 24"):
        remove_repeated_bytes(make_corpus_df(spark, []), min_bytes=8)
