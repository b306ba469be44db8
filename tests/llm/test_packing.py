"""Test token ids against the reference tokenizer, local search against all possible swaps, and packing round trips."""

import os
import random
import struct
from collections import Counter
from itertools import combinations, pairwise, permutations
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.bin_search import best_fit_decreasing, improve_packing
from tallyhouse.llm.jobs import TOKENIZER_NAME, default_tokenizer
from tallyhouse.llm.packing import assemble_sequences, pack_pieces
from tallyhouse.llm.tokens import build_encoder, tokenize_into_pieces
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, generate_prose
from tests.support import as_tuples, make_df

TEXT_FRAGMENTS = [
    *"aAzÉéßÿÀàí×ΣİK1's.,!?<|>-_ \t\n\x1c\x85\xa0́語\U0001f600",
    "'ll",
    "<|endoftext|>",
    "the",
    "tion",
]


def unpack_token_ids(ids: bytes) -> list[int]:
    return [value for value, in struct.iter_unpack("<I", ids)]


def read_tokenizer_definition(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    rng = random.Random(14)
    encode = build_encoder(read_tokenizer_definition(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12))) for _ in range(5000)
    ]
    for text in [
        *texts,
        " ".join(f"a{chr(code)} {chr(code)}b" for code in range(0x250)),
    ]:
        assert (
            unpack_token_ids(encode(text.encode()))
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=14))
def test_local_search_reaches_local_optimum(sizes):
    bins = improve_packing([[item] for item in range(len(sizes))], sizes, 20)
    sizes_by_bin = [[sizes[item] for item in items] for items in bins]
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    assert all(0 < sum(items) <= 20 for items in sizes_by_bin)
    for target, source in (
        permutations(sizes_by_bin, 2) if len(bins) > -(-sum(sizes) // 20) else ()
    ):
        for n_removed, n_added in ((0, 1), (1, 1), (1, 2), (2, 1)):
            deltas = {
                sum(added) - sum(removed)
                for removed in combinations(target, n_removed)
                for added in combinations(source, n_added)
            }
            assert not any(
                delta > 0 and sum(source) < sum(target) + delta <= 20
                for delta in deltas
            )


def test_local_search_uses_fewer_bins_than_best_fit():
    rng = random.Random(15)
    sizes = [rng.randint(520, 900) for _ in range(600)]
    initial_bins = best_fit_decreasing(sizes, 2048)
    assert len(improve_packing(initial_bins, sizes, 2048)) < 0.96 * len(initial_bins)


def test_packing_round_trip_preserves_all_documents(spark):
    rng = random.Random(16)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(TOKENIZER_NAME))
    rows = [(n, generate_prose(rng, rng.randint(0, 90))) for n in range(200)]
    rows += [(300, "a " * 255), (301, "a " * 256), *make_edge_case_rows()]
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, *ids[start : start + 256]) for start in range(0, len(ids), 256)
        )

    pieces = tokenize_into_pieces(
        make_corpus_df(spark, rows), default_tokenizer(), capacity=256
    )
    pieces = pieces.withColumns(dict.fromkeys(["row", "offset", "rank"], F.lit("mine")))
    packed = pack_pieces(pieces, capacity=256, group_size=150)
    assert packed.filter(
        "start != 256 * piece OR row != 'mine' OR rank != 'mine'"
    ).isEmpty()
    sequences = as_tuples(assemble_sequences(packed).drop("sequence_id"))
    actual = Counter()
    for ids, length, doc_ids, offsets in sequences:
        assert len(ids := unpack_token_ids(ids)) == length <= 256 and offsets[0] == 0
        actual.update(
            (doc_id, *ids[start:end])
            for doc_id, (start, end) in zip(doc_ids, pairwise([*offsets, length]))
        )
    assert actual == expected
    assert len(sequences) <= sum(length for _, length, *_ in sequences) / 256 + 4


@pytest.mark.parametrize(
    "lengths", [[100] * 36 + [25] * 4, [99] * 36 + [20] * 4, [100] * 180 + [25] * 20]
)
def test_repacks_underfilled_sequences_across_groups(spark, lengths):
    pieces = make_df(
        spark,
        [(n, 0, size) for n, size in enumerate(lengths)],
        "doc_id bigint, piece int, length bigint",
    )
    packed = pack_pieces(pieces, capacity=100, group_size=10)
    assignments = sorted(
        as_tuples(packed.select("sequence_id", "offset", "doc_id", "length"))
    )
    sequence_lengths = Counter()
    assert sorted(assignment[2:] for assignment in assignments) == list(
        enumerate(lengths)
    )
    for sequence_id, offset, _, length in assignments:
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= 100 and len(sequence_lengths) == -(
        -sum(lengths) // 100
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(
            make_df(spark, [(1, 0, length)], "doc_id bigint, piece int, length bigint"),
            capacity=8,
        )
