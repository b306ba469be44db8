"""Test SimHash fingerprints, covering masks and near-duplicate grouping against brute force."""

import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.covering import covering_masks, group_by_hamming_distance
from tallyhouse.llm.simhash import fingerprint, group_near_duplicates
from tests.llm import brute_force
from tests.llm.corpora import (
    make_corpus_df,
    apply_random_edits,
    count_findings,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import make_df, rows_of


@given(st.text("aBÉ \t\n\x1c\x85", max_size=30))
def test_fingerprint_matches_brute_force(text):
    assert fingerprint(text.encode()) % 2**64 == brute_force.simhash(text)


@pytest.mark.parametrize("radius", [0, 1, 3])
@pytest.mark.parametrize("fixed", [0, -256, 0x0FF0F0F0F0F0FF0F])
def test_masks_cover_all_bit_differences_within_radius(radius, fixed):
    masks = covering_masks(radius, fixed)
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    assert all(mask & fixed == fixed != mask for mask in masks) and len(masks) < 2 ** (
        radius + 1
    )
    assert all(
        any(not mask & sum(bits) for mask in masks)
        for bits in combinations(free_bits, radius)
    )


@pytest.mark.parametrize(
    "bucket_size", [512, 16], ids=["small buckets", "covered again"]
)
def test_hamming_groups_match_brute_force(spark, bucket_size):
    rng = random.Random(3)
    centre, values = rng.getrandbits(63), [0, -1, -(2**63)]
    values += [
        centre ^ sum(1 << bit for bit in rng.sample(range(24), rng.randint(3, 6)))
        for _ in range(300)
    ]
    for _ in range(60):
        values.append(
            values[-1]
            ^ sum(1 << bit for bit in rng.sample(range(63), rng.choice([3, 3, 3, 4])))
        )
    groups = group_by_hamming_distance(
        make_df(spark, [(value,) for value in values], "fingerprint bigint"),
        3,
        bucket_size,
    )
    assert rows_of(groups) == sorted(
        (v, min(group))
        for v, group in brute_force.hamming_components(values, 3).items()
    )


def test_component_id_is_min_connected_doc_id(spark):
    rng = random.Random(4)
    texts = [generate_prose(rng, 1500)]
    for n_edits in (0, 1, 2, 4, 8, 300, 1):
        texts.append(apply_random_edits(rng, texts[-1], n_edits))
    rows = [*enumerate(reversed(texts)), *make_edge_case_rows()]
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    components = brute_force.hamming_components(fingerprints, 3)
    expected = Counter()
    for (doc_id, _), doc_fingerprint in zip(rows, fingerprints):
        members = {
            row
            for row, value in zip(rows, fingerprints)
            if value in components[doc_fingerprint]
        }
        min_doc_id = min(
            (member_id for member_id, _ in members if member_id is not None),
            default=None,
        )
        expected[doc_id, f"{doc_fingerprint:X}", min_doc_id, len(members)] += 1
    fields = ("hex(simhash.fingerprint)", "simhash.component_id", "simhash.size")
    assert (
        count_findings(
            group_near_duplicates(make_corpus_df(spark, rows)), "simhash", *fields
        )
        == expected
    )
    assert max(map(len, components.values())) > 2
