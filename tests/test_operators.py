"""Check distributed operators against brute-force implementations, using one hot key and many range slices."""

import random
import statistics
from collections import Counter
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import itemsets
from tallyhouse.operators.balance import with_non_negative_balance
from tallyhouse.operators.components import group_by_shared_keys
from tallyhouse.operators.itemsets import find_frequent_pairs, find_frequent_itemsets
from tallyhouse.operators.lookups import flag_matches
from tallyhouse.operators.medians import middle_values
from tallyhouse.operators.ordered import (
    SLICE_COLUMN,
    add_row_numbers,
    add_row_numbers_by_block,
    running_maxima,
    running_totals,
    assign_range_slices,
)
from tallyhouse.operators.repeats import point_to_first
from tallyhouse.storage.scratch import materialize
from tests import brute_force
from tests.support import make_df, rows_of

pytestmark = pytest.mark.usefixtures("cluster_like")

SCHEMA = "key bigint, place bigint, value bigint"


def generate_skewed_rows(values, count=3000, seed=1):
    """Generate skewed rows, about 75% of which have the hot key 5."""
    rng = random.Random(seed)
    return [
        (5 if rng.random() < 0.75 else rng.randrange(30), pos, rng.choice(values))
        for pos in range(count)
    ]


def group_by_key(rows):
    return [list(group) for _, group in groupby(sorted(rows), lambda row: row[0])]


def test_range_slices_are_balanced_despite_hot_key(spark):
    sliced_df = assign_range_slices(
        make_df(spark, generate_skewed_rows([1]), SCHEMA), ["key", "place"]
    )
    sizes = Counter(slice_id for slice_id, in rows_of(sliced_df.select(SLICE_COLUMN)))
    assert len(sizes) == 8 and max(sizes.values()) < 3000 / 6


def test_row_numbers_are_consecutive_from_start_value(spark):
    rows = generate_skewed_rows([1])
    numbered_df = add_row_numbers(
        make_df(spark, rows, SCHEMA), ["key", "place"], "number", start=2**40
    )
    assert rows_of(numbered_df) == [
        (*row, number) for number, row in enumerate(sorted(rows), 2**40)
    ]


@pytest.mark.parametrize(
    ("scan", "step"), [(running_totals, None), (running_maxima, max)]
)
def test_running_aggregates_carry_across_slices(spark, scan, step):
    rows = generate_skewed_rows(range(-9000, 9000))
    expected = [
        (*row, acc)
        for group in group_by_key(rows)
        for row, acc in zip(group, accumulate((r[2] for r in group), step))
    ]
    assert (
        rows_of(
            scan(make_df(spark, rows, SCHEMA), ["key"], ["place"], {"so_far": "value"})
        )
        == expected
    )


def test_running_totals_without_grouping_keys(spark):
    rows = generate_skewed_rows(range(9))
    totals_df = running_totals(
        make_df(spark, rows, SCHEMA), [], [F.desc("place")], {"so_far": "value"}
    )
    reverse_totals = list(accumulate(row[2] for row in reversed(rows)))
    assert rows_of(totals_df.select("place", "so_far")) == list(
        enumerate(reversed(reverse_totals))
    )


def test_middle_values_match_low_and_high_medians(spark):
    rows = [
        *generate_skewed_rows(range(2000)),
        (40, 0, 1),
        (40, 1, 9),
        (41, 0, 3),
        (41, 1, 3),
    ]
    medians_df = middle_values(
        make_df(spark, [*rows, (42, 0, None)], SCHEMA), ["key"], "value"
    )
    values = {group[0][0]: [row[2] for row in group] for group in group_by_key(rows)}
    assert rows_of(medians_df) == [
        (key, statistics.median_low(v), statistics.median_high(v))
        for key, v in values.items()
    ]


@pytest.mark.parametrize(
    "rows",
    [
        generate_skewed_rows([-9, -5, -3, -2, -1, 19]),
        generate_skewed_rows([-1, -2, 30]),
        [(5, -1, 4001), *generate_skewed_rows([-2, -4, -10])],
        [(5, -1, 1), *generate_skewed_rows([-700, -1100, -1300, 2900], seed=2)],
        [(1, 0, -1)],
        [],
    ],
    ids=[
        "often short",
        "never short",
        "runs dry once",
        "rarely exactly empty",
        "one row",
        "no rows",
    ],
)
def test_non_negative_balance_matches_brute_force(spark, rows):
    balances_df = with_non_negative_balance(
        make_df(spark, rows, SCHEMA), "key", ["place"], "value", "before"
    )
    assert rows_of(balances_df) == brute_force.guarded_balances(rows)


def test_duplicates_reference_first_eligible_row_with_null_safe_keys(spark):
    df = make_df(
        spark,
        [(None, 1, 0), (None, 2, 1), (None, 3, 1), (7, 4, 1), (7, 5, 0), (8, 6, 1)],
        SCHEMA,
    )
    result_df = point_to_first(
        df, ["key"], ["place"], "first", among=F.col("value") == 1
    )
    assert dict(rows_of(result_df.select("place", "first.place"))) == dict.fromkeys(
        range(1, 7)
    ) | {3: 2}
    assert result_df.count() == 6


def test_flag_matches_does_not_fan_out_rows(spark):
    df = make_df(spark, [(1,), (1,), (2,), (None,)], "key bigint")
    lookup_df = make_df(spark, [(1,), (1,), (None,)], "key bigint")
    assert rows_of(flag_matches(df, lookup_df, ["key"], "found")) == [
        (None, False),
        (1, True),
        (1, True),
        (2, False),
    ]


def test_lookups_reject_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="key"):
        flag_matches(
            make_df(spark, [], "key bigint"),
            make_df(spark, [], "key int"),
            ["key"],
            "found",
        )


def test_connected_components_handle_long_chains_and_hot_keys(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [*pairwise(chain), (300, 301), *((400, node) for node in range(401, 900))]
    rows = [(node, key) for key, edge in enumerate(edges[:200]) for node in edge]
    rows += [
        *((node, -1) for node in range(400, 900)),
        (950, None),
        (951, None),
        (952, -2),
        (952, -2),
    ]
    components_df = group_by_shared_keys(
        make_df(spark, rows, "node bigint, key bigint"), "node", "key"
    )
    expected = brute_force.connected_components(edges)
    assert rows_of(components_df) == sorted(
        (node, min(members), len(members)) for node, members in expected.items()
    )


@pytest.mark.parametrize("giants", [0, 1, 4])
def test_frequent_pairs_are_exact_with_large_baskets(spark, giants):
    rng = random.Random(giants)
    baskets = [
        rng.sample(range(60), size)
        for size in [*[50] * giants, *(rng.randint(1, 6) for _ in range(150))]
    ]
    items = [
        (basket, item) for basket, members in enumerate(baskets) for item in members
    ]
    pairs_df = find_frequent_pairs(
        make_df(spark, items, "basket bigint, item bigint"), 3, block_size=8
    )
    assert {
        (a, b): count for a, b, count in rows_of(pairs_df)
    } == brute_force.frequent_itemsets(items, 3, max_size=2)


@pytest.mark.parametrize("giants", [5, 19])
def test_large_basket_pairs_below_min_support_are_not_materialized(
    spark, monkeypatch, giants
):
    materialized = []
    monkeypatch.setattr(
        itemsets,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    baskets = (
        [range(300)] * giants
        + [[item] for item in range(300)] * (20 - giants)
        + [[7, 8]] * (20 - giants)
    )
    items = [
        (basket, item) for basket, members in enumerate(baskets) for item in members
    ]
    assert rows_of(
        find_frequent_pairs(make_df(spark, items, "basket bigint, item bigint"), 20)
    ) == [(7, 8, 20)]
    assert max(df.count() for df in materialized) <= len(items)


def test_row_numbers_by_block_match_global_row_numbers(spark):
    df = make_df(
        spark,
        [(key, 3 * pos - 50, value) for key, pos, value in generate_skewed_rows([0])],
        SCHEMA,
    )
    numbered_df = add_row_numbers_by_block(
        df, ["key", "place"], "number", start=7, block_size=100
    )
    assert [
        number for *_, number in rows_of(numbered_df.select("key", "place", "number"))
    ] == list(range(7, 3007))


def test_frequent_itemsets_of_any_size(spark):
    rng = random.Random(4)
    baskets = [
        range(3000),
        *[range(10, 16)] * 3,
        *(rng.sample(range(14), rng.randint(1, 6)) for _ in range(120)),
    ]
    items = [
        (basket, item) for basket, members in enumerate(baskets) for item in members
    ]
    itemsets_df = find_frequent_itemsets(
        make_df(spark, items, "basket bigint, item bigint"), 4
    )
    expected = brute_force.frequent_itemsets(items, 4)
    assert rows_of(itemsets_df) == sorted(
        (list(members), count) for members, count in expected.items()
    )
