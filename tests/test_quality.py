"""Tests for the validation rules, linked file groups and duplicate reseller detection."""

import re
import unicodedata
from datetime import date
from itertools import combinations

from tallyhouse.plain_sql import load_statement
from tallyhouse.quality import jobs
from tallyhouse.quality.duplicates import find_near_duplicate_resellers, repeated_lines
from tallyhouse.quality.validation import judge_feed, validate_master_tables
from tallyhouse.quality.values import cast_columns, list_violations
from tallyhouse.specs import ORDER_FEED, Field, FieldKind, TableSpec
from tallyhouse.workspace import FEED_SCHEMA
from tests import brute_force
from tests.support import as_tuples, query_duckdb, make_df, rows_of, make_tables

RUN_DATE = date(2025, 6, 30)
VALID_FEED_ROW = dict(
    order_date="2025-06-30",
    reseller_id="1",
    region_id=None,
    product_id="9",
    quantity="1",
    unit_price="2",
)


def create_feed_df(spark, lines):
    records = [
        {"order_no": f"n{n}"} | VALID_FEED_ROW | line for n, line in enumerate(lines)
    ]
    rows = [
        ("f.csv", n, "2025-07-01", *record.values()) for n, record in enumerate(records)
    ]
    return make_df(spark, rows, FEED_SCHEMA)


def test_reports_first_violated_rule_per_line(spark):
    cases = [
        ({"quantity": "0", "unit_price": "0"}, "kept", None),
        ({"order_no": " ", "quantity": "-1"}, "missing_value", "order_no"),
        ({"reseller_id": "1.5"}, "missing_value", "reseller_id"),
        (
            {"unit_price": "-1", "order_date": "2025-07-01"},
            "negative_value",
            "unit_price",
        ),
        ({"order_no": "old", "order_date": "2025-07-01"}, "future_date", "order_date"),
        ({"order_no": " OLD"}, "already_loaded", "order_no"),
        ({"order_no": "old"}, "already_loaded", "order_no"),
        ({"order_no": "twin"}, "kept", None),
        (
            {"order_no": "Twin", "product_id": "09", "quantity": "1.0"},
            "duplicate_row",
            None,
        ),
        ({"order_no": "twin", "region_id": "1"}, "kept", None),
        (
            {"order_no": "lost", "reseller_id": "2", "product_id": "8"},
            "unknown_reference",
            "reseller_id",
        ),
        (
            {"order_no": "lost", "reseller_id": "2", "product_id": "8"},
            "duplicate_row",
            None,
        ),
        ({"order_no": "x" * 31, "product_id": "8"}, "unknown_reference", "product_id"),
        ({"order_no": "x" * 31}, "constraint_violation", "order_no"),
        ({"quantity": "2147483647.5"}, "constraint_violation", "quantity"),
    ]
    tables = make_tables(
        spark,
        resellers=[(1, "a", 1)],
        products=[(1, 9, "p", "1")],
        orders=[(1, "old", "2024-01-01", 1)],
    )
    validated_df = judge_feed(
        create_feed_df(spark, [case[0] for case in cases]), tables, {}, RUN_DATE
    )
    assert rows_of(validated_df.select("source_row", "outcome", "fault_column")) == [
        (n, *c[1:]) for n, c in enumerate(cases)
    ]


def test_foreign_keys_resolve_only_to_existing_or_accepted_parent_rows(spark):
    regions = [
        (1, "Again"),
        (2, "New"),
        (3, "x" * 51),
        (4, " "),
        (4, "Second"),
        (4, "Third"),
        (5, "NA"),
    ]
    resellers = [(10 + region, "Shop", region) for region in (1, 2, 3, 4, 6)]
    new_rows = {
        "resellers": make_df(
            spark,
            resellers,
            "reseller_id bigint, reseller_name string, region_id bigint",
        ),
        "regions": make_df(spark, regions, "region_id bigint, region_name string"),
    }
    validated = validate_master_tables(
        new_rows, make_tables(spark, regions=[(1, "stored")]), RUN_DATE
    )
    assert rows_of(validated["regions"].drop("fault_column")) == [
        (1, "again", "already_loaded"),
        (2, "new", "kept"),
        (3, "x" * 51, "constraint_violation"),
        (4, None, "missing_value"),
        (4, "second", "kept"),
        (4, "third", "duplicate_key"),
        (5, "na", "kept"),
    ]
    assert rows_of(
        validated["resellers"]
        .filter("outcome = 'unknown_reference'")
        .select("reseller_id")
    ) == [(13,), (16,)]


def test_lists_violations_for_custom_table_spec(spark):
    spec = TableSpec(
        "returns",
        (
            Field("slip", FieldKind.CODE),
            Field("day", FieldKind.DATE),
            Field("refund", FieldKind.MONEY),
        ),
    )
    schema = "n int, slip string, day string, refund string"
    df = make_df(spark, [(1, "a", "2025-1-1", "0"), (2, "NULL", "soon", " -3")], schema)
    assert rows_of(list_violations(df, spec, ["n"], RUN_DATE)) == [
        (2, "day", "bad_format", "soon"),
        (2, "day", "missing_value", "soon"),
        (2, "refund", "negative_value", " -3"),
        (2, "slip", "missing_value", "NULL"),
    ]


def test_finds_duplicates_by_custom_key_columns(spark):
    lines = [
        {"order_no": "a"},
        {"order_no": "a", "quantity": "2"},
        {"order_no": "A", "quantity": "2"},
        {},
    ]
    duplicates_df = repeated_lines(
        cast_columns(create_feed_df(spark, lines), ORDER_FEED),
        ["order_no", "product_id"],
    )
    assert rows_of(duplicates_df) == [
        ("f.csv", 1, "f.csv", 0, False),
        ("f.csv", 2, "f.csv", 0, True),
    ]


def test_linked_file_groups(spark, odd_dir):
    typed_feed_sql = load_statement("typed_order_feed")
    file_orders = as_tuples(
        query_duckdb(
            odd_dir, f"SELECT DISTINCT source_file, order_no FROM ({typed_feed_sql})"
        )
    )
    file_by_order = {
        order_no: file for file, order_no in file_orders if order_no is not None
    }
    groups = brute_force.connected_components(
        (file, file_by_order.get(order_no, file)) for file, order_no in file_orders
    )
    assert rows_of(jobs.linked_file_groups(spark, odd_dir)) == sorted(
        (f, min(g), len(g)) for f, g in groups.items()
    )


def expected_reseller_groups(resellers):
    normalized = [
        (
            reseller_id,
            re.sub("[^a-z0-9]", "", unicodedata.normalize("NFD", name).lower()),
            region_id,
        )
        for reseller_id, name, region_id in resellers
    ]
    edges = (
        (left[0], right[0])
        for left, right in combinations(normalized, 2)
        if left[2] == right[2]
        and min(len(left[1]), len(right[1])) >= 5
        and brute_force.within_one_edit(left[1], right[1])
    )
    return sorted(
        (n, min(group), len(group))
        for n, group in brute_force.connected_components(edges).items()
    )


def test_near_duplicate_names_match_within_edit_distance_one(spark):
    names = [
        "abcde",
        "ÁB-cde!",
        "xabcde",
        "xabcdey",
        "xabdey",
        "abcd",
        "bacde",
        "uvwxy",
        "vwxyz",
        "",
    ]
    names += ["q" * 900, "q" * 901]
    resellers = [*((n, name, 1) for n, name in enumerate(names)), (50, "abcde", 2)]
    groups_df = find_near_duplicate_resellers(
        make_df(
            spark,
            resellers,
            "reseller_id bigint, reseller_name string, region_id bigint",
        )
    )
    expected = [*((n, 0, 5) for n in range(5)), (10, 10, 2), (11, 10, 2)]
    assert rows_of(groups_df) == expected_reseller_groups(resellers) == expected


def test_duplicate_reseller_groups(spark, medium_dir):
    expected = expected_reseller_groups(
        as_tuples(query_duckdb(medium_dir, "FROM src_resellers"))
    )
    assert (
        expected
        and rows_of(jobs.duplicate_reseller_groups(spark, medium_dir)) == expected
    )
