"""Shuffle volume tests for the load steps. All data is synthetic, with hash digests used as incompressible text."""

from datetime import date
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.lookups import screen
from tallyhouse.operators.repeats import point_to_first
from tallyhouse.operators.row_flags import (
    flag_positions,
    build_position_bitmap,
    store_with_positions,
)
from tallyhouse.quality.validation import judge_feed
from tallyhouse.quality.values import cast_columns
from tallyhouse.specs import FEED_SORT_COLUMNS, ORDER_FEED
from tallyhouse.storage.scratch import materialize
from tallyhouse.warehouse.amendments import amend_orders
from tallyhouse.warehouse.headers import derive_headers
from tallyhouse.warehouse.loading import Load
from tallyhouse.workspace import Workspace
from tests.support import make_df, rows_of, make_tables, write_folder

pytestmark = pytest.mark.usefixtures("cluster_like")

ROWS = 10_000
RUN_DATE = date(2025, 6, 30)
PARENTS = dict(resellers=[(1, "a", 1)], products=[(1, 9, "p", "1")])


def measure_shuffle(spark, action):
    """Run ``action`` and return its result, shuffle bytes written and shuffle records written."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        result = action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
    return (
        result,
        sum(s.shuffleWriteBytes() for s in stages),
        sum(s.shuffleWriteRecords() for s in stages),
    )


def test_unique_rows_are_not_shuffled(spark):
    df = spark.range(ROWS).withColumn(
        "text", F.sha2((F.col("id") % (ROWS - 2)).cast("string"), 512)
    )
    actual, shuffle_bytes, _ = measure_shuffle(
        spark,
        lambda: rows_of(
            point_to_first(df, ["text"], ["id"], "first").select("id", "first.id")
        ),
    )
    assert actual == [
        *((n, None) for n in range(ROWS - 2)),
        (ROWS - 2, 0),
        (ROWS - 1, 1),
    ]
    assert 0 < shuffle_bytes < 30 * ROWS


@pytest.mark.parametrize("words", [1, 2**20])
def test_prefilter_preserves_rows_and_has_no_false_negatives_at_any_size(spark, words):
    candidates, non_matches = map(
        rows_of, screen(spark.range(1000), spark.range(0, 1000, 50), ["id"], words)
    )
    assert sorted(candidates + non_matches) == [(n,) for n in range(1000)]
    assert non_matches and all(n % 50 for n, in non_matches)


def make_large_feed(spark, source_file="'f.csv'"):
    """Build an order feed with ten valid lines per order and no duplicates."""
    return spark.range(ROWS).selectExpr(
        f"{source_file} AS source_file",
        "id AS source_row",
        "timestamp_ntz'2025-06-30' AS delivered_at",
        "concat('n', id div 10) AS order_no",
        "'2025-06-30' AS order_date",
        "'1' AS reseller_id",
        "string(NULL) AS region_id",
        "'9' AS product_id",
        "string(id) AS quantity",
        "'2' AS unit_price",
    )


def test_validation_does_not_shuffle_full_rows(spark):
    feed_df = make_large_feed(spark, "sha2(string(id), 512)")
    tables = make_tables(spark, **PARENTS, orders=[(1, "n7", "2024-01-01", 1)])
    result_df, shuffle_bytes, _ = measure_shuffle(
        spark, lambda: materialize(judge_feed(feed_df, tables, {}, RUN_DATE))
    )
    assert rows_of(result_df.groupBy("outcome").count()) == [
        ("already_loaded", 10),
        ("kept", ROWS - 10),
    ]
    assert 0 < shuffle_bytes < 64 * ROWS


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_position_bitmaps_flag_exactly_the_matching_rows(spark, broadcast_bytes):
    df = store_with_positions(spark.range(ROWS, numPartitions=2))
    conditions = {"thirds": "id % 3 = 0", "last": f"id = {ROWS - 1}", "none": "id < 0"}
    bitmaps = {
        name: build_position_bitmap(df.filter(condition).repartition(3))
        for name, condition in conditions.items()
    }
    flagged_df = flag_positions(df, bitmaps, broadcast_bytes).select("id", *conditions)
    assert rows_of(flagged_df) == [
        (n, n % 3 == 0, n == ROWS - 1, False) for n in range(ROWS)
    ]


def test_already_loaded_orders_skip_duplicate_detection(spark):
    feed_df = make_large_feed(spark, "sha2(string(id), 512)").withColumn(
        "quantity", F.lit("1")
    )
    tables = make_tables(
        spark,
        **PARENTS,
        orders=[(n, f"n{n}", "2024-01-01", 1) for n in range(ROWS // 10)],
    )
    result_df, shuffle_bytes, _ = measure_shuffle(
        spark, lambda: materialize(judge_feed(feed_df, tables, {}, RUN_DATE))
    )
    assert rows_of(result_df.groupBy("outcome").count()) == [("already_loaded", ROWS)]
    assert 0 < shuffle_bytes < 64 * ROWS


def make_warehouse(spark, folder, **rows):
    return Workspace(
        spark, write_folder(folder, {f"wh_{name}": rows[name] for name in rows})
    ).warehouse(rows)


def test_product_key_lookup_does_not_shuffle_order_lines(spark, tmp_path):
    load = Load(make_warehouse(spark, tmp_path, **PARENTS))
    valid_df = materialize(cast_columns(make_large_feed(spark), ORDER_FEED))
    _, _, shuffle_records = measure_shuffle(
        spark, lambda: load.add_rows({ORDER_FEED.name: valid_df})
    )
    assert rows_of(load.appended["order_lines"]) == [
        (n + 1, n // 10 + 1, 1, n, 2) for n in range(ROWS)
    ]
    assert 0 < shuffle_records < 3 * ROWS


def test_derive_headers_aggregates_lines_before_sorting(spark, capsys):
    positions = [("b", 1), ("a", 7), ("a", None), ("a", 3)]
    schema = "order_no string, order_date date, reseller_id bigint, source_file string, source_row bigint"
    headers_df = derive_headers(
        make_df(spark, [("n", "2025-06-30", 1, *pos) for pos in positions], schema),
        FEED_SORT_COLUMNS,
    )
    headers_df.explain()
    assert "HashAggregate" in capsys.readouterr().out.rpartition("Sort")[2]
    assert rows_of(headers_df.select("first_seen.*", "line_count")) == [("a", None, 4)]


def test_amendment_does_not_shuffle_full_feed_or_order_lines_table(spark, tmp_path):
    orders = [(1, "n0", "2024-01-01", 1), (2, "other", "2024-01-01", 1)]
    table_rows = dict(
        PARENTS,
        orders=orders,
        order_lines=[(n, min(n, 2), 1, 1, "1") for n in range(1, ROWS + 1)],
    )
    warehouse = make_warehouse(spark, tmp_path, **table_rows)
    feed_df = cast_columns(make_large_feed(spark), ORDER_FEED)
    actions, _, shuffle_records = measure_shuffle(
        spark, lambda: amend_orders(warehouse, feed_df, RUN_DATE).collect()
    )
    assert [(row.order_no, row.action, row.line_count) for row in actions] == [
        ("n0", "replaced", 10)
    ]
    assert warehouse["order_lines"].count() == ROWS + 9
    assert 0 < shuffle_records < ROWS / 2
