"""Check physical plan properties that only matter at scale and do not show in query results."""

import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs import discover_jobs
from tallyhouse.operators.lookups import flag_matches, filter_by_key_ranges
from tallyhouse.operators.repeats import point_to_first
from tallyhouse.quality.values import cast_columns, list_violations
from tallyhouse.session import settings
from tallyhouse.sources.order_files import validate_files
from tallyhouse.specs import FEED_SORT_COLUMNS, ORDER_FEED
from tallyhouse.workspace import RUN_DATE

JOBS = discover_jobs()

pytestmark = pytest.mark.usefixtures("cluster_like")


@pytest.fixture
def explain(capsys):
    def get_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize(
    "name",
    [
        "stock_as_of",
        "quantity_by_region_period",
        "revenue_by_region_period",
        "report_views",
        "month_end_stock_value",
        "negative_stock_spells",
        "revenue_rollup",
        "missed_weekly_deliveries",
        "warehouse_integrity_audit",
    ],
)
def test_reports_avoid_python_udfs_cross_joins_and_forced_broadcasts(
    spark, small_dir, explain, name
):
    assert not re.search(
        "Python|InArrow|Cartesian|Broadcast", explain(JOBS[name](spark, small_dir))
    )


def test_scans_prune_columns_and_push_down_date_filters(spark, small_dir, explain):
    plan = explain(JOBS["stock_as_of"](spark, small_dir))
    assert (
        "LessThanOrEqual(order_date,2024-06-28)" in plan
        and "LessThanOrEqual(production_date,2024-06-28)" in plan
    )
    assert "unit_price" not in plan and "order_no" not in plan
    for name in ("quantity_by_region_period", "revenue_by_region_period"):
        assert "GreaterThanOrEqual(order_date,2024-10-01)" in explain(
            JOBS[name](spark, small_dir)
        )


def test_key_range_filters_are_pushed_down_to_scan(spark, tmp_path, explain):
    spark.range(10_000).write.parquet(path := str(tmp_path / "history"))
    df = filter_by_key_ranges(
        spark.read.parquet(path), spark.range(5, 10_000, 4000), "id"
    )
    assert "LessThanOrEqual(id,4005)" in explain(df) and sorted(
        row.id for row in df.collect()
    ) == [5, 4005, 8005]


def test_parsing_and_value_checks_do_not_shuffle(spark, small_dir, explain):
    files_df, feed_df = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("inbox_files", "order_feed")
    )
    for df in (
        validate_files(files_df),
        list_violations(feed_df, ORDER_FEED, FEED_SORT_COLUMNS, RUN_DATE),
    ):
        assert not re.search("Exchange|Python", explain(df))


def test_cast_columns_codegen_methods_stay_small(spark, small_dir, explain):
    typed_df = cast_columns(
        spark.read.parquet(f"{small_dir}/order_feed.parquet"), ORDER_FEED
    )
    assert (
        0
        < max(
            map(
                int,
                re.findall(r"maxMethodCodeSize:(\d+)", explain(typed_df, "codegen")),
            )
        )
        < 4000
    )


def test_top_products_apply_window_group_limit_before_shuffle(
    spark, small_dir, explain
):
    assert re.search(
        "WindowGroupLimit.*Partial",
        explain(JOBS["top_products_by_region"](spark, small_dir), "simple"),
    )


@pytest.mark.parametrize(
    "annotate",
    [
        lambda df: flag_matches(df, df, ["key"], "note"),
        lambda df: point_to_first(df, ["key"], ["id"], "note"),
    ],
    ids=["flag_matches", "point_to_first"],
)
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, explain, annotate
):
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 > 0, -1, id)")
    )
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        result_df = (
            annotate(df).groupBy("key").agg(F.count("*"), F.max("note"), F.sum("id"))
        )
        assert sum(row[1] for row in result_df.collect()) == 60_000
    assert "skew=true" in explain(result_df, "simple")
