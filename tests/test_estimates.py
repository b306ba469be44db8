"""Check that approximate results match exact results within their stated tolerances."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.estimates import jobs
from tallyhouse.estimates.bloom import BloomTable
from tallyhouse.estimates.feed import find_hot_keys
from tallyhouse.plain_sql import load_statement
from tallyhouse.specs import ORDER_FEED
from tests.support import as_tuples, query_duckdb, make_df, rows_of


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def roughly(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_order_counts(spark, data_dir):
    exact_sql = f"""
        SELECT coalesce(region_id::VARCHAR, 'all'), coalesce(month, 'all'),
               count(DISTINCT order_no), count(DISTINCT reseller_id)
        FROM (SELECT *, strftime(order_date, '%Y-%m') AS month FROM ({load_statement("regional_lines")}))
        GROUP BY CUBE (region_id, month)
    """
    expected = [
        (*row[:2], *map(roughly, row[2:]))
        for row in rows_of(query_duckdb(data_dir, exact_sql))
    ]
    assert rows_of(jobs.approx_order_counts(spark, data_dir)) == expected


def test_order_value_quantiles(spark, data_dir):
    exact_sql = f"""
        SELECT region_id, list(value ORDER BY value)
        FROM (SELECT region_id, sum(amount) AS value FROM ({load_statement("regional_lines")}) GROUP BY region_id, order_key)
        GROUP BY region_id
    """
    estimated = rows_of(jobs.approx_order_value_quantiles(spark, data_dir))
    expected = rows_of(query_duckdb(data_dir, exact_sql))
    for (region, count, *estimates), (expected_region, values) in zip(
        estimated, expected, strict=True
    ):
        assert (region, count) == (
            expected_region,
            len(values),
        ) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count) + 1
            assert (
                values[max(min_rank, 1) - 1]
                <= estimate
                <= values[min(max_rank, count) - 1]
            )


def test_feed_profile(spark, data_dir):
    exact_sql = " UNION ALL ".join(
        f"""SELECT date_trunc('month', delivered_at)::DATE, '{name}', count(*), count(*) - count({name}),
                   max(length({name})), count(DISTINCT {name}) FROM order_feed GROUP BY 1"""
        for name in ORDER_FEED.columns
    )
    expected = [
        (*row[:-1], roughly(row[-1]))
        for row in rows_of(query_duckdb(data_dir, exact_sql))
    ]
    assert rows_of(jobs.approx_feed_profile(spark, data_dir)) == expected


def test_feed_hot_keys(spark, data_dir):
    ids = as_tuples(
        query_duckdb(
            data_dir,
            f"SELECT reseller_id, product_id FROM ({load_statement('typed_order_feed')})",
        )
    )
    counts = Counter(
        key
        for row in ids
        for key in zip(("reseller_id", "product_id"), row)
        if key[1] is not None
    )
    hot_keys = {
        (name, value): count
        for name, value, count in rows_of(jobs.approx_feed_hot_keys(spark, data_dir))
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * len(ids)
    } <= hot_keys.keys()
    for key, estimate in hot_keys.items():
        assert counts[key] >= 0.005 * len(ids) and abs(
            estimate - counts[key]
        ) <= 0.0025 * len(ids)


def test_hot_keys_are_detected_when_long_tail_overflows_sketch(spark):
    values = [
        *[2**62 + 1] * 30_000,
        *[-4] * 1000,
        *[5] * 400,
        *[None] * 600,
        *range(100, 68_100),
    ]
    random.Random(6).shuffle(values)
    df = make_df(spark, [(value,) for value in values], "id bigint").coalesce(2)
    (_, borderline_key, borderline_count), (_, hot_key, hot_count) = rows_of(
        find_hot_keys(df, ["id"], 0.01)
    )
    assert (
        (borderline_key, hot_key) == (-4, 2**62 + 1)
        and 900 <= borderline_count < 1000
        and 29_900 <= hot_count < 30_000
    )


def test_loaded_order_screen(spark, data_dir):
    exact_sql = f"""
        SELECT DISTINCT order_no, order_no IN (SELECT order_no FROM wh_orders)
        FROM ({load_statement("typed_order_feed")}) WHERE order_no IS NOT NULL
    """
    is_loaded = dict(rows_of(query_duckdb(data_dir, exact_sql)))
    actual = rows_of(jobs.approx_loaded_order_screen(spark, data_dir))
    assert [order_no for order_no, _ in actual] == list(is_loaded)
    assert all(maybe_loaded for order_no, maybe_loaded in actual if is_loaded[order_no])
    new_order_flags = [
        maybe_loaded for order_no, maybe_loaded in actual if not is_loaded[order_no]
    ]
    assert sum(new_order_flags) <= 0.02 * len(new_order_flags) + 5


def test_full_bloom_filter_stays_small_and_accurate(spark, tmp_path):
    count = 1_500_000
    bloom = BloomTable(spark, str(tmp_path))
    keys_df = spark.range(2 * count).withColumn(
        "number", F.format_string("po/%d", "id")
    )
    bloom.build(keys_df.filter(F.col("id") < count), "number")
    rates_df = (
        bloom.screen(keys_df, "number", "maybe")
        .groupBy(F.col("id") < count)
        .agg(F.avg(F.col("maybe").cast("int")))
    )
    (_, false_positive_rate), (_, true_positive_rate) = rows_of(rates_df)
    assert true_positive_rate == 1 and 0 < false_positive_rate < 0.01
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*") if file.is_file())
        < 4 * count
    )
