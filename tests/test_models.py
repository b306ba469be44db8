"""Check that each model beats its naive baseline on held-out orders, without data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.models import jobs
from tallyhouse.models.demand import forecast_demand
from tallyhouse.models.header_guessing import suggest_columns
from tallyhouse.models.recommendations import recommend_products
from tallyhouse.models.resellers import predict_churn, segment_resellers
from tallyhouse.models.unusual_orders import score_orders
from tallyhouse.plain_sql import load_statement
from tallyhouse.warehouse.tables import Tables
from tallyhouse.workspace import INBOX_SCHEMA, Workspace
from tests.support import (
    as_tuples,
    query_duckdb,
    assert_same_rows,
    make_df,
    rows_of,
    make_tables,
)

ORDER_LINES_JOIN = "wh_order_lines JOIN wh_orders USING (order_key) JOIN wh_products USING (product_key)"


def exclude_orders_since(spark, data_dir, cutoff_date):
    tables = Workspace(spark, data_dir).tables
    train_orders_df = tables["orders"].where(F.col("order_date") < cutoff_date)
    return Tables(
        spark, lambda name: train_orders_df if name == "orders" else tables[name]
    )


def test_forecast_beats_last_week_baseline(spark, medium_dir):
    week_start_sql = "date_trunc('week', order_date)::DATE::VARCHAR"
    weekly_sql = f"SELECT product_id, {week_start_sql}, sum(quantity)::INT FROM {ORDER_LINES_JOIN} GROUP BY ALL"
    actual = Counter(
        {
            (product, week): units
            for product, week, units in as_tuples(query_duckdb(medium_dir, weekly_sql))
        }
    )
    forecasts = jobs.demand_forecast(spark, medium_dir).toArrow()
    comparisons = [
        (units, actual[p, str(week)], actual[p, "2024-11-25"])
        for p, week, units in as_tuples(forecasts)
    ]
    predicted, observed, baseline = np.array(comparisons).T
    assert (
        len(predicted) == 4 * len(query_duckdb(medium_dir, "FROM wh_products"))
        and predicted.min() >= 0
    )
    assert np.abs(predicted - observed).sum() < 0.85 * np.abs(baseline - observed).sum()
    assert 0.7 < predicted.sum() / observed.sum() < 1.4
    assert_same_rows(
        forecast_demand(
            exclude_orders_since(spark, medium_dir, "2024-12-02"), "2024-12-02", 4
        ),
        forecasts,
    )


def test_churn_model_beats_base_rate(spark, medium_dir):
    retained_sql = "SELECT DISTINCT reseller_id FROM wh_orders WHERE order_date BETWEEN '2024-09-30' AND '2024-12-29'"
    predictions = jobs.reseller_churn(spark, medium_dir).toArrow()
    probabilities = predictions["churn_probability"].to_numpy()
    churned = ~np.isin(
        predictions["reseller_id"],
        query_duckdb(medium_dir, retained_sql)["reseller_id"],
    )
    assert (
        np.sign(probabilities[churned, None] - probabilities[None, ~churned]).mean() + 1
    ) / 2 >= 0.85
    assert np.mean((probabilities - churned) ** 2) <= 0.75 * churned.var()
    train_orders_df = exclude_orders_since(spark, medium_dir, "2024-09-30")["orders"]
    assert_same_rows(predict_churn(train_orders_df, "2024-09-30", 91), predictions)


def test_churn_uses_default_probability_without_training_data(spark):
    orders_df = make_tables(spark, orders=[(1, "a", "2024-09-29", 7)])["orders"]
    assert [row[-1] for row in rows_of(predict_churn(orders_df, "2024-09-30", 91))] == [
        0.5
    ]


def test_segments_explain_half_of_the_variance(spark, medium_dir):
    _, orders, lines, units, segment = np.array(
        as_tuples(jobs.reseller_segments(spark, medium_dir))
    ).T
    features = np.log1p([orders, lines / orders, units / lines]).T
    features = (features - features.mean(0)) / features.std(0)
    assert set(segment) == {0, 1, 2, 3}
    inertia = sum(
        ((features[segment == n] - features[segment == n].mean(0)) ** 2).sum()
        for n in range(4)
    )
    assert inertia <= (features**2).sum() / 2


def test_identical_resellers_share_one_segment(spark):
    tables = make_tables(
        spark,
        orders=[(n, "a", "2024-01-01", n) for n in range(4)],
        order_lines=[(n, n, 1, 5 if n else 0, "1") for n in range(4)],
    )
    assert rows_of(segment_resellers(tables, 4)) == [(n, 1, 1, 5, 0) for n in (1, 2, 3)]


def test_recommendations_beat_popularity_baseline(spark, medium_dir):
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(list)
    purchases_sql = f"SELECT reseller_id, product_id, order_date < '2024-07-01' FROM {ORDER_LINES_JOIN}"
    for reseller, product, is_history in as_tuples(
        query_duckdb(medium_dir, purchases_sql)
    ):
        (history if is_history else holdout)[reseller].add(product)
    for reseller, rank, product in rows_of(
        jobs.product_recommendations(spark, medium_dir)
    ):
        recommended[reseller].append(product)
        assert rank == len(recommended[reseller])

    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for reseller, purchased in history.items():
        candidates = [
            product for product in popular_products if product not in purchased
        ]
        assert (
            len(set(recommended[reseller]) & set(candidates))
            == len(recommended[reseller])
            == min(10, len(candidates))
        )
        hits += len(holdout[reseller].intersection(recommended[reseller]))
        baseline_hits += len(holdout[reseller].intersection(candidates[:10]))
    assert hits > 1.1 * baseline_hits


def test_recommendations_are_limited_to_available_candidates_and_ignore_future_orders(
    spark,
):
    tables = make_tables(
        spark,
        products=[(key, 2**40 + key, "p", "1") for key in range(4)],
        orders=[
            (1, "a", "2024-01-01", -1),
            (2, "b", "2024-01-01", 2**50),
            (3, "c", "2024-07-01", 3),
        ],
        order_lines=[
            (1, 1, 0, 0, "1"),
            (2, 1, 1, 0, "1"),
            (3, 1, 2, 0, "1"),
            (4, 2, 1, 0, "1"),
            (5, 3, 3, 0, "1"),
        ],
    )
    assert rows_of(recommend_products(tables, "2024-07-01", 10)) == [
        (2**50, 1, 2**40),
        (2**50, 2, 2**40 + 2),
    ]


def test_renamed_headers_are_recognised_from_their_values(spark, medium_dir):
    column_map = {
        "num_cmd": "order_no",
        "date": "order_date",
        "id_revendeur": "reseller_id",
        "id_pdt": "product_id",
        "quantite": "quantity",
        "prix_unitaire": "unit_price",
    }
    files = as_tuples(query_duckdb(medium_dir, "FROM inbox_files ORDER BY file_name"))
    for index, (name, delivered_at, content) in enumerate(files):
        alias = list(column_map)[index % len(column_map)].encode()
        header, line_end, body = content.partition(b"\n")
        fields = (
            b"my_" + field if field.strip() == alias else field
            for field in header.split(b",")
        )
        files[index] = (name, delivered_at, b",".join(fields) + line_end + body)
    suggestions = dict(
        rows_of(
            suggest_columns(make_df(spark, files, INBOX_SCHEMA)).select(
                "header", "suggested_column"
            )
        )
    )
    assert {alias: suggestions[f"my_{alias}"] for alias in column_map} == column_map
    assert suggestions["note_de_livraison"] is None


def test_injected_anomalies_get_the_highest_scores(spark):
    tables = make_tables(
        spark,
        products=[(1, 10, "p", "10")],
        orders=[(n, f"n{n}", "2024-01-01", 1 + n % 2) for n in range(400)],
        order_lines=[
            (n, n, 1, (4 + n % 3) * (40 if n % 2 else 1), str(12 + n % 5))
            for n in range(400)
        ],
    )
    incoming_orders = [
        ("usual", 1, "5", "14"),
        ("bulk", 1, "200", "14"),
        ("usual bulk", 2, "200", "14"),
        ("typo", 1, "5", "1400"),
        ("newcomer", 3, "9", "13"),
    ]
    schema = "order_no string, reseller_id bigint, quantity decimal(18,4), unit_price decimal(18,4)"
    scored_df = score_orders(
        make_df(spark, incoming_orders, schema).withColumn("product_id", F.lit(10)),
        tables,
    )
    assert scored_df.count() == 5
    flagged_df = scored_df.where("score > 3").select("order_no", "main_reason")
    assert rows_of(flagged_df) == [("bulk", "units"), ("typo", "highest_markup")]


def test_scores_cover_all_valid_order_lines_and_rank_anomalies_first(spark, medium_dir):
    expected = f"""
        WITH past AS (
            SELECT reseller_id, count(DISTINCT order_key) AS headers, sum(quantity) / headers AS usual
            FROM wh_order_lines JOIN wh_orders USING (order_key) GROUP BY reseller_id
        )
        SELECT order_no, reseller_id, count(*) AS line_count, sum(units)::BIGINT AS ordered,
               coalesce(any_value(headers), 0) AS history_orders, ordered > 5 * any_value(usual) AS oversized,
               coalesce(bool_or(unit_cost > 0 AND unit_price > 20 * unit_cost), false) AS mispriced
        FROM ({load_statement("kept_lines")}) LEFT JOIN past USING (reseller_id) LEFT JOIN wh_products USING (product_id)
        GROUP BY order_no, reseller_id
    """
    expected = query_duckdb(medium_dir, expected)
    scored = jobs.unusual_order_scores(spark, medium_dir).toArrow()
    assert_same_rows(
        scored.drop_columns("score"), expected.drop_columns(["oversized", "mispriced"])
    )
    orders_pdf = (
        scored.to_pandas()
        .merge(expected.to_pandas())
        .query("history_orders >= 20")
        .astype({"oversized": bool})
    )
    normal_scores = orders_pdf.query("not oversized and not mispriced").score.to_numpy()
    for anomaly_type in ("oversized", "mispriced"):
        assert (
            orders_pdf.query(anomaly_type).score.to_numpy()[:, None] > normal_scores
        ).mean() >= 0.97


@pytest.mark.parametrize(
    "job", [jobs.unusual_order_scores, jobs.unknown_header_suggestions]
)
def test_incoming_data_checks_handle_edge_cases(spark, odd_dir, job):
    result = job(spark, odd_dir).drop("suggested_column").toArrow()
    assert result.num_rows > 0 and not any(
        column.null_count for column in result.columns
    )
