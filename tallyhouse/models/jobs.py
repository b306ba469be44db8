"""Modelling jobs that run on the order history and inbox of a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.demand import fit_elasticities, forecast_demand
from tallyhouse.models.header_guessing import suggest_columns
from tallyhouse.models.recommendations import recommend_products
from tallyhouse.models.resellers import predict_churn, segment_resellers
from tallyhouse.models.unusual_orders import score_orders
from tallyhouse.quality.validation import filter_valid_rows
from tallyhouse.workspace import RUN_DATE, Workspace


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_week: date | str = date(2024, 12, 2),
    weeks: int = 4,
) -> DataFrame:
    """Forecast weekly demand per product for ``weeks`` weeks starting at ``first_week``."""
    return forecast_demand(Workspace(spark, data_dir).tables, first_week, weeks)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity from order line quantities and prices."""
    return fit_elasticities(Workspace(spark, data_dir).tables)


def reseller_segments(
    spark: SparkSession, data_dir: str, segments: int = 4
) -> DataFrame:
    """Cluster resellers by order count, lines per order and units per line."""
    return segment_resellers(Workspace(spark, data_dir).tables, segments)


def reseller_churn(
    spark: SparkSession,
    data_dir: str,
    day: date | str = date(2024, 9, 30),
    horizon_days: int = 91,
    periods: int = 3,
) -> DataFrame:
    """Predict reseller churn in the ``horizon_days`` from ``day``, training on the previous ``periods`` horizons."""
    return predict_churn(
        Workspace(spark, data_dir).tables["orders"], day, horizon_days, periods
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff_date: date | str = date(2024, 7, 1),
    top_k: int = 10,
) -> DataFrame:
    """Recommend products each reseller has not ordered yet, training on orders before ``cutoff_date``."""
    return recommend_products(Workspace(spark, data_dir).tables, cutoff_date, top_k)


def unknown_header_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest which feed column each unknown header maps to, so that rejected files can be recovered."""
    return suggest_columns(Workspace(spark, data_dir).inbox_files())


def unusual_order_scores(
    spark: SparkSession, data_dir: str, run_date: date | str = RUN_DATE
) -> DataFrame:
    """Compute an anomaly score for each valid incoming order against its reseller's history, before loading."""
    workspace = Workspace(spark, data_dir, run_date=run_date)
    return score_orders(
        filter_valid_rows(workspace.judged_feed()), workspace.tables
    ).drop("main_reason")
