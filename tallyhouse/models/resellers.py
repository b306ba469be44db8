"""Reseller segmentation and churn prediction."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import as_date
from tallyhouse.models.clustering import assign_clusters
from tallyhouse.reports.regions import line_totals
from tallyhouse.storage.scratch import materialize
from tallyhouse.warehouse.tables import Tables


def segment_resellers(tables: Tables, num_segments: int) -> DataFrame:
    """Cluster resellers by ordering behaviour.

    The features are order count, lines per order and units per line, log-transformed and standardised. Only
    lines with a positive quantity are included.
    """
    orders = F.col("order_count")
    lines = F.col("line_count")
    units = F.col("ordered")
    reseller_totals = materialize(
        line_totals(tables["order_lines"].filter(F.col("quantity") > 0))
        .join(tables["orders"], "order_key")
        .groupBy("reseller_id")
        .agg(
            F.count("*").alias("order_count"),
            F.sum(lines).alias("line_count"),
            F.sum(units).alias("ordered"),
        )
    )
    features = [F.log1p(orders), F.log1p(lines / orders), F.log1p(units / lines)]
    moments = reseller_totals.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    scaled = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, moments)
    ]
    features_df = reseller_totals.withColumn("features", F.array(*scaled))
    return assign_clusters(
        features_df, "reseller_id", "features", num_segments, "segment"
    )


def predict_churn(
    orders: DataFrame, as_of: date | str, horizon_days: int, periods: int = 3
) -> DataFrame:
    """Predict the probability of no order in the ``horizon_days`` from ``as_of``, per reseller with earlier orders.

    Trains a logistic regression on the last ``periods`` horizons before ``as_of``, whose outcomes are known, giving
    at most that many labelled rows per reseller. If the training set is empty or has only one class, every reseller
    gets the Laplace-smoothed historical churn rate.
    """
    as_of = as_date(as_of)
    snapshots = materialize(
        _build_feature_snapshots(
            orders.filter(F.col("order_date") < as_of), as_of, horizon_days, periods
        )
    )
    recency = F.datediff("day", "last_order_date")
    tenure = F.datediff("last_order_date", "first_order_date")
    # Add 30 days to the tenure so that a single order does not imply a rate of one order per day.
    daily_rate = F.col("order_count") / (tenure + 30)
    features = (
        recency,
        recency * daily_rate,
        horizon_days * daily_rate,
        "order_count",
        "recent_orders",
    )
    features_df = snapshots.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, features)))
    )
    train_df = features_df.filter(F.col("day") < as_of)
    scoring_df = features_df.filter(F.col("day") == as_of)

    churn_count, train_count = train_df.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()
    if 0 < churn_count < train_count:
        scoring_df = (
            LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4)
            .fit(train_df)
            .transform(scoring_df)
        )
        probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    else:
        probability = F.lit((churn_count + 1) / (train_count + 2))
    return scoring_df.select(
        "reseller_id",
        "order_count",
        "last_order_date",
        probability.alias("churn_probability"),
    )


def _build_feature_snapshots(
    orders: DataFrame, as_of: date, horizon_days: int, periods: int
) -> DataFrame:
    """Build point-in-time features and churn labels per reseller, at ``as_of`` and ``periods`` earlier dates."""
    snapshot_dates = [
        F.lit(as_of - timedelta(horizon_days * lag)) for lag in range(periods + 1)
    ]
    day_offset = F.datediff("order_date", "day")
    prior_order_date = F.when(day_offset < 0, F.col("order_date"))
    count = F.col("count")
    return (
        orders.groupBy("reseller_id", "order_date")
        .count()
        .withColumn("day", F.explode(F.array(*snapshot_dates)))
        .groupBy("reseller_id", "day")
        .agg(
            F.sum(F.when(day_offset < 0, count)).alias("order_count"),
            F.sum(
                F.when(day_offset.between(-horizon_days, -1), count).otherwise(0)
            ).alias("recent_orders"),
            F.min(prior_order_date).alias("first_order_date"),
            F.max(prior_order_date).alias("last_order_date"),
            (~F.bool_or(day_offset.between(0, horizon_days - 1)))
            .cast("double")
            .alias("label"),
        )
        .filter(F.isnotnull("order_count"))
    )
