"""Demand forecasting and price elasticity per product."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import as_date
from tallyhouse.storage.scratch import materialize
from tallyhouse.warehouse.tables import Tables

# Candidate half-lives for the backtest, in weeks.
HALF_LIVES = (2, 4, 8, 13, 26, 52)
BACK_TESTS = 3


def forecast_demand(
    tables: Tables, first_week: date | str, horizon_weeks: int
) -> DataFrame:
    """Forecast each product's weekly demand from ``first_week`` (a Monday), using only earlier orders.

    Weekly demand is too noisy to fit a model per product, so the forecast is the exponentially weighted mean
    since the product's first order. All products share one half-life, chosen to minimise the absolute error
    over the last ``BACK_TESTS`` periods of ``horizon_weeks`` weeks.
    """
    first_week = as_date(first_week)
    if first_week.weekday():
        raise ValueError(f"{first_week} is not a Monday")
    weeks_ago = F.floor((F.datediff(F.lit(first_week), "order_date") - 1) / 7)
    weekly_demand = materialize(
        tables["order_lines"]
        .join(tables["orders"].filter(F.col("order_date") < first_week), "order_key")
        .groupBy("product_key", weeks_ago.alias("age"))
        .agg(F.sum("quantity").alias("demand"))
    )
    level = _smoothed_demand(_select_half_life(weekly_demand, horizon_weeks))
    forecasts = weekly_demand.groupBy("product_key").agg(
        F.round(level, 6).alias("forecast")
    )
    week_starts = F.array(
        *(
            F.lit(first_week + timedelta(weeks=offset))
            for offset in range(horizon_weeks)
        )
    )
    return (
        tables["products"]
        .join(forecasts, "product_key", "left")
        .select(
            "product_id",
            F.explode(week_starts).alias("week_start"),
            F.zeroifnull("forecast").alias("forecast"),
        )
    )


def fit_elasticities(
    tables: Tables, min_lines: int = 30, cost_factor: int = 3
) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price per product; the slope is the ``elasticity``.

    Prices more than ``cost_factor`` times above or below cost are excluded as data entry errors. A product
    needs at least ``min_lines`` order lines and a price range of at least 1%.
    """
    price = F.col("unit_price")
    cost = F.col("unit_cost")
    log_quantity = F.log("quantity")
    log_price = F.log(price)
    return (
        tables["order_lines"]
        .filter((F.col("quantity") > 0) & (price > 0))
        .join(tables["products"], "product_key")
        .filter((cost_factor * price >= cost) & (price <= cost_factor * cost))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("line_count"),
            F.regr_slope(log_quantity, log_price).alias("elasticity"),
            F.regr_intercept(log_quantity, log_price).alias("intercept"),
            (F.max(price) >= F.min(price) * Decimal("1.01")).alias("prices_vary"),
        )
        .filter((F.col("line_count") >= min_lines) & F.col("prices_vary"))
        .drop("prices_vary")
    )


def _smoothed_demand(half_life: int) -> Column:
    """Return the exponentially weighted mean ``demand`` over weeks with ``age >= 0``. Missing weeks count as 0."""
    decay = 0.5 ** (1 / half_life)
    age = F.when(F.col("age") >= 0, F.col("age"))
    total_weight = (1 - F.pow(decay, F.max(age) + 1)) / (1 - decay)
    return F.greatest(
        F.sum(F.col("demand") * F.pow(decay, age)) / total_weight, F.lit(0.0)
    )


def _select_half_life(weekly_demand: DataFrame, horizon_weeks: int) -> int:
    """Select the half-life by rolling-origin backtesting. In each fold, the holdout weeks have negative ages."""
    origins = F.explode(
        F.lit([horizon_weeks * fold for fold in range(1, BACK_TESTS + 1)])
    )
    actuals = (
        F.sum(F.when(F.col("age") == age, F.col("demand")).otherwise(0))
        for age in range(-horizon_weeks, 0)
    )
    backtests = (
        weekly_demand.withColumn("origin", origins)
        .withColumn("age", F.col("age") - F.col("origin"))
        .filter(F.col("age") >= -horizon_weeks)
        .groupBy("product_key", "origin")
        .agg(
            F.array(*actuals).alias("actual"),
            F.map_from_arrays(
                F.lit(list(HALF_LIVES)), F.array(*map(_smoothed_demand, HALF_LIVES))
            ).alias("levels"),
        )
    )
    errors = (
        backtests.select(F.explode("actual").alias("demand"), "levels")
        .select("demand", F.explode("levels").alias("half_life", "level"))
        .groupBy("half_life")
        .agg(F.sum(F.abs(F.col("demand") - F.col("level"))).alias("error"))
    )
    best = errors.orderBy("error", F.desc("half_life")).first()
    return best.half_life if best else HALF_LIVES[-1]
