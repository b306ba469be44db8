"""Anomaly scoring of incoming orders against each reseller's order history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import round_quantity
from tallyhouse.operators.lookups import broadcast_if_small, skew_join
from tallyhouse.storage.scratch import materialize
from tallyhouse.warehouse.tables import Tables

# Weight of the global prior, in orders. Shrinking towards it stabilises the estimates for short histories.
PRIOR_ORDERS = 5

# Standard deviation floor, so differences below about 5% are never anomalous, even for a very consistent reseller.
MIN_SPREAD = 0.05

# Down-weight negative deviations: unusually small or cheap orders carry less risk than large or expensive ones.
SHORTFALL_WEIGHT = 0.25

_FEATURES = ("lines", "units", "highest_markup", "lowest_markup")
_CENT = 0.01


def score_orders(lines: DataFrame, tables: Tables) -> DataFrame:
    """Return an anomaly ``score`` and ``main_reason`` per order number and reseller in the typed ``lines``.

    Each order has four log-scaled features: line count, total units, and the maximum and minimum ratio of line
    price to product cost. The score is the largest weighted absolute z-score of any feature against the reseller's
    history; scores above about 3 warrant review. New resellers are scored against the global statistics, and
    products with an unknown cost have a null markup.
    """
    past_orders = _extract_order_features(
        _with_cost(tables["order_lines"], tables, "product_key"), "order_key"
    )
    history = materialize(
        past_orders.join(tables["orders"], "order_key").select("reseller_id", "traits")
    )
    reseller_stats = history.groupBy("reseller_id").agg(
        F.count("*").alias("history_orders"), *map(_moments, _FEATURES)
    )
    global_stats = history.agg(*map(_moments, _FEATURES)).first()

    def score_feature(trait: str) -> Column:
        sample = F.col(f"usual_{trait}")
        prior = global_stats[f"usual_{trait}"]
        weight = F.col("history_orders") / (F.col("history_orders") + PRIOR_ORDERS)
        mean, variance = (
            weight * F.zeroifnull(sample[stat]) + (1 - weight) * (prior[stat] or 0)
            for stat in ("mean", "variance")
        )
        z_score = (F.col("traits")[trait] - mean) / F.greatest(
            F.sqrt(variance), F.lit(MIN_SPREAD)
        )
        weighted_score = F.greatest(z_score, -SHORTFALL_WEIGHT * z_score)
        precedence = F.lit(-_FEATURES.index(trait)).alias("precedence")
        return F.struct(
            F.round(weighted_score, 4).alias("score"),
            precedence,
            F.lit(trait).alias("main_reason"),
        )

    incoming = _with_cost(
        lines.withColumn("quantity", round_quantity(F.col("quantity"))),
        tables,
        "product_id",
    )
    return (
        skew_join(
            _extract_order_features(incoming, "order_no", "reseller_id"),
            reseller_stats,
            ["reseller_id"],
            "left",
        )
        .fillna(0, ["history_orders"])
        .withColumn("worst", F.greatest(*map(score_feature, _FEATURES)))
        .select(
            "order_no",
            "reseller_id",
            "line_count",
            "ordered",
            "history_orders",
            "worst.*",
        )
        .drop("precedence")
    )


def _with_cost(lines: DataFrame, tables: Tables, join_key: str) -> DataFrame:
    """Add ``unit_cost`` to the lines, broadcasting the products table if it is small.

    A shuffle join on product would also scatter each order's lines across partitions, preventing local aggregation.
    """
    return lines.join(
        broadcast_if_small(tables["products"].select(join_key, "unit_cost")),
        join_key,
        "left",
    )


def _extract_order_features(lines: DataFrame, *keys: str) -> DataFrame:
    """Aggregate lines into each order's ``line_count``, total units (``ordered``) and feature struct (``traits``)."""
    markup = F.when(
        F.col("unit_cost") > 0,
        F.log(F.greatest("unit_price", F.lit(_CENT)) / F.col("unit_cost")),
    )
    line_count = F.count("*")
    units = F.sum("quantity")
    features = (
        F.log1p(line_count),
        F.log1p(F.greatest(units, F.lit(0))),
        F.max(markup),
        F.min(markup),
    )
    return lines.groupBy(*keys).agg(
        line_count.alias("line_count"),
        units.alias("ordered"),
        F.struct(
            *(
                value.alias(name)
                for name, value in zip(_FEATURES, features, strict=True)
            )
        ).alias("traits"),
    )


def _moments(trait: str) -> Column:
    value = F.col("traits")[trait]
    return F.struct(
        F.avg(value).alias("mean"), F.var_pop(value).alias("variance")
    ).alias(f"usual_{trait}")
