"""Product recommendations for resellers, using collaborative filtering.

ALS matrix factorisation learns latent factors per reseller, which k-means then clusters. Each cluster shares
one ranking of all products. If a reseller has ordered n products, its top k new products must be within the
first n + k ranks, so they are found exactly without scoring every reseller-product pair.
"""

from datetime import date

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import as_date
from tallyhouse.models.clustering import SEED, assign_clusters, get_block_count
from tallyhouse.operators.ordered import add_row_numbers
from tallyhouse.storage.scratch import materialize
from tallyhouse.warehouse.tables import Tables

# Weight of global popularity relative to the cluster's score. Acts as a fallback where the cluster has no signal.
_OVERALL_WEIGHT = 0.05


def recommend_products(
    tables: Tables, cutoff_date: date | str, top_k: int, num_clusters: int = 12
) -> DataFrame:
    """Return the ``top_k`` products per reseller among those that only others ordered before ``cutoff_date``."""
    interactions = materialize(
        tables["order_lines"]
        .join(
            tables["orders"].filter(F.col("order_date") < as_date(cutoff_date)),
            "order_key",
        )
        .groupBy("reseller_id", "product_key")
        .agg(F.log1p(F.count("*")).alias("interest"))
        .join(tables["products"], "product_key")
        .select("reseller_id", "product_id", "interest")
    )
    if interactions.isEmpty():
        return interactions.select(
            "reseller_id", F.lit(1).alias("position"), "product_id"
        )

    assignments = materialize(_cluster_by_preference(interactions, num_clusters))
    rankings = _rank_products(
        interactions.join(assignments, "reseller_id"), num_clusters
    )
    rank_window = Window.partitionBy("reseller_id").orderBy("rank")
    return (
        assignments.withColumn(
            "rank", F.explode(F.sequence(F.lit(1), F.col("products") + top_k))
        )
        .join(rankings, ["group", "rank"], "left")
        .join(interactions, ["reseller_id", "product_id"], "left_anti")
        .select(
            "reseller_id",
            F.row_number().over(rank_window).alias("position"),
            "product_id",
        )
        .filter((F.col("position") <= top_k) & F.isnotnull("product_id"))
    )


def _cluster_by_preference(interactions: DataFrame, num_clusters: int) -> DataFrame:
    """Return each reseller's cluster id (``group``) and distinct product count (``products``)."""
    # ALS requires 32-bit ids. Hash collisions are tolerable: the colliding ids just share latent factors.
    ratings = interactions.select(
        F.hash("reseller_id").alias("user"),
        F.hash("product_id").alias("item"),
        "interest",
    )
    als = ALS(
        ratingCol="interest",
        implicitPrefs=True,
        rank=8,
        maxIter=5,
        alpha=2.0,
        seed=SEED,
    )
    user_factors = (
        als.setNumBlocks(get_block_count(interactions.count())).fit(ratings).userFactors
    )

    l2_norm = F.sqrt(F.aggregate("features", F.lit(1e-12), lambda acc, x: acc + x * x))
    resellers = interactions.groupBy("reseller_id").agg(F.count("*").alias("products"))
    unit_vectors = resellers.join(
        user_factors, F.hash("reseller_id") == F.col("id")
    ).select(
        "reseller_id",
        "products",
        F.transform("features", lambda x: x / l2_norm).alias("direction"),
    )
    return assign_clusters(
        materialize(unit_vectors), "reseller_id", "direction", num_clusters, "group"
    )


def _rank_products(interactions: DataFrame, num_clusters: int) -> DataFrame:
    """Return the 1-based ``rank`` of every product within each ``group``."""
    interest = F.col("interest")
    scores = (
        F.sum(F.when(F.col("group") == cluster_id, interest).otherwise(0))
        for cluster_id in range(num_clusters)
    )
    scored = (
        interactions.groupBy("product_id")
        .agg(F.array(*scores).alias("scores"), F.sum(interest).alias("overall"))
        .select("product_id", "overall", F.posexplode("scores").alias("group", "score"))
        .select(
            "group",
            F.round(F.col("score") + _OVERALL_WEIGHT * F.col("overall"), 6).alias(
                "score"
            ),
            "product_id",
        )
    )
    numbered = add_row_numbers(
        scored, ["group", F.desc("score"), "product_id"], "number"
    )
    cluster_offset = F.col("group").cast("bigint") * (numbered.count() // num_clusters)
    return numbered.select(
        "group", (F.col("number") - cluster_offset).alias("rank"), "product_id"
    )
