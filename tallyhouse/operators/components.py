"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in the path length, the edge count never grows, and a node's neighbours are only ever
aggregated to their minimum, so neither long paths nor giant components produce an oversized task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookups import skew_join
from tallyhouse.storage.scratch import materialize


def group_by_shared_keys(df: DataFrame, node_col: str, key: str) -> DataFrame:
    """Group the values of ``node_col`` that are transitively connected by a shared non-null ``key``.

    Returns ``node_col``, ``group`` (the component's smallest node) and ``group_size`` for components of two or more.
    Each node is linked only to the smallest node with the same key, so a hot key causes no all-pairs explosion.
    """
    keyed_df = df.filter(F.isnotnull(key))
    hubs = (
        keyed_df.groupBy(key)
        .agg(F.min(node_col).alias("low"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    edges = skew_join(keyed_df, hubs, [key]).select(
        F.col(node_col).alias("high"), "low"
    )
    stars = contract_to_stars(edges.filter(F.col("high") != F.col("low")).distinct())
    component_sizes = stars.groupBy("low").agg((F.count("*") + 1).alias("group_size"))
    members = skew_join(stars, component_sizes, ["low"]).unionByName(
        component_sizes.withColumn("high", F.col("low"))
    )
    return members.select(
        F.col("high").alias(node_col), F.col("low").alias("group"), "group_size"
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire distinct ``high`` to ``low`` edges until each points to its component's smallest node."""
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_join(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to its minimum neighbour."""
    edges = skew_join(edges, _min_neighbours(edges), ["high"])
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges.select(new_high.alias("high"), F.col("lowest").alias("low")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points_down").alias("points_down"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("points_down") == 1) & (F.col("edges") > 1)).isEmpty()
