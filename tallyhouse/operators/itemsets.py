"""Exact frequent itemset mining. Input is distinct rows of ``basket`` and ``item``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.lookups import skew_join
from tallyhouse.operators.ordered import add_row_numbers
from tallyhouse.operators.sets import union_by_name
from tallyhouse.storage.scratch import materialize


def find_frequent_pairs(
    items: DataFrame, min_count: int, block_size: int = 256
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_count`` ``baskets``.

    Infrequent items are pruned first. Each remaining item is then held out of its ``min_count - 1`` largest
    baskets with more than ``block_size`` items. Every frequent pair is still generated as a candidate from the
    smallest basket containing it, and the held-out baskets are only probed for candidates that could reach the
    threshold. Very large baskets therefore generate no pairs unless there are enough of them to make one frequent.
    """
    frequent_items = items.groupBy("item").count().filter(F.col("count") >= min_count)
    items = skew_join(items, frequent_items, ["item"], "left_semi")
    with_sizes = materialize(
        skew_join(
            items, items.groupBy("basket").agg(F.count("*").alias("size")), ["basket"]
        )
    )
    large_baskets = with_sizes.filter(F.col("size") > block_size)
    if large_baskets.isEmpty():
        return _count_pairs(
            _pairs_within_blocks(_split_baskets(with_sizes, block_size))
        ).filter(F.col("baskets") >= min_count)

    size_window = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    ranked = large_baskets.withColumn("rank", F.row_number().over(size_window))
    held_out = materialize(ranked.filter(F.col("rank") < min_count))
    blocks = materialize(
        _split_baskets(
            with_sizes.join(held_out, ["basket", "item"], "left_anti"), block_size
        )
    )
    candidates = _count_pairs(
        _pairs_within_blocks(blocks).union(_pairs_across_blocks(blocks))
    )
    for side in "ab":
        candidates = skew_join(
            candidates,
            large_baskets.groupBy("item").count().toDF(f"item_{side}", side),
            [f"item_{side}"],
            "left",
        )
    may_be_frequent = (
        F.col("baskets") + F.least(F.zeroifnull("a"), F.zeroifnull("b")) >= min_count
    )
    candidates = materialize(candidates.filter(may_be_frequent).drop("a", "b"))
    by_pair = union_by_name(
        [candidates, _find_held_out_cooccurrences(candidates, held_out, large_baskets)]
    ).groupBy("item_a", "item_b")
    return by_pair.agg(F.sum("baskets").alias("baskets")).filter(
        F.col("baskets") >= min_count
    )


def find_frequent_itemsets(items: DataFrame, min_count: int) -> DataFrame:
    """Return all sorted sets of two or more ``items`` that occur in at least ``min_count`` ``baskets``.

    Items are ranked by their degree in the graph of frequent pairs. Itemsets start from those pairs and are only
    extended with higher-ranked items, so a best-seller ends many itemsets but starts none. Each array holds only
    one item's higher-ranked neighbours, so its length is at most sqrt(2 * frequent pairs) for any basket size.
    """
    pairs = materialize(
        find_frequent_pairs(items, min_count).select(
            F.array("item_a", "item_b").alias("items"), "baskets"
        )
    )
    degrees = pairs.select(F.explode("items").alias("item")).groupBy("item").count()
    ranks = materialize(add_row_numbers(degrees, ["count", "item"], "rank"))
    ranked_items = materialize(
        items.join(ranks, "item").select("basket", F.col("rank").alias("item"))
    )
    larger_itemsets = _grow_itemsets(
        ranked_items, _remap_items(pairs, ranks.select("item", "rank")), min_count
    )
    return pairs.unionByName(
        _remap_items(larger_itemsets, ranks.select("rank", "item"))
    )


def _grow_itemsets(items: DataFrame, pairs: DataFrame, min_count: int) -> DataFrame:
    """Find the frequent itemsets of three or more items, one itemset size per pass.

    Each row holds a frequent ``prefix`` and a basket's candidate extensions in ``rest``; identical rows are aggregated.
    """
    edges = pairs.select(
        F.col("items")[0].alias("first"), F.col("items")[1].alias("item")
    )
    basket_pairs = skew_join(items.toDF("basket", "first"), edges, ["first"]).join(
        items, items.columns, "left_semi"
    )
    pruned = basket_pairs.groupBy("basket", "first").agg(
        F.sort_array(F.collect_list("item")).alias("rest")
    )
    pruned = pruned.withColumns({"prefix": F.array("first"), "baskets": F.lit(1)})
    levels = []
    while not levels or not levels[-1].isEmpty():
        projected = materialize(
            _extend_prefixes(pruned)
            .groupBy("prefix", "rest")
            .agg(F.sum("baskets").alias("baskets"))
        )
        by_extension = projected.withColumn("item", F.explode("rest")).groupBy(
            "prefix", "item"
        )
        level = materialize(
            by_extension.agg(F.sum("baskets").alias("baskets")).filter(
                F.col("baskets") >= min_count
            )
        )
        levels.append(level)
        extensions = level.groupBy("prefix").agg(
            F.collect_list("item").alias("frequent")
        )
        pruned = skew_join(projected, extensions, ["prefix"]).withColumn(
            "rest", F.array_intersect("rest", "frequent")
        )
    return union_by_name(levels).select(
        F.array_append("prefix", F.col("item")).alias("items"), "baskets"
    )


def _remap_items(itemsets: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map the members of each itemset from the first column of ``mapping`` to its second."""
    members = itemsets.withColumn("old", F.explode("items")).join(
        mapping.toDF("old", "new"), "old"
    )
    remapped = members.groupBy("items", "baskets").agg(
        F.sort_array(F.collect_list("new")).alias("members")
    )
    return remapped.select(F.col("members").alias("items"), "baskets")


def _items_after(items_col: str, index_col: str) -> Column:
    return F.slice(items_col, F.col(index_col) + 2, F.size(items_col))


def _extend_prefixes(projected: DataFrame) -> DataFrame:
    """Extend the prefix with each item of ``rest``, keeping the items after it as the new ``rest``."""
    # With a non-outer posexplode, Spark would infer a filter that evaluates ``rest`` a second time.
    return (
        projected.select("*", F.posexplode_outer("rest").alias("index", "item"))
        .filter(F.col("index") + 1 < F.size("rest"))
        .select(
            F.concat("prefix", F.array("item")).alias("prefix"),
            _items_after("rest", "index").alias("rest"),
            "baskets",
        )
    )


def _split_baskets(with_sizes: DataFrame, block_size: int) -> DataFrame:
    """Hash each basket into sorted arrays of up to roughly ``block_size`` items; ``blocks`` is its block count."""
    num_blocks = F.ceil(F.col("size") / block_size)
    return with_sizes.groupBy(
        "basket",
        num_blocks.alias("blocks"),
        F.pmod(F.hash("item"), num_blocks).alias("block"),
    ).agg(F.sort_array(F.collect_list("item")).alias("items"))


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    exploded = blocks.select("items", F.posexplode("items").alias("index", "item_a"))
    return exploded.select(
        "item_a", F.explode(_items_after("items", "index")).alias("item_b")
    )


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    """Generate item pairs from different blocks of a basket, repartitioning by block pair to spread the work."""
    split_blocks = blocks.filter(F.col("blocks") > 1)
    other_blocks = split_blocks.select(
        "basket", F.col("block").alias("other"), F.col("items").alias("others")
    )
    block_pairs = (
        split_blocks.withColumn(
            "other", F.explode(F.sequence("block", F.col("blocks") - 1))
        )
        .filter(F.col("other") > F.col("block"))
        .join(other_blocks, ["basket", "other"])
        .repartition(
            blocks.sparkSession.sparkContext.defaultParallelism,
            "basket",
            "block",
            "other",
        )
    )
    pairs = block_pairs.select(F.explode("items").alias("one"), "others").select(
        "one", F.explode("others").alias("another")
    )
    return pairs.select(
        F.least("one", "another").alias("item_a"),
        F.greatest("one", "another").alias("item_b"),
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("baskets"))


def _find_held_out_cooccurrences(
    pairs: DataFrame, held_out: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Return one row per pair and basket where the basket contains both items and at least one was held out."""

    def alias_item(df: DataFrame, item_col: str) -> DataFrame:
        return df.select("basket", F.col("item").alias(item_col))

    def probe(held_out_col: str, other_col: str, baskets: DataFrame) -> DataFrame:
        return pairs.join(alias_item(held_out, held_out_col), held_out_col).join(
            alias_item(baskets, other_col), ["basket", other_col], "left_semi"
        )

    retained = large_baskets.join(held_out, ["basket", "item"], "left_anti")
    cooccurrences = union_by_name(
        [probe("item_a", "item_b", large_baskets), probe("item_b", "item_a", retained)]
    )
    return cooccurrences.select("item_a", "item_b", F.lit(1).alias("baskets"))
