"""Duplicate detection for order lines, keys, files and resellers."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import fold
from tallyhouse.operators.components import group_by_shared_keys
from tallyhouse.operators.repeats import point_to_first
from tallyhouse.specs import FEED_SORT_COLUMNS, ORDER_FEED
from tallyhouse.storage.scratch import materialize


def repeated_lines(
    typed_df: DataFrame, match_columns: Sequence[str] = tuple(ORDER_FEED.required)
) -> DataFrame:
    """Return lines that duplicate an earlier line on ``match_columns``, with the location of the first occurrence.

    Lines with a null in those columns are excluded. ``is_exact`` is true if an earlier occurrence also
    matches on all other feed columns; only exact duplicates are rejected as duplicates during loading.
    """
    lines = materialize(
        typed_df.select(*FEED_SORT_COLUMNS, *ORDER_FEED.columns), compact=True
    ).dropna(subset=list(match_columns))
    other_columns = [name for name in ORDER_FEED.columns if name not in match_columns]
    duplicates = materialize(
        point_to_first(
            lines, match_columns, [*FEED_SORT_COLUMNS, *other_columns], "first"
        ).filter(F.isnotnull("first"))
    )
    # An exact duplicate matches either the first occurrence or an earlier duplicate.
    equals_first = reduce(
        and_,
        (F.col(name).eqNullSafe(F.col(f"first.{name}")) for name in other_columns),
        F.lit(True),
    )
    return point_to_first(
        duplicates, ORDER_FEED.columns, FEED_SORT_COLUMNS, "twin"
    ).select(
        *FEED_SORT_COLUMNS,
        F.col("first.source_file").alias("first_file"),
        F.col("first.source_row").alias("first_row"),
        (equals_first | F.isnotnull("twin")).alias("is_exact"),
    )


def deduplicate_by_key(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the first row per ``key`` with its ``duplicates`` count, and a second DataFrame of dropped rows."""
    other_columns = [name for name in df.columns if name not in (key, *order_by)]
    deduplicated_df = (
        df.groupBy(key)
        .agg(
            F.min(F.struct(*order_by, *other_columns)).alias("first"),
            (F.count("*") - 1).alias("duplicates"),
        )
        .select(key, "first.*", "duplicates")
    )
    return deduplicated_df, df.exceptAll(deduplicated_df.select(*df.columns))


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return non-empty files that are byte-identical to an earlier delivery, with the original file name.

    Files are compared by length and SHA-256 digest, so their contents are never shuffled.
    """
    digests = materialize(
        files.select(
            "file_name",
            "delivered_at",
            F.length("content").cast("bigint").alias("size_bytes"),
            F.sha2("content", 256).alias("digest"),
        ).filter(F.col("size_bytes") > 0)
    )
    return (
        point_to_first(
            digests, ["digest", "size_bytes"], ["delivered_at", "file_name"], "original"
        )
        .filter(F.isnotnull("original"))
        .select(
            "file_name",
            F.col("original.file_name").alias("original_name"),
            "size_bytes",
        )
    )


def group_files_by_shared_orders(typed_df: DataFrame) -> DataFrame:
    """Assign each file to a connected component of files linked by shared order numbers."""
    file_orders = materialize(typed_df.select("source_file", "order_no").distinct())
    groups = group_by_shared_keys(file_orders, "source_file", "order_no")
    return (
        file_orders.select("source_file")
        .distinct()
        .join(groups, "source_file", "left")
        .select(
            "source_file",
            F.coalesce("group", "source_file").alias("group_file"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def find_near_duplicate_resellers(
    resellers: DataFrame, min_length: int = 5
) -> DataFrame:
    """Cluster resellers within a region by transitively linking names with an edit distance of at most one.

    Names are normalized to letters and digits, and skipped if shorter than ``min_length``. To avoid pairwise
    comparison, each name is expanded into patterns with a wildcard substituted or inserted at one position.
    Two names share a pattern if and only if they are equal or one edit apart.
    """
    name = F.col("name")
    names = resellers.select(
        "reseller_id",
        "region_id",
        F.regexp_replace(fold(F.col("reseller_name")), "[^a-z0-9]", "").alias("name"),
    ).filter(F.length(name) >= min_length)
    # Even slots insert the wildcard; odd slots substitute it for a character.
    slots = names.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), 2 * F.length(name)))
    )
    prefix = F.left(name, F.shiftright("slot", 1))
    suffix = F.substr(name, F.shiftright(F.col("slot") + 1, 1) + 1)
    pattern = F.unhex(F.md5(F.concat_ws("?", "region_id", prefix, suffix)))
    patterns = materialize(slots.select("reseller_id", pattern.alias("pattern")))
    return group_by_shared_keys(patterns, "reseller_id", "pattern").withColumnRenamed(
        "group", "group_id"
    )
