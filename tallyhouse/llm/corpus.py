"""Helpers for extracting text from a corpus and joining operator results back to its rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Join key for operator results. The hash distinguishes texts with duplicate or null ids.
KEY = ("doc_id", "text_hash")

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_STRATA = 1000
_DRAW_RANGE = 1 << 52


def whole_text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    return whole_text().cast("binary")


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, matching the behaviour of ``bytes.split``."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` uses it, even inside a loop over an array."""
    return F.transform(F.array(value), body)[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def select_keyed_bytes(documents: DataFrame) -> DataFrame:
    """Select ``KEY`` and the UTF-8 text as ``data``, keeping other columns out of an operator's intermediate steps."""
    return documents.select(*_key_columns(), text_bytes().alias("data"))


def attach(
    documents: DataFrame, results: DataFrame, result_col: Column, output: str
) -> DataFrame:
    """Left join ``results`` (at most one row per ``KEY``) to add ``result_col`` as ``output``; null if unmatched."""
    key = unique_column_name(documents, f"{output}_key")
    lookup = results.select(F.struct(*KEY).alias(key), result_col.alias(output))
    return (
        documents.withColumn(key, F.struct(*_key_columns()))
        .drop(output)
        .join(lookup, key, "left")
        .drop(key)
    )


def sample_texts(
    df: DataFrame, size: int, stratum: Column | None = None
) -> tuple[DataFrame, list[str]]:
    """Sample about ``size`` distinct texts per stratum by hashing ``text``. Return their rows and the sorted strata.

    The added ``draw`` column ranks the texts pseudo-randomly, so callers can enforce a strict limit on their number.
    """
    stratum = F.lit("") if stratum is None else stratum
    totals = (
        df.groupBy(stratum)
        .agg(F.approx_count_distinct(F.xxhash64("text")))
        .take(_MAX_STRATA + 1)
    )
    if len(totals) > _MAX_STRATA:
        raise ValueError(f"cannot learn more than {_MAX_STRATA} classes")
    scale = F.lit(1.0)
    if scale_entries := [
        F.lit(value)
        for name, total in totals
        if total > size
        for value in (name, total / size)
    ]:
        scale = F.coalesce(F.create_map(*scale_entries)[stratum], scale)
    ranked = df.withColumn(
        "draw", F.pmod(F.xxhash64("text"), F.lit(_DRAW_RANGE)) / _DRAW_RANGE * scale
    )
    return ranked.filter(F.col("draw") < 1), sorted(name for name, _ in totals)


def _key_columns() -> tuple[Column, Column]:
    return F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(
        whole_text()
    ).alias("text_hash")
