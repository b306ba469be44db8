"""Schema matching: infer which feed column an unknown header maps to from its values.

Each cell is classified with Bayes' rule, using likelihoods estimated from the cells under known headers. The
feature is the exact value if it has been seen before, which is what distinguishes one id column from another.
Unseen values fall back to their shape, a format pattern such as ``99.99``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.csv_text import split_fields
from tallyhouse.functions.text import clean_code
from tallyhouse.operators.lookups import skew_join
from tallyhouse.sources.order_files import FILE_READ, MISSING_COLUMNS, parse_files
from tallyhouse.specs import ORDER_FEED
from tallyhouse.storage.scratch import materialize

MIN_CONFIDENCE = 0.5

# Prior weights for a column that is missing and required, missing but optional, or already present in the file.
_NEEDED, _OPTIONAL, _TAKEN = 1.0, 0.1, 0.01


def suggest_columns(files: DataFrame) -> DataFrame:
    """Return one row per unknown ``header`` that has values, with the ``suggested_column`` and its ``confidence``.

    The confidence is that column's mean posterior probability over the header's cells. Cells that match no known
    value or shape, and columns already present in the cell's file, count as 0. The suggestion is null below
    ``MIN_CONFIDENCE``, as is typical for notes and comments. ``blocked_files`` counts the files with this header
    that were rejected for missing columns.
    """
    cells = materialize(_count_cells(files))
    known_cells = cells.filter(_is_known_header())
    unknown_cells = cells.filter(~_is_known_header())

    def score_candidate(index: int, name: str) -> Column:
        probability = F.when(
            ~F.array_contains("taken", name), F.col("probabilities")[index]
        )
        confidence = F.zeroifnull(F.sum(F.col("cells") * probability)) / F.sum("cells")
        return F.struct(
            F.round(confidence, 4).alias("confidence"), F.lit(name).alias("name")
        )

    best_match = F.greatest(
        *(score_candidate(index, name) for index, name in enumerate(ORDER_FEED.columns))
    )
    return (
        _classify(unknown_cells, known_cells)
        .groupBy("header")
        .agg(
            F.when(
                best_match["confidence"] >= MIN_CONFIDENCE, best_match["name"]
            ).alias("suggested_column"),
            best_match["confidence"].alias("confidence"),
            F.sum("cells").alias("value_count"),
            F.count_distinct("file_name").alias("file_count"),
            F.count_distinct(
                F.when(F.col("verdict") == MISSING_COLUMNS, F.col("file_name"))
            ).alias("blocked_files"),
        )
    )


def _is_known_header() -> Column:
    return F.col("header").isin(ORDER_FEED.columns)


def _count_cells(files: DataFrame) -> DataFrame:
    """Count the ``cells`` per header and cleaned value.

    Unknown headers are also grouped by file, with ``taken`` listing the feed columns already present in it.
    """
    parsed = parse_files(files).filter(
        F.col("verdict").isin(FILE_READ, MISSING_COLUMNS)
    )
    present_cols = F.array_intersect("header", F.lit(ORDER_FEED.columns)).alias("taken")
    cells = (
        parsed.select(
            "file_name",
            "verdict",
            "header",
            present_cols,
            F.explode("records").alias("record"),
        )
        .select("*", F.posexplode(split_fields(F.col("record"))).alias("index", "cell"))
        .withColumns(
            {
                "header": F.col("header")[F.col("index")],
                "value": clean_code(F.col("cell")),
            }
        )
        .dropna(subset="value")
    )
    file_cols = (
        F.when(~_is_known_header(), F.col(name)).alias(name)
        for name in ("file_name", "verdict", "taken")
    )
    shape = F.regexp_replace(F.regexp_replace("value", r"\p{L}+", "a"), r"\d", "9")
    return (
        cells.groupBy("header", "value", *file_cols)
        .agg(F.count("*").alias("cells"))
        .withColumn("shape", shape)
    )


def _classify(unknown_cells: DataFrame, known_cells: DataFrame) -> DataFrame:
    """Add ``probabilities``, the posterior for each feed column; null if a cell matches no known value or shape."""
    cell_counts = dict(known_cells.groupBy("header").agg(F.sum("cells")).collect())
    likelihood_exprs = [
        F.sum(F.when(F.col("header") == name, F.col("cells")).otherwise(0))
        / cell_counts.get(name, 1)
        for name in ORDER_FEED.columns
    ]
    for feature in ("value", "shape"):
        likelihoods = known_cells.groupBy(feature).agg(
            F.array(*likelihood_exprs).alias(f"by_{feature}")
        )
        unknown_cells = skew_join(unknown_cells, likelihoods, [feature], "left")

    priors = (
        F.when(F.array_contains("taken", field.name), _TAKEN).otherwise(
            _NEEDED if field.required else _OPTIONAL
        )
        for field in ORDER_FEED.fields
    )
    joint = F.zip_with(
        F.coalesce("by_value", "by_shape"), F.array(*priors), lambda x, prior: x * prior
    )
    return (
        unknown_cells.withColumn("joint", joint)
        .withColumn(
            "evidence", F.aggregate("joint", F.lit(0.0), lambda acc, x: acc + x)
        )
        .withColumn(
            "probabilities", F.transform("joint", lambda x: x / F.col("evidence"))
        )
    )
