"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All but the last preserve the input
columns regardless of their names, and empty input yields empty output. Null text is treated as empty and long text is
not truncated. Rows with a null id are evaluated on their text, and nulls in other columns pass through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import WORD_PATTERN, unique_column_name
from tallyhouse.llm.decontamination import find_benchmark_items
from tallyhouse.llm.jobs import packing_plan, read_documents, read_table
from tallyhouse.llm.quality import evaluate_quality
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tallyhouse.storage.scratch import materialize, materialize_and_clean_up


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty or fail any quality rule. Duplicate rows are all kept or all dropped."""
    result_col = unique_column_name(docs, "quality")
    return (
        evaluate_quality(docs, output=result_col)
        .filter(F.col(result_col)["kept"])
        .drop(result_col)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping exactly one row per SimHash group: the one with the smallest id."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and update ``n_chars``.

    Documents left with no words are dropped, including all copies of a duplicate row. Unaffected rows pass through.
    """
    result_col = unique_column_name(docs, "dedup")
    is_unchanged = F.size(F.col(result_col)["spans"]) == 0
    text = F.col(result_col)["text"]
    deduped = remove_repeated_bytes(docs, min_bytes=200, output=result_col).filter(
        is_unchanged | text.rlike(WORD_PATTERN)
    )
    deduped = deduped.withColumn("text", text)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped = deduped.withColumn(
            "n_chars", F.when(is_unchanged, F.col("n_chars")).otherwise(length)
        )
    return deduped.drop(result_col)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item. Empty texts are kept; duplicates are all kept or all dropped."""
    result_col = unique_column_name(docs, "leaks")
    annotated = find_benchmark_items(
        docs, read_table(spark, sf_dir, "benchmark"), output=result_col
    )
    return annotated.filter(~F.col(result_col)["contaminated"]).drop(result_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, returning one row per document chunk."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_text),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents`` in ``sf_dir``, materializing each stage as Parquet on shared storage."""

    def run_stages() -> DataFrame:
        docs = read_documents(spark, sf_dir)
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
        return docs

    return materialize_and_clean_up(spark, run_stages)
