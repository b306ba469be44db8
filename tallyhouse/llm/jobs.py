"""Jobs that run the corpus operators with production settings on the tables in a data directory.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``, ``toxic``), ``benchmark``
(``item_id``, ``text``) and ``pages`` (``page_id``, ``url``), each as ``<name>.parquet``. The jobs report counts and
digests; the underlying operators return the actual texts, spans and ids.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import let, text_bytes, whole_text, split_words
from tallyhouse.llm.decontamination import find_benchmark_items
from tallyhouse.llm.language import identify_language, train_language_model
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.packing import pack_pieces
from tallyhouse.llm.quality import BASE_RULES, evaluate_quality
from tallyhouse.llm.simhash import group_near_duplicates
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tallyhouse.llm.tasks import materialize_in_small_batches
from tallyhouse.llm.tokens import tokenize_into_pieces
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity_model
from tallyhouse.llm.urls import ALLOW, BLOCK, filter_urls
from tallyhouse.session import create_literal_df
from tallyhouse.storage import files

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
TOKENIZER_NAME = "word_bpe_49k.json"

_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, repartitioning across all cores if it is too small to produce enough input splits."""
    documents = read_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        files.total_bytes(spark, f"{data_dir}/documents.parquet")
        < num_cores * _MIN_SPLIT_BYTES
    )
    return documents.repartition(num_cores) if is_small else documents


def default_tokenizer() -> str:
    """Return the URI of the production tokenizer file in the local ``TOKENIZER_DIR`` directory."""
    return f"file:{Path(os.environ['TOKENIZER_DIR'], TOKENIZER_NAME).resolve()}"


def held_out() -> Column:
    """Return a predicate for the 25% of ids held out from model training. Rows with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all licences detected in each document, with the first match as ``license`` (null if there is none)."""
    scanned = scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id", "licensing.*"
    )
    first_match = F.get("matches", 0)
    return scanned.select(
        "doc_id",
        first_match.isNotNull().alias("has_license"),
        first_match["license"].alias("license"),
        first_match["first_line"].alias("line"),
        F.array_join("licenses", ",").alias("licenses"),
        "whole_text",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing every 200-byte substring that occurs more than once in the corpus."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        F.length(text_bytes()).cast("bigint").alias("n_bytes"),
        F.aggregate(
            "dedup.spans",
            F.lit(0).cast("bigint"),
            lambda acc, span: acc + span.end - span.start,
        ).alias("n_removed"),
        F.size("dedup.spans").cast("bigint").alias("n_spans"),
        F.sha2("dedup.kept", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main counts, whether it fails a base rule or passes all rules, and the failed rules."""
    evaluated = evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id", "quality.*"
    )
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id",
        *(f"counts.{name}" for name in count_fields),
        F.arrays_overlap("failed", F.lit([rule.name for rule in BASE_RULES])).alias(
            "base_failed"
        ),
        "kept",
        F.array_join("failed", ",").alias("failed_rules"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, match count, and closest item with its word-level edit distance."""
    scanned = find_benchmark_items(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    closest_match = F.get("leaks.matches", 0)
    return scanned.select(
        "doc_id",
        "leaks.contaminated",
        F.size("leaks.matches").cast("bigint").alias("n_items"),
        closest_match["item_id"].alias("closest_item"),
        closest_match["distance"].alias("distance"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    documents = read_documents(spark, data_dir)
    predictions = identify_language(
        documents, train_language_model(documents.filter(~held_out()))
    )
    lang_pred = F.col("language.lang").alias("lang_pred")
    return predictions.select(
        "doc_id",
        held_out().alias("held_out"),
        lang_pred,
        "language.score",
        "language.accepted",
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's host, path, longest match in ``URL_RULES`` and verdict. Unmatched pages are allowed."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return filter_urls(read_table(spark, data_dir, "pages"), rules).select(
        "page_id", "url_filter.*"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without the held-out labels."""
    documents = read_documents(spark, data_dir)
    model = train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    predicted = F.col("toxicity.toxic").cast("int").alias("predicted")
    scored = score_toxicity(documents, model)
    return materialize_in_small_batches(
        spark,
        lambda: scored.select(
            "doc_id", held_out().alias("held_out"), "toxicity.score", predicted
        ),
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Assign each document's pieces to training sequences of 2,048 tokens."""
    return packing_plan(read_documents(spark, data_dir), tokenizer_file)


def packing_plan(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return the sequence placement of each document piece, with its token ids replaced by a checksum."""
    pieces = tokenize_into_pieces(documents, tokenizer_file or default_tokenizer())
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing the 50-word passages that appear in an earlier document."""

    def summarize_words(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("size"),
            F.sha2(F.array_join(words, " "), 256).alias("sha256"),
        )

    deduplicated = remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        F.size(split_words(whole_text())).cast("bigint").alias("n_words"),
        let(split_words(F.coalesce("dedup.text", F.lit(""))), summarize_words).alias(
            "kept"
        ),
    )
    n_removed = (F.col("n_words") - F.col("kept.size")).alias("n_removed")
    return deduplicated.select(
        "doc_id", "n_words", n_removed, F.col("kept.sha256").alias("kept_sha256")
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fingerprint and the smallest id in its connected component (Hamming distance <= 3)."""
    fingerprint = F.lower(F.lpad(F.hex("simhash.fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return group_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", fingerprint, "simhash.component_id"
    )
