"""Test the built-in corpus jobs and the pipeline on sample, edge-case and empty tables."""

import random
import zlib
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm import jobs
from tallyhouse.plain_sql import load_statement
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_corpus_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import (
    arrow_table,
    as_tuples,
    query_duckdb,
    assert_same_rows,
    rows_of,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}
STAGES = dict(corpus_pipeline.STAGES)
OTHER_JOBS = [
    jobs.license_scan,
    jobs.language_id,
    jobs.url_filter,
    jobs.toxicity_scores,
    jobs.substring_dedup,
]


def write_tables(folder, **rows_by_table):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(rows_by_table.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def join_with_input(result, data_dir, table):
    return (
        result.toArrow()
        .to_pandas()
        .merge(pd.read_parquet(f"{data_dir}/{table}.parquet"), on="doc_id")
    )


@pytest.mark.parametrize("job", [jobs.url_filter, jobs.substring_dedup])
def test_job_matches_reference_sql(spark, small_dir, job):
    assert_same_rows(
        job(spark, small_dir), query_duckdb(small_dir, load_statement(job.__name__))
    )


@pytest.mark.parametrize("job", [corpus_pipeline.run, *OTHER_JOBS])
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).collect() == []


def test_quality_rules_match_labels(spark, medium_dir):
    result = join_with_input(
        jobs.quality_rules(spark, medium_dir), medium_dir, "labels"
    )
    assert (
        result.base_failed
        == ((result.n_words < 50) | (2 * result.n_repeat_words > result.n_words))
    ).all()
    assert (result.kept == ((result.quality == 1) & ~result.base_failed)).mean() > 0.99


def test_detects_benchmark_contamination(spark, medium_dir):
    result = join_with_input(
        jobs.benchmark_decontamination(spark, medium_dir), medium_dir, "documents"
    )
    items = pd.read_parquet(f"{medium_dir}/benchmark.parquet").text.str.casefold()
    assert result.contaminated.tolist() == [
        any(item in text.casefold() for item in items) for text in result.text
    ]


def test_language_id_accuracy_on_holdout_set(spark, medium_dir):
    predictions = join_with_input(
        jobs.language_id(spark, medium_dir), medium_dir, "documents"
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98


def test_detects_holdout_toxicity_without_label_leakage(spark, medium_dir, tmp_path):
    scored = (
        join_with_input(jobs.toxicity_scores(spark, medium_dir), medium_dir, "labels")
        .set_index("doc_id")
        .sort_index()
    )
    holdout = scored[scored.held_out]
    assert (
        2
        * (holdout.predicted * holdout.toxic).sum()
        / (holdout.predicted.sum() + holdout.toxic.sum())
        > 0.7
    )

    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    (scored.toxic ^ scored.held_out).astype(int).rename(
        "toxic"
    ).reset_index().to_parquet(tmp_path / "labels.parquet")
    rescored = (
        join_with_input(
            jobs.toxicity_scores(spark, str(tmp_path)), medium_dir, "labels"
        )
        .set_index("doc_id")
        .sort_index()
    )
    assert rescored.score.tolist() == scored.score.tolist()


def test_each_stage_removes_expected_content(spark, tmp_path):
    rng = random.Random(17)
    original = generate_prose(rng, 2000)
    passage = generate_prose(rng, 60)
    item = generate_prose(rng, 20)
    texts = [
        generate_prose(rng, 100),
        generate_prose(rng, 100).replace(" ", "### "),
        original,
        original + " more",
        f"{generate_prose(rng, 80)} x {passage} x {generate_prose(rng, 80)}",
        f"{generate_prose(rng, 80)} y {passage} y {generate_prose(rng, 80)}",
        f"{generate_prose(rng, 80)} {apply_random_edits(rng, item, 2)}",
        passage,
    ]
    documents = [
        (doc_id, text, "en", None, len(text)) for doc_id, text in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path, documents=documents, benchmark=[(0, item)])
    docs, ids_by_stage = jobs.read_documents(spark, data_dir), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, data_dir).toArrow())
        ids_by_stage.append([doc_id for doc_id, *_ in rows_of(docs)])
    assert ids_by_stage == [
        [0, 2, 3, 4, 5, 6, 7],
        [0, 2, 4, 5, 6, 7],
        [0, 2, 4, 5, 6],
        [0, 2, 4, 5],
    ]
    deduplicated = [
        (doc_id, texts[doc_id].replace(f" {passage} ", ""))
        for doc_id in ids_by_stage[-1]
    ]
    assert rows_of(docs) == [
        (doc_id, text, "en", None, len(text)) for doc_id, text in deduplicated
    ]
    assert rows_of(corpus_pipeline.run(spark, data_dir)) == rows_of(
        jobs.packing_plan(docs)
    )


@pytest.mark.parametrize(
    ("name", "lost"),
    [
        ("quality_rules", [900, 901, 902, 903, None, -(2**63)]),
        ("simhash_near_dedup", [901, 902, 905, None]),
        ("suffix_array_dedup", [905, 905, -(2**63)]),
        ("benchmark_decontamination", [-(2**63)]),
    ],
)
def test_stage_handles_edge_cases_and_preserves_schema(spark, tmp_path, name, lost):
    docs = make_corpus_df(spark, make_edge_case_rows()).withColumn(
        "n_chars", F.lit(None).cast("bigint")
    )
    result = STAGES[name](
        spark, docs, write_tables(tmp_path, benchmark=[(1, "la " * 9)])
    )
    rows = as_tuples(result)
    assert result.dtypes == docs.dtypes and all(
        list(row[2:-1]) == CONFLICTING_COLUMNS for row in rows
    )
    assert Counter(row[0] for row in rows) + Counter(lost) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )


def test_packing_stage_includes_all_edge_case_rows(spark):
    first_pieces = STAGES["best_fit_packing"](
        spark, make_corpus_df(spark, make_edge_case_rows()), ""
    ).where("piece = 0")
    assert Counter(doc_id for doc_id, *_ in as_tuples(first_pieces)) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
