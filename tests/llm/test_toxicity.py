"""Tests for the label model on simulated votes and toxicity scoring on synthetic texts with mild insults."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.label_model import fit_label_model
from tallyhouse.llm.terms import (
    Vocabulary,
    count_terms,
    distinct_words,
    select_predictive_terms,
    extract_terms,
)
from tallyhouse.llm.toxicity import sample_labels, score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    make_corpus_df,
    apply_random_edits,
    count_findings,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import make_df

INSULTS = ["idiot", "pathetic", "loser"]
BYTE_FRAGMENTS = [
    b"ab",
    b"aba",
    b"A",
    "É".encode(),
    "İ".encode(),
    b"_",
    b"7",
    b" ",
    b" ",
    b"*",
    b"\xff",
    b"b" * 38,
]
TEXTS = st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=20).map(b"".join)


def verdicts(spark, model, texts):
    predictions = count_findings(
        score_toxicity(make_corpus_df(spark, list(enumerate(texts))), model),
        "toxicity",
        "toxicity.toxic",
    )
    return [toxic for _, toxic in sorted(predictions)]


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(50_000) < 0.2
    rates = np.array([[0.02, 0.03, 0.01, 0.10, 0.30], [0.70, 0.60, 0.50, 0.12, 0.05]])
    votes = (rng.random((len(true_labels), 5)) < rates[true_labels.astype(int)]).astype(
        int
    )
    correlated_votes = np.where(rng.random(len(true_labels)) < 0.98, votes[:, 3], 0)
    votes = np.column_stack([votes, correlated_votes])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    polarities = [1, 1, 1, 1, 0, 1]

    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan), polarities)
    accuracies = [
        (true_labels[fired == 1] == polarity).mean()
        for fired, polarity in zip(votes.T, polarities)
    ]
    assert model.prior == pytest.approx(
        0.2, abs=0.02
    ) and model.accuracies == pytest.approx(accuracies, abs=0.03)
    assert model.correlations[3, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.05
    assert model.parents.tolist() == [-1, -1, -1, -1, -1, 3]
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 1, 0, 1], [1, 1, 0, 0, 0, 0]])
    )
    assert correlated_posterior < 0.1 and independent_posterior > 0.9


def test_terms_match_whole_words_or_stems():
    vocabulary = Vocabulary(["scum", "idiot*", "ox"])
    assert vocabulary.found_in(b"IDIOTIC, scumble \xff ox") == {"idiot*", "ox"}


@given(TEXTS, TEXTS)
def test_automaton_matches_word_tokenization(data, other):
    terms = extract_terms(distinct_words(other + b" " + data[1:-1])) | {
        "",
        "*",
        "ab*",
        "ab ab",
        "A",
    }
    assert (
        Vocabulary(terms).found_in(data) == extract_terms(distinct_words(data)) & terms
    )


@settings(deadline=None)
@given(st.lists(st.tuples(TEXTS, st.booleans()), min_size=1, max_size=6))
def test_terms_are_counted_once_per_text(rows):
    doc_counts = Counter(
        (term, positive)
        for data, positive in rows
        for term in extract_terms(distinct_words(data))
    )
    expected = {
        (term, doc_counts[term, False] + doc_counts[term, True], doc_counts[term, True])
        for term, _ in doc_counts
    }
    texts, positive = zip(*rows)
    actual = [
        tuple(row.values())
        for batch in count_terms(texts, np.array(positive))
        for row in batch.to_pylist()
    ]
    assert sorted(actual) == sorted(expected)


def test_classifier_generalizes_beyond_labeling_functions_without_labels(spark):
    rng = random.Random(12)
    toxic_texts = [
        " ".join(
            [
                generate_prose(rng, 30),
                *rng.sample(INSULTS, 1 + n % 3),
                "blorp" * (n % 4 > 0),
            ]
        )
        for n in range(80)
    ]
    model = train_toxicity_model(
        make_corpus_df(
            spark,
            list(
                enumerate(
                    [*toxic_texts, *(generate_prose(rng, 30) for _ in range(500))]
                )
            ),
        )
    )
    assert (
        sum(weight for term, weight in model.weights.items() if term.startswith("blor"))
        > 1
    )
    texts = [
        "what a LOSER",
        f"{generate_prose(rng, 20_000)} idiots",
        generate_prose(rng, 20_000),
        "",
        None,
    ]
    assert verdicts(spark, model, texts) == [True, True, False, False, False]


def test_learns_new_toxic_terms_from_labels_and_handles_edge_case_rows(spark):
    rng = random.Random(13)
    rows = [
        (n, generate_prose(rng, 30) + f" grumk{rng.choice('aeiou')}" * (n % 10 == 0))
        for n in range(600)
    ]
    labels = [(n, int(n % 10 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (777, 1),
    ]
    documents = make_corpus_df(spark, rows + make_edge_case_rows())
    model = train_toxicity_model(
        documents, make_df(spark, labels, "doc_id bigint, toxic int"), sample_size=400
    )
    assert verdicts(
        spark, model, ["Grumka!", "such grumkishness", generate_prose(rng, 300)]
    ) == [True, True, False]
    scored = count_findings(
        score_toxicity(documents, model),
        "toxicity",
        "toxicity.toxic",
        "toxicity.score between 0 and 1",
    )
    assert scored.total() == len(rows + make_edge_case_rows()) and all(
        in_range for *_, in_range in scored
    )
    assert {doc_id for doc_id, toxic, _ in scored if toxic} == set(range(0, 600, 10))


def test_predictive_terms_are_not_truncated(spark):
    # Synthetic data: 5,000 toxic words, each appearing in ten texts with no shared phrasing.
    rng = random.Random(18)
    toxic_words = [f"{n:04d}" for n in range(5000)]
    toxic_texts = [
        " ".join(rng.sample(toxic_words[n % 5 :: 5], 1000)) for n in range(50)
    ]
    documents = make_corpus_df(
        spark,
        list(enumerate([*toxic_texts, *(generate_prose(rng, 30) for _ in range(450))])),
    )
    labels = make_df(
        spark, [(n, int(n < 50)) for n in range(500)], "doc_id bigint, toxic int"
    )
    model = train_toxicity_model(documents, labels)
    assert {
        term
        for voter in model.voters
        if voter.name.startswith("mined")
        for term in voter.terms
    } == extract_terms(toxic_words)


def test_near_duplicates_of_long_toxic_text_cause_no_false_negatives_or_positives(
    spark,
):
    # Synthetic data: "grumka" is toxic, and the long text is random letters apart from one insult.
    rng = random.Random(19)
    random_text = " ".join("".join(rng.choices("bcfhjqwxyz", k=9)) for _ in range(1500))
    rows = [
        (n, generate_prose(rng, 30) + " grumka" * (n % 20 == 0)) for n in range(600)
    ]
    rows += [
        (n, f"{apply_random_edits(rng, random_text, 45)} idiot")
        for n in range(600, 700)
    ]
    labels = make_df(
        spark,
        [(n, int(n % 20 == 0 or n >= 600)) for n in range(700)],
        "doc_id bigint, toxic int",
    )
    model = train_toxicity_model(make_corpus_df(spark, rows), labels)
    assert verdicts(
        spark, model, ["Grumka!", "idiot", random_text, generate_prose(rng, 300)]
    ) == [True, True, False, False]


def test_terms_are_counted_once_per_near_duplicate_cluster_and_label(spark):
    rng = random.Random(20)
    originals = [generate_prose(rng, 100) for _ in range(10)]
    rows = [
        (f"{text} {suffix}", True)
        for text in originals
        for suffix in ("ox", "ox yak", "ox emu")
    ]
    rows += [(f"{originals[0]} ox {n}", False) for n in range(5)] + [
        (generate_prose(rng, 100), False) for _ in range(300)
    ]
    predictive_terms = select_predictive_terms(
        spark.createDataFrame(rows, "text string, positive boolean"), 0.9
    )
    assert predictive_terms == {"ox": 10 / 11, "yak": 1, "emu": 1}


def test_label_sample_is_bounded_and_independent_of_partitioning(spark):
    labels = spark.range(2000).toDF("doc_id")
    assert sample_labels(labels, 2000).count() == 2000
    sampled = sample_labels(labels, 300).collect()
    assert (
        250 < len(sampled) <= 300
        and sampled == sample_labels(labels.repartition(7), 300).collect()
    )


def test_prior_includes_unsampled_labels_and_sample_excludes_unmatched_labels(spark):
    rng = random.Random(14)
    rows = [(n, generate_prose(rng, 30) + " grumka" * (n % 5 == 0)) for n in range(500)]
    labels = make_df(
        spark, [(n, int(n % 5 == 0)) for n in range(20_000)], "doc_id bigint, toxic int"
    )
    model = train_toxicity_model(make_corpus_df(spark, rows), labels, max_labels=100)
    assert model.label_model.prior == pytest.approx(0.2, abs=0.002)
    assert verdicts(spark, model, ["Grumka!", generate_prose(rng, 300)]) == [
        True,
        False,
    ]
