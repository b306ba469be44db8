"""Test language identification on held-out text in synthetic languages."""

import random

import numpy as np
import pytest

from tallyhouse.llm.language import (
    identify_language,
    hash_subwords,
    train_language_model,
)
from tests.llm.corpora import make_corpus_df, count_findings
from tests.support import make_df

SCHEMA = "lang string, text string"
SYLLABLES = {
    "aa": "ka lo mi ta ne su",
    "bb": "ka lo mi tro vel ish",
    "cc": "ne su ой да ли ра",
}


def generate_text(rng, syllables, n_words):
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    doc_counts = {"aa": 900, "bb": 100, "cc": 60}
    rows = [
        (lang, generate_text(rng, SYLLABLES[lang], 80))
        for lang, count in doc_counts.items()
        for _ in range(count)
    ]
    rows += [(None, "kalo"), ("dd", None), ("dd", "123"), *[rows[0]] * 500]
    return train_language_model(make_df(spark, rows, SCHEMA), per_language=100)


def test_subwords_do_not_cross_word_boundaries():
    assert len(hash_subwords("abc")) == 3 + 4 + 3 + 2
    assert sorted(hash_subwords("Ab, 12 c")) == sorted(
        [*hash_subwords("ab"), *hash_subwords("C")]
    )
    assert len(hash_subwords("")) == len(hash_subwords("1 + 2")) == 0


def test_scores_are_calibrated_and_accepted_predictions_are_accurate(model):
    rng = random.Random(10)
    texts = [
        (lang, generate_text(rng, SYLLABLES[lang], n_words))
        for lang in SYLLABLES
        for n_words in (1, 2, 4, 30) * 150
    ]
    predictions = [(lang, *model.predict(text)) for lang, text in texts]
    correct, scores, accepted = np.array(
        [(lang == predicted, *rest) for lang, predicted, *rest in predictions]
    ).T
    assert model.languages == ["aa", "bb", "cc"] and correct[3::4].all()
    assert abs(correct.mean() - scores.mean()) < 0.03
    assert (
        correct[accepted == 1].mean() > 0.98 > correct.mean() and accepted.mean() > 0.7
    )


def test_handles_edge_case_texts(spark, model):
    rng = random.Random(11)
    mostly_b = (
        generate_text(rng, SYLLABLES["aa"], 8000)
        + " "
        + generate_text(rng, SYLLABLES["bb"], 40_000)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 ☃ ́"),
        (4, mostly_b),
        *[(None, "ойда лира")] * 2,
        (5, "Καλημέρα σας"),
    ]
    fields = ("language.lang", "language.score", "language.accepted")
    actual = count_findings(
        identify_language(make_corpus_df(spark, rows), model), "language", *fields
    )
    predictions = {doc_id: prediction for doc_id, *prediction in actual}
    assert len(actual) == 6 and actual.total() == 7
    assert predictions[1] == predictions[2] == predictions[3] == ["und", 0, False]
    assert (predictions[4][0], predictions[None][0]) == ("bb", "cc")
    assert predictions[5][0] in SYLLABLES and not predictions[5][2]


@pytest.mark.parametrize(
    ("rows", "guess"), [([], "und"), ([("aa", "kalo")], "aa")], ids=["none", "one"]
)
def test_trains_on_empty_or_single_row_input(spark, rows, guess):
    assert (
        train_language_model(make_df(spark, rows, SCHEMA)).predict("mita")[0] == guess
    )


def test_training_respects_excerpt_count(spark):
    training_df = make_df(spark, [("aa", "kalo " * 20 + "zyxw " * 20)], SCHEMA)
    models = [
        train_language_model(training_df, excerpts=excerpts, excerpt_chars=20)
        for excerpts in (1, 2)
    ]
    assert [model.seen[hash_subwords("zyxw")].all() for model in models] == [
        False,
        True,
    ]
    with pytest.raises(ValueError):
        train_language_model(training_df, excerpts=0)
