"""Test the quality counts against brute force, and each rule on a synthetic text that violates it."""

import random
import re
from collections import Counter

from tallyhouse.llm.quality import QualityRule, evaluate_quality
from tests.llm import brute_force
from tests.llm.corpora import (
    make_corpus_df,
    count_findings,
    make_edge_case_rows,
    generate_prose,
)

COUNTS = [
    f"quality.counts.{name}"
    for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
]


def test_counts_match_brute_force(spark):
    rng = random.Random(5)
    fragments = [
        "a ",
        "b ",
        "A ",
        "ab",
        "\n",
        "\n",
        "\r\n",
        "\x0b",
        "#|",
        "\x85",
        "\U0001f600",
        " ",
    ]
    rows = [
        *((n, "".join(rng.choices(fragments, k=n))) for n in range(150)),
        *make_edge_case_rows(),
    ]
    expected = Counter(
        (doc_id, *brute_force.quality_counts(text)) for doc_id, text in rows
    )
    assert (
        count_findings(
            evaluate_quality(make_corpus_df(spark, rows)), "quality", *COUNTS
        )
        == expected
    )


def test_each_rule_detects_its_violation(spark):
    text = generate_prose(random.Random(6), 200)
    words, lines = text.split(), text.split("\n")
    cases = {
        "": text,
        "too_short": " ".join(words[:49]),
        "repeated_phrases": " ".join(words + words[:70]),
        "word_length": " ".join(word * 3 if len(word) > 3 else word for word in words),
        "symbols": text.replace("ka", "k#"),
        "few_letters": re.sub("[a-z](?=[a-zéü]{3})", "7", text),
        "capitals": text.upper(),
        "few_stop_words": " ".join(word for word in words if len(word) > 3),
        "repeated_lines": text + "\nmenu" * 30,
        "bullet_lines": "\n".join(f" - {line}" for line in lines),
        "ellipsis_lines": "...\r\n".join(lines) + "…",
    }
    evaluated = evaluate_quality(make_corpus_df(spark, list(enumerate(cases.values()))))
    actual = count_findings(
        evaluated, "quality", "array_join(quality.failed, ',')", "quality.kept"
    )
    assert sorted(actual) == [
        (doc_id, name, not name) for doc_id, name in enumerate(cases)
    ]


def test_ratio_bounds_are_inclusive(spark):
    rows = [(n, "a " * (100 - n) + "# " * n) for n in (6, 7, 29, 30)] + [(0, None)]
    evaluated = evaluate_quality(
        make_corpus_df(spark, rows),
        [QualityRule("band", "n_symbols", "n_words", least=0.07, most=0.29)],
    )
    assert {
        doc_id
        for doc_id, passed in count_findings(evaluated, "quality", "quality.kept")
        if passed
    } == {0, 7, 29}


def test_plan_has_no_python_udf_or_shuffle_and_splits_text_once(
    spark, small_dir, capsys
):
    evaluated = evaluate_quality(spark.read.parquet(f"{small_dir}/documents.parquet"))
    for result in (
        evaluated.select("quality.counts.*", "quality.kept"),
        evaluated.filter("quality.kept").drop("quality"),
    ):
        result.explain("formatted")
        plan = capsys.readouterr().out
        assert (
            not re.search("Python|Arrow|Exchange", plan)
            and plan.count("sequence(") == 1
        )
