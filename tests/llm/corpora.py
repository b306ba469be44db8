"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import as_tuples, make_df

SCHEMA = "doc_id bigint, text string"

# Output and intermediate column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = (
    "data text_hash start end spans kept count key row rank group size seed source fingerprint score host path votes "
    "draw piece length offset sequence_id matches n_words _hash quality simhash dedup dedup_key leaks a.b"
).split()


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate prose-like lines of random words mixed with stop words."""
    syllables = [
        "ka",
        "lo",
        "mi",
        "ré",
        "tu",
        "sen",
        "dor",
        "vi",
        "na",
        "pel",
        "gü",
        "sto",
    ]

    def generate_word() -> str:
        return (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.2
            else "".join(rng.choices(syllables, k=3))
        )

    return "".join(
        generate_word() + rng.choice(" " * 15 + "\n") for _ in range(n_words)
    ).strip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"edit{rng.randrange(999)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_edge_case_rows(seed: int = 0) -> list[tuple]:
    """Return rows covering null, empty, blank and very long text, duplicate rows, and duplicate or null ids."""
    rng = random.Random(seed)
    duplicate_text = generate_prose(rng, 80)
    shared_passage = generate_prose(rng, 70)
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "one two \U0001f600 three"),
        (
            904,
            f"{generate_prose(rng, 11_000)} {shared_passage} {generate_prose(rng, 900)}",
        ),
        (905, duplicate_text),
        (905, duplicate_text),
        (906, generate_prose(rng, 60)),
        (906, f"{shared_passage} {generate_prose(rng, 60)}"),
        (None, f"{generate_prose(rng, 60)} {shared_passage}"),
        (None, generate_prose(rng, 60)),
        (None, None),
        (-(2**63), "la " * 300),
    ]


def make_corpus_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    return (
        make_df(spark, rows, SCHEMA)
        .repartition(3)
        .select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))
    )


def count_findings(result: DataFrame, output: str, *fields: str) -> Counter:
    """Assert that the passthrough columns are unchanged, then count rows by ``(doc_id, *fields)``."""
    passthrough_columns = [name for name in CONFLICTING_COLUMNS if name != output]
    assert sorted(result.columns) == sorted(
        ["doc_id", "text", *passthrough_columns, output]
    )
    rows = as_tuples(
        result.select(
            "doc_id",
            *(F.expr(field) for field in fields),
            *(f"`{name}`" for name in passthrough_columns),
        )
    )
    assert all(list(row[1 + len(fields) :]) == passthrough_columns for row in rows)
    return Counter(row[: 1 + len(fields)] for row in rows)
