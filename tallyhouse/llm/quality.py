"""Judging texts by a table of thresholds, compiled into one projection of built-in functions.

The measures follow Rae et al., "Scaling Language Models: Methods, Analysis & Insights from Training Gopher" (2021).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import WORD_PATTERN, let, whole_text, split_words


@dataclass(frozen=True)
class QualityRule:
    """A text passes if the count named ``count``, divided by the one named ``per``, lies within the bounds."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def broken(self, counts: Column) -> Column:
        """Compared in whole numbers, so a ratio that is exactly on a bound passes, and so does 0 out of 0."""
        value = counts[self.count]
        base = counts[self.per] if self.per else F.lit(1)
        broken = F.lit(False)
        for bound, sign in ((self.least, -1), (self.most, 1)):
            if bound is not None:
                exact = Fraction(bound).limit_denominator()
                broken |= (
                    sign * (value * exact.denominator - base * exact.numerator) > 0
                )
        return broken


BASE_RULES = (
    QualityRule("too_short", "n_words", least=50),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", most=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", least=3, most=12),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("few_letters", "n_letters", per="word_chars", least=0.6),
    QualityRule("capitals", "n_capitals", per="n_letters", most=0.4),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)

# The commonest function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with as be by this are from have "
    "le la les de des du et un une en que qui dans pour par sur au est "
    "der die das und den ein eine zu von mit ist nicht sich auf für "
    "el los las y del se por con una para es no"
).split()

_PHRASE_WORDS = 3


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
    output: str = "quality",
) -> DataFrame:
    """Add a struct of the text's ``counts``, the names of the rules that it ``failed``, and whether it is ``kept``.

    Each row is judged alone and whole, with no shuffle, so ids, repeated rows and an empty corpus make no difference.
    Null and empty texts count 0 of everything, and a ratio exactly on its bound passes. Other columns pass through.
    """

    def verdict(counts: Column) -> Column:
        names = F.array(
            *(F.when(rule.broken(counts), rule.name) for rule in rules)
        ).cast("array<string>")
        failed = F.filter(names, lambda name: name.isNotNull())
        return F.struct(
            counts.alias("counts"),
            failed.alias("failed"),
            (F.size(failed) == 0).alias("kept"),
        )

    def measured(text: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        return let(
            split_words(text),
            lambda words: let(
                lines, lambda lines: _compute_counts(text, words, lines, stop_words)
            ),
        )

    return documents.withColumn(output, let(let(whole_text(), measured), verdict))


def _compute_counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    def lines_like(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    word_chars = F.length(F.array_join(words, ""))
    counts = {
        "n_words": F.size(words),
        "word_chars": word_chars,
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_phrase_words(words),
        "n_letters": word_chars
        - F.regexp_count(text, F.lit(r"[^\p{L}\x20\x09-\x0D\p{M}]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stop_words": F.size(
            F.filter(words, lambda word: F.lower(word).isin(*stop_words))
        ),
        "n_lines": F.size(lines),
        "n_bullet_lines": lines_like(r"^\s*+[-*•‣◦]\s"),
        "n_ellipsis_lines": lines_like(r"(?s)^.*+(?<=(?:\.\.\.|…)\s{0,3})"),
    }
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _count_repeated_phrase_words(words: Column) -> Column:
    """How many words lie in a phrase that the text holds twice or more.

    Sorting numbers is cheap, so the phrases are first sorted by a hash, with their position in its low bits. Only
    those next to an equal hash are then sorted, and told apart, by their words.
    """

    def phrase(at: Column) -> list[Column]:
        return [words[at + step] for step in range(_PHRASE_WORDS)]

    def spelled_out(entry: Column) -> Column:
        at = entry.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(F.concat_ws(" ", *phrase(at)).alias("phrase"), at.alias("at"))

    starts = F.sequence(F.lit(0), F.size(words) - _PHRASE_WORDS)
    hashed = F.transform(
        starts, lambda at: F.shiftleft(F.xxhash64(*phrase(at)), 32).bitwiseOR(at)
    )
    suspects = F.transform(
        _keep_duplicates(hashed, lambda entry: F.shiftright(entry, 32)), spelled_out
    )
    repeats = _keep_duplicates(suspects, lambda entry: entry["phrase"])
    covered = F.flatten(
        F.transform(
            repeats,
            lambda entry: F.array(*(entry["at"] + n for n in range(_PHRASE_WORDS))),
        )
    )
    return F.when(
        F.size(words) > _PHRASE_WORDS, F.size(F.array_distinct(covered))
    ).otherwise(0)


def _keep_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
    """The entries whose key another has too. They must sort by that key first."""

    def beside_equal(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return (key(entry) == key(F.get(ordered, at - 1))) | (
                key(entry) == key(F.get(ordered, at + 1))
            )

        return F.filter(ordered, has_twin)

    return let(F.sort_array(entries), beside_equal)
