"""Licence detection by matching digests of normalized text.

Normalization follows the SPDX matching guidelines: case, whitespace, punctuation, list markers, copyright lines
and variant spellings are ignored. Any other change of wording prevents a match.
"""

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import KEY, attach, select_keyed_bytes, text_bytes
from tallyhouse.llm.known_licenses import iter_license_texts
from tallyhouse.llm.tasks import flat_map, map_values, materialize_in_small_batches
from tallyhouse.session import create_literal_df
from tallyhouse.storage.scratch import materialize

# Maps each variant spelling to its canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "centre": "center",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

_RIGHTS_RESERVED = "allrightsreserved"
_WORD = re.compile(r"\w+")
# Ordinary licence lines can also start with "copyright" or "(c)", so a notice must continue with a symbol or a year.
_COPYRIGHT_LINE = re.compile(
    r"[^\w(©]*+(?:©|\(c\)\s*+\d{4}|copyright[\s:]*+(?:©|\(c\)|\d{4}|[<\[{]))"
)
_LIST_MARKER = re.compile(r"\W*+(?:\d{1,2}|[a-h]|i{1,3}|iv)[.)]\s++(?=[^\W\d])")
# Parenthesized list markers match anywhere in a line, so line wrapping does not affect them.
_BRACKETED_MARKER = re.compile(r"\((?<!\S.)(?:\d{1,2}|[a-h]|i{1,3}|iv)\)(?!\S)")
# A number that wraps onto a new line after one of these words is part of the sentence, not a list marker.
_NUMBER_PREFIXES = ("section", "sections", "clause", "paragraph", "article", "version")


def scan_licenses(
    documents: DataFrame, known_df: DataFrame | None = None, output: str = "licensing"
) -> DataFrame:
    """Match each document against ``known_df`` (``license``, ``text``), which defaults to the common licences.

    Licence terms often appear in their own paragraph or line, so each full paragraph and line is matched as well.
    Adds a struct column with the sorted ``licenses`` found and the ``matches`` with their first and last line numbers
    (1-based). If the entire text matches a licence, ``whole_text`` is true and paragraph and line matches are omitted.

    Null and empty texts never match, and long texts are not truncated. Reference texts that are null, empty or have no
    licence name are ignored, and a text listed under several licences matches all of them. Ids do not affect matching,
    so rows with null ids and duplicate rows are scanned normally. Empty input returns an empty result. Other columns
    are preserved.
    """
    spark = documents.sparkSession
    known_df = (
        create_literal_df(spark, iter_license_texts(), "license string, text string")
        if known_df is None
        else known_df
    )
    output_col = F.col(output)
    matches = F.coalesce(output_col["matches"], F.array())
    result = F.struct(
        F.sort_array(F.array_distinct(matches["license"])).alias("licenses"),
        F.coalesce(output_col["whole_text"], F.lit(False)).alias("whole_text"),
        matches.alias("matches"),
    )
    matches_df = materialize_in_small_batches(
        spark, lambda: _find_licenses(documents, known_df)
    )
    return attach(
        documents, matches_df, F.struct("whole_text", "matches"), output
    ).withColumn(output, result)


def read_license_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read reference texts for ``scan_licenses`` from ``<identifier>.txt`` files, as in the SPDX licence list."""
    texts_df = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return texts_df.select(
        F.regexp_replace(file_name, r"\.txt$", "").alias("license"),
        F.col("value").alias("text"),
    )


def canonical_digest(data: bytes) -> bytes | None:
    """Return the digest of the full normalized text, or None if it is empty after normalization."""
    return _hash_lines(_normalize_lines(data))


def _find_licenses(documents: DataFrame, known_df: DataFrame) -> DataFrame:
    digests_df = known_df.select(
        "license", map_values(canonical_digest, "binary", text_bytes()).alias("digest")
    )
    # Materialize so Spark has size statistics to choose between a broadcast join and a shuffle join.
    digests_df = materialize(digests_df.distinct()).dropna()
    segment_schema = "digest binary, first_line int, last_line int, entire boolean"
    hits_df = flat_map(
        select_keyed_bytes(documents), KEY, _iter_segments, segment_schema
    ).join(digests_df, "digest")
    match = F.struct("first_line", "last_line", "license")
    matches = F.when(
        F.bool_or("entire"), F.collect_set(F.when(F.col("entire"), match))
    ).otherwise(F.collect_set(match))
    return hits_df.groupBy(*KEY).agg(
        F.bool_or("entire").alias("whole_text"), F.sort_array(matches).alias("matches")
    )


def _normalize_lines(data: bytes) -> list[str]:
    lines = []
    for line in (
        data.decode(errors="replace")
        .lower()
        .replace(" & ", " and ")
        .replace("_", " ")
        .split("\n")
    ):
        cleaned = _BRACKETED_MARKER.sub("", line)
        marker = (
            None
            if lines and lines[-1].endswith(_NUMBER_PREFIXES)
            else _LIST_MARKER.match(cleaned)
        )
        words = _WORD.findall(cleaned, marker.end() if marker else 0)
        canonical = "".join(map(EQUIVALENT_SPELLINGS.get, words, words))
        if _COPYRIGHT_LINE.match(line):
            canonical = _RIGHTS_RESERVED if _RIGHTS_RESERVED in canonical else ""
        lines.append(canonical)
    return lines


def _hash_lines(lines: list[str]) -> bytes | None:
    """Hash the lines, ignoring "all rights reserved" as part of the copyright notice unless it is the only content."""
    text = "".join(lines)
    return (
        sha256(
            (text.replace(_RIGHTS_RESERVED, "") or _RIGHTS_RESERVED).encode()
        ).digest()[:16]
        if text
        else None
    )


def _iter_segments(data: bytes) -> Iterator[tuple]:
    """Yield the digest, line range and full-text flag for the entire text, each paragraph and each line."""
    lines = _normalize_lines(data)
    nonempty = [i for i, line in enumerate(lines) if line]
    if not nonempty:
        return
    paragraphs = [
        list(run)
        for has_words, run in groupby(range(len(lines)), lambda i: bool(lines[i]))
        if has_words
    ]
    full_range = (nonempty[0], nonempty[-1])
    for first, last in {
        full_range,
        *((run[0], run[-1]) for run in paragraphs),
        *zip(nonempty, nonempty),
    }:
        yield _hash_lines(lines[first : last + 1]), first + 1, last + 1, (
            first,
            last,
        ) == full_range
