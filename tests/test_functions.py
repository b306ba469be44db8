"""Check text, number, date and CSV expressions against Python reference code. Malformed inputs are synthetic."""

import itertools
import re
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions.csv_text import decode_utf8, split_fields, split_records
from tallyhouse.functions.dates import as_date, parse_date, week_start
from tallyhouse.functions.numbers import _extract_number_text, parse_id, parse_measure
from tallyhouse.functions.text import WHITE_SPACE, clean_code, fold
from tallyhouse.session import settings
from tests.support import as_tuples, make_df

LONG_NUMBER_PATTERN = r"\s?[+-]?[0-9]{0,21}\.?[0459]{0,24}([eE][+-]?[0-9]{1,2})?"


def evaluate_expression(spark, expression, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in as_tuples(df.select(expression(F.col("value"))))]


def parse_exact_number(text):
    text = text.strip(WHITE_SPACE)
    return (
        Fraction(text)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
        else None
    )


def expected_measure(text):
    if (number := parse_exact_number(text)) is None:
        return None
    unscaled = int(abs(number) * 10_000 + Fraction(1, 2))
    return (
        Decimal(unscaled if number > 0 else -unscaled).scaleb(-4)
        if unscaled < 10**18
        else None
    )


def expected_id(text):
    number = parse_exact_number(text)
    return (
        int(number)
        if number is not None and number.denominator == 1 and -(2**63) <= number < 2**63
        else None
    )


def expected_records(text):
    """Parse CSV text character by character. Return None for an unclosed quote."""
    records = []
    fields = [""]
    line = ""
    state = "start"
    for token in [*re.findall(r"\r\n|.", text, re.DOTALL), "\n"]:
        if state == "quoted":
            state = "closed" if token == '"' else state
            fields[-1] += "" if token == '"' else token
        elif token == '"' and state in ("start", "closed"):
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif token == ",":
            fields, state = [*fields, ""], "start"
        elif token.endswith("\n"):
            records += [fields] if line.strip(" ") else []
            fields, line, state = [""], "", "start"
            continue
        else:
            fields[-1] += token
            state = "plain"
        line += token
    return None if state == "quoted" else records


def read_csv(text):
    return F.transform(split_records(text), lambda record: split_fields(record))


def test_number_parsing_matches_reference_for_all_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("059.e- ", repeat=length)
    ]
    assert evaluate_expression(spark, parse_measure, texts) == list(
        map(expected_measure, texts)
    )
    assert evaluate_expression(spark, parse_id, texts) == list(map(expected_id, texts))


@hypothesis.settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(hypothesis.HealthCheck),
)
@hypothesis.given(
    st.lists(st.from_regex(LONG_NUMBER_PATTERN, fullmatch=True), min_size=40)
)
def test_number_parsing_handles_long_inputs(spark, texts):
    assert evaluate_expression(spark, parse_measure, texts) == list(
        map(expected_measure, texts)
    )
    assert evaluate_expression(spark, parse_id, texts) == list(map(expected_id, texts))


def test_number_parsing_handles_edge_cases(spark):
    texts = [
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        "9." + "0" * 60,
        "9." + "0" * 60 + "1",
        "0" * 60 + "7",
        "NaN",
        "inf",
        "1d",
        "1,5",
        "٣",
        "99999999999999.99994",
        "99999999999999.99995",
        "1" + "0" * 70 + "e-70",
        "5\n",
    ]
    assert evaluate_expression(spark, parse_measure, texts) == list(
        map(expected_measure, texts)
    )
    assert evaluate_expression(spark, parse_id, texts) == list(map(expected_id, texts))


def test_extreme_exponents_are_parsed_without_expansion(spark):
    texts = [
        "1e999999999",
        "1e-999999999",
        "0e999999999999",
        "1e-999999999999",
        "1e999999999999",
        "10e2147483647",
    ]
    assert evaluate_expression(spark, parse_measure, texts) == [
        None,
        0,
        0,
        0,
        None,
        None,
    ]
    assert evaluate_expression(spark, parse_id, texts) == [
        None,
        None,
        0,
        None,
        None,
        None,
    ]


def test_date_parsing_rejects_invalid_dates_and_extra_characters(spark):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "2024-3-5": date(2024, 3, 5),
        "1500-01-01": date(1500, 1, 1),
    }
    invalid = ["2023-02-29", "2024-13-01", "0000-1-1", "2024", "24-3-5", None]
    invalid += [" 2024-03-05", "2024-03-05\n", "2024-03-05 00:00"]
    assert evaluate_expression(spark, parse_date, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]
    assert [as_date(text) for text in valid] == list(valid.values())
    for text in invalid:
        with pytest.raises(ValueError, match="YYYY-MM-DD"):
            as_date(text)


def test_weeks_start_on_monday_in_any_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        timestamps = [datetime(2025, 3, 9, 23, 59), datetime(2025, 3, 10)]
        assert evaluate_expression(spark, week_start, timestamps, "timestamp_ntz") == [
            date(2025, 3, 3),
            date(2025, 3, 10),
        ]


def test_clean_code_trims_and_lowercases_but_null_tokens_are_case_sensitive(spark):
    texts = [f"{WHITE_SPACE}RÉF 007{WHITE_SPACE}", " N/A ", "Null", WHITE_SPACE, None]
    assert evaluate_expression(spark, clean_code, texts) == [
        "réf 007",
        None,
        "null",
        None,
        None,
    ]


def test_fold_removes_precomposed_and_combining_accents(spark):
    texts = ["Île-de-Côte", "E\N{COMBINING ACUTE ACCENT}TÉ", "İN°Ø"]
    assert evaluate_expression(spark, fold, texts) == ["ile-de-cote", "ete", "in°ø"]


def test_csv_parsing_matches_reference_for_all_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('a,"\n\r ', repeat=length)
    ]
    assert evaluate_expression(spark, read_csv, texts) == list(
        map(expected_records, texts)
    )


def test_csv_parsing_handles_very_long_fields_and_files(spark):
    texts = [
        '"' + 'a""\n' * 100_000 + '",b',
        '"a",b\r\n' * 50_000,
        "\n" * 100_000 + "a" + ',""' * 20_000,
    ]
    expected = [
        [['a"\n' * 100_000, "b"]],
        [["a", "b"]] * 50_000,
        [["a"] + [""] * 20_000],
    ]
    assert evaluate_expression(spark, read_csv, texts) == expected


def test_only_valid_utf8_is_decoded(spark):
    contents = [
        b"\xef\xbb\xbf\xc3\xa9",
        b"\xe9",
        b"\xed\xa0\x80",
        b"\xc0\x80",
        b"a\xc3",
        b"",
    ]
    assert evaluate_expression(spark, decode_utf8, contents, "binary") == [
        "é",
        None,
        None,
        None,
        None,
        "",
    ]


def test_non_numeric_text_becomes_null_before_casting(spark):
    df = spark.createDataFrame([("",), ("12,5",), ("many",), (" 1e2 ",)], "cell string")
    assert [
        number for number, in df.select(_extract_number_text(df.cell)).collect()
    ] == [None, None, None, "1e2"]


def test_clean_code_is_consistent_with_and_without_padding(spark):
    expected = {
        "A b": "a b",
        "A b ": "a b",
        "\tA b": "a b",
        "~É": "~é",
        "NA": None,
        "NA ": None,
        "": None,
    }
    df = spark.createDataFrame([(cell,) for cell in expected], "cell string")
    assert dict(df.select("cell", clean_code(df.cell)).collect()) == expected
