"""Reading numbers from text, and exact money arithmetic.

Text is never read through a double, which would accept ``NaN``, ``inf`` and ``1d`` and lose digits.
Text that is not a number becomes null; nothing here raises, whatever the session's ANSI mode.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURE_TYPE = "decimal(18,4)"
ROUNDED_TOTAL_TYPE = "decimal(38,2)"

_PADDING = r"\p{IsWhite_Space}*+"
_DIGITS = r"(?:\d++\.?\d*+|\.\d++)"
# A longer exponent would stall or break the cast. With one, a number is either far too large or as good as 0.
_NUMBER = rf"\A{_PADDING}([+-]?{_DIGITS}(?:[eE][+-]?0*\d{{1,5}})?){_PADDING}\z"
_ZERO_OR_UNDERFLOW = rf"\A{_PADDING}[+-]?(?:(?=[0.]++[eE]){_DIGITS}[eE][+-]?\d++|{_DIGITS}[eE]-0*+\d{{6,}}+){_PADDING}\z"
# Nearly all values look like this and need a single cast.
_PLAIN_MEASURE = r"\A\d{1,13}(?:\.\d{1,4})?\z"
_PLAIN_ID = r"\A\d{1,18}\z"


def parse_measure(text: Column) -> Column:
    """A quantity or price, rounded half-up to four decimals; null from 10^14 in magnitude."""
    return (
        F.when(text.rlike(_PLAIN_MEASURE), text)
        .otherwise(_apply_without_codegen(_extract_number_text, text))
        .try_cast(MEASURE_TYPE)
    )


def parse_id(text: Column) -> Column:
    """A whole number that fits 64 bits, however it is spelled: ``09``, ``9.0`` and ``9`` agree."""
    return F.when(text.rlike(_PLAIN_ID), text.cast("bigint")).otherwise(
        _apply_without_codegen(_parse_exact_integer, text)
    )


def round_quantity(quantity: Column) -> Column:
    """A quantity as it is loaded: rounded half-up to a whole number."""
    return F.round(quantity, 0).cast("bigint")


def line_amount() -> Column:
    """``quantity`` times ``unit_price``, exactly."""
    return F.col("quantity") * F.col("unit_price")


def round_to_cents(amount: Column) -> Column:
    """An amount rounded half-up to two decimals. Apply it once, after summing."""
    return F.round(amount, 2).cast(ROUNDED_TOTAL_TYPE)


def _apply_without_codegen(
    function: Callable[[Column], Column], value: Column
) -> Column:
    """``function(value)``, kept out of the generated code.

    Inlined for every column, the rare paths make one huge method, in which all rows can be four times slower.
    """
    return F.transform(F.array(value), function)[0]


def _parse_exact_integer(text: Column) -> Column:
    nearest = _extract_number_text(text).try_cast("decimal(19,0)")
    return F.when(
        _significant_digits(text) == _significant_digits(nearest.cast("string")),
        nearest.try_cast("bigint"),
    )


def _extract_number_text(text: Column) -> Column:
    """The number in ``text``, in a form that is safe to cast; null if there is none.

    Empty text would cast to null as well, but by way of an exception, which costs more than reading many good rows.
    """
    return F.nullif(
        F.regexp_extract(F.regexp_replace(text, _ZERO_OR_UNDERFLOW, "0"), _NUMBER, 1),
        F.lit(""),
    )


def _significant_digits(number: Column) -> Column:
    """The digits from the first to the last non-zero one. Rounding a fraction always changes them."""
    return F.btrim(F.regexp_replace(number, r"[eE].*|\D", ""), F.lit("0"))
