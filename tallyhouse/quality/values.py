"""Type casting and value validation driven by a ``TableSpec``. None of these operations trigger a shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.numbers import MEASURE_TYPE, parse_id, parse_measure
from tallyhouse.functions.text import clean_code, clean_name
from tallyhouse.specs import MAX_QUANTITY, FieldKind, TableSpec

BAD_FORMAT = "bad_format"
MISSING_VALUE = "missing_value"
NEGATIVE_VALUE = "negative_value"
FUTURE_DATE = "future_date"
CONSTRAINT_VIOLATION = "constraint_violation"


@dataclass(frozen=True)
class Rule:
    """A validation rule. A typed row violates it when ``broken`` evaluates to true."""

    reason: str
    column: str | None
    broken: Column


def cast_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast each column in ``spec`` to its declared type. Empty or unparseable values become null."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            f.name: _cast_value(F.col(f.name), dtypes[f.name], f.kind)
            for f in spec.fields
        }
    )


def value_rules(spec: TableSpec, run_date: date) -> list[Rule]:
    """Build rules that reject missing required values, negative numbers and dates after ``run_date``."""
    return [
        *(Rule(MISSING_VALUE, name, F.isnull(name)) for name in spec.required),
        *(
            Rule(NEGATIVE_VALUE, name, F.col(name) < 0)
            for name in spec.of_kind(FieldKind.QUANTITY, FieldKind.MONEY)
        ),
        *(
            Rule(FUTURE_DATE, name, F.col(name) > run_date)
            for name in spec.of_kind(FieldKind.DATE)
        ),
    ]


def format_rules(spec: TableSpec) -> list[Rule]:
    """Build rules that flag unparseable dates and numbers. These explain missing values but do not reject rows."""
    return [
        Rule(BAD_FORMAT, name, F.isnull(name))
        for name in spec.of_kind(FieldKind.DATE, FieldKind.QUANTITY, FieldKind.MONEY)
    ]


def size_rules(spec: TableSpec) -> list[Rule]:
    """Build rules that enforce the length and range limits of the warehouse columns."""
    too_long = {
        f.name: F.length(f.name) > f.max_length for f in spec.fields if f.max_length
    }
    # Quantities are rounded half-up on load.
    too_large = {
        name: F.col(name) >= MAX_QUANTITY + Decimal("0.5")
        for name in spec.of_kind(FieldKind.QUANTITY)
    }
    return [
        Rule(CONSTRAINT_VIOLATION, name, condition)
        for name, condition in (too_long | too_large).items()
    ]


def violates_any(rules: Sequence[Rule]) -> Column:
    """Return a non-null boolean column that is true if the row violates any rule."""
    return F.coalesce(reduce(or_, (rule.broken for rule in rules)), F.lit(False))


def violated_rules(rules: Sequence[Rule]) -> Column:
    """Return an array column with the ``column_name`` and ``reason`` of every rule the row violates."""
    entries = (
        F.when(rule.broken, F.struct(F.lit(rule.column), F.lit(rule.reason)))
        for rule in rules
    )
    return F.array_compact(F.array(*entries)).cast(
        "array<struct<column_name: string, reason: string>>"
    )


def filter_by_value_rules(
    typed_df: DataFrame, spec: TableSpec, run_date: date
) -> DataFrame:
    """Return the typed rows that pass all value rules.

    Uses ``explode`` to drop rows, since a filter would be pushed down below the casts and parse each value repeatedly.
    """
    singleton_if_valid = F.when(
        ~violates_any(value_rules(spec, run_date)), F.array(F.lit(True))
    )
    return typed_df.withColumn("_sound", F.explode(singleton_if_valid)).drop("_sound")


def list_violations(
    df: DataFrame, spec: TableSpec, lineage_columns: Sequence[str], run_date: date
) -> DataFrame:
    """Return one row per input row, column and violated format or value rule, with the original ``raw_value``."""
    raw_values = F.create_map(
        *(
            expr
            for name in spec.columns
            for expr in (F.lit(name), F.col(name).cast("string"))
        )
    )
    rules = [*format_rules(spec), *value_rules(spec, run_date)]
    return (
        cast_columns(df.withColumn("raw", raw_values), spec)
        .select(
            *lineage_columns,
            "raw",
            F.inline(F.when(violates_any(rules), violated_rules(rules))),
        )
        .select(
            *lineage_columns,
            "column_name",
            "reason",
            F.col("raw")[F.col("column_name")].alias("raw_value"),
        )
    )


def _cast_value(value: Column, data_type: str, kind: FieldKind) -> Column:
    match kind, data_type:
        case FieldKind.NAME, _:
            return F.nullif(clean_name(value), F.lit(""))
        case FieldKind.CODE, _:
            return clean_code(value)
        case FieldKind.DATE, "string":
            return parse_date(value)
        case FieldKind.DATE, _:
            return value.cast("date")
        case FieldKind.ID | FieldKind.QUANTITY, "bigint":
            return value
        case FieldKind.ID, _:
            return parse_id(value.cast("string"))
        case _, "string":
            return parse_measure(value)
        case _:
            return value.try_cast(MEASURE_TYPE)
