"""Date ranges for filtering reports."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import as_date


class Period:
    """An inclusive date range that may be unbounded on one side.

    Reversed bounds are swapped. Raises ``ValueError`` if a date is invalid or both bounds are missing.
    """

    def __init__(self, start: date | str | None = None, end: date | str | None = None):
        if not start and not end:
            raise ValueError("a period needs a start, an end or both")
        bounds = [as_date(bound) if bound else None for bound in (start, end)]
        self.start, self.end = sorted(bounds) if start and end else bounds

    @property
    def label(self) -> str:
        """The period label used in export names."""
        if self.start and self.end:
            return f"{self.start}_{self.end}"
        return f"sup_{self.start}" if self.start else f"inf_{self.end}"

    def contains(self, date_column: Column) -> Column:
        if self.start and self.end:
            return date_column.between(self.start, self.end)
        return date_column >= self.start if self.start else date_column <= self.end


def orders_in_periods(orders: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return one row per order and ``period`` containing its date, so a single scan covers all periods."""
    if not periods:
        raise ValueError("at least one period is needed")
    conditions = {
        period.label: period.contains(F.col("order_date")) for period in periods
    }
    labels = F.array(
        *(F.when(condition, label) for label, condition in conditions.items())
    )
    return (
        orders.filter(reduce(or_, conditions.values()))
        .withColumn("period", F.explode(labels))
        .dropna(subset="period")
    )
