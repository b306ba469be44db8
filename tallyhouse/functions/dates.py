"""Date parsing and calendar bucketing for reports, independent of the session time zone."""

import re
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


def parse_date(text: Column) -> Column:
    """Parse a year-month-day string, returning null if the date is invalid or has surrounding characters."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def as_date(value: date | str) -> date:
    """Convert a parameter to a date. Raises ``ValueError`` if it is not a valid date."""
    if isinstance(value, date):
        return value.date() if isinstance(value, datetime) else value
    error_message = f"{value!r} is not a date written as YYYY-MM-DD"
    if not isinstance(value, str) or not re.fullmatch(_DATE_PATTERN, value):
        raise ValueError(error_message)
    try:
        return date(*map(int, value.split("-")))
    except ValueError as error:
        raise ValueError(error_message) from error


def week_start(moment: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    day = moment.cast("date")
    return F.date_sub(day, F.weekday(day))


def month_start(moment: Column) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return F.trunc(moment.cast("date"), "month")


def month_label(day: Column) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.substring_index(day.cast("string"), "-", 2)


def one_month() -> Column:
    """Return a one-month interval for use as a ``sequence`` step."""
    return F.make_ym_interval(months=F.lit(1))
