"""UTC date keys derived from epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    substring_index,
    when,
    year,
)

SECONDS_PER_DAY = 86_400
UNKNOWN_MONTH = "unknown"


def utc_day(epoch_seconds: Column) -> Column:
    """Return the UTC date, or null if the timestamp is null or out of range."""
    return date_from_unix_date(floor(epoch_seconds / SECONDS_PER_DAY).try_cast("int"))


def _format_month(day: Column) -> Column:
    return coalesce(substring_index(day.cast("string"), "-", 2), lit(UNKNOWN_MONTH))


def utc_month(epoch_seconds: Column) -> Column:
    """Return the UTC month, e.g. ``2017-03``, or ``unknown`` if the timestamp is missing."""
    return _format_month(utc_day(epoch_seconds))


def next_month(month: Column) -> Column:
    """Return the calendar month after ``month``, both in :func:`utc_month` format."""
    return _format_month(add_months(month.try_cast("date"), 1))


def format_report_date(day: Column) -> Column:
    """Format a date for reports with the calendar year and no zero padding, e.g. ``2017-3-9``."""
    return when(day.isNotNull(), concat_ws("-", year(day), F.month(day), F.day(day)))
