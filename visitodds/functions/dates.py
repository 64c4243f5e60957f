"""Strict parsing of log dates and times, which are strings without a time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, substring, when

# Spark's cast alone would also accept "2023-11", padded strings, trailing times and the year 0000.
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_TIME_PATTERN = r"\A([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"


def parse_date(column: str) -> Column:
    """Parse a year-month-day string as a date. Return null if invalid."""
    text = col(column)
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_hour(column: str) -> Column:
    """Extract the hour from an hour:minute:second string. Return null if invalid."""
    return regexp_extract(column, _TIME_PATTERN, 1).try_cast("int")


def format_month(date_col: Column) -> Column:
    """Format a date as year-month, such as ``2024-01``. Return ``unknown`` for null."""
    return coalesce(substring(date_col.cast("string"), 1, 7), lit("unknown"))
