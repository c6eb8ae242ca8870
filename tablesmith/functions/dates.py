"""Partial dates, calendar arithmetic and durations. All functions are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    substring,
    to_date,
    trunc,
    try_element_at,
    when,
    year,
    zeroifnull,
)

from tablesmith.functions.text import parse_digits

# Month abbreviations used in citation records.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

MILLISECONDS_PER_MINUTE = 60_000
MILLISECONDS_PER_HOUR = 3_600_000


def month_number(month_name: Column) -> Column:
    """Return the month number (1 to 12) for an exact match in ``MONTHS``, otherwise null."""
    map_entries = ", ".join(
        f"'{month}', {number}" for number, month in enumerate(MONTHS, start=1)
    )
    return try_element_at(expr(f"map({map_entries})"), month_name)


def parse_partial_date(
    year_col: str, month_col: str, day_col: str, free_text_col: str
) -> dict[str, Column]:
    """Parse string columns into integer ``year``, ``month`` and ``day``, defaulting missing parts to 0.

    An unrecognised month is null. A free-text date such as ``1981 Mar-Apr`` overrides all three parts:
    the year and month are parsed from its prefix, and the day is 0.
    """
    year_text = coalesce(substring(free_text_col, 1, 4), year_col)
    month_text = coalesce(substring(free_text_col, 6, 3), month_col)
    return {
        "year": zeroifnull(parse_digits(year_text, 4, "int")),
        "month": when(isnull(month_text), 0).otherwise(month_number(month_text)),
        "day": zeroifnull(
            when(isnull(free_text_col), parse_digits(col(day_col), 4, "int"))
        ),
    }


def calendar_months_between(start_date: str | Column, end_date: date) -> Column:
    """Count the month boundaries between two dates. Unlike ``months_between``, this ignores the day of the month."""
    return (
        (end_date.year - year(start_date)) * 12 + end_date.month - F.month(start_date)
    )


def month_start(timestamp_col: str | Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(timestamp_col), "month")


def truncate_to_seconds(timestamp_col: str) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` to seconds, avoiding the session time zone conversion in ``date_trunc``."""
    return expr(
        f"`{timestamp_col}` - make_dt_interval(0, 0, 0, extract(SECOND FROM `{timestamp_col}`) % 1)"
    )


def split_duration(millis_col: str) -> dict[str, Column]:
    """Split a duration in milliseconds into whole ``hours`` and remaining whole ``minutes``."""
    return {
        "hours": expr(f"`{millis_col}` div {MILLISECONDS_PER_HOUR}"),
        "minutes": expr(
            f"int(`{millis_col}` % {MILLISECONDS_PER_HOUR} div {MILLISECONDS_PER_MINUTE})"
        ),
    }
