"""Column expressions for dates and ``timestamp_ntz`` values. All are independent of the session time zone."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    hour,
    lit,
    make_dt_interval,
    struct,
    to_date,
    trunc,
    try_to_date,
    when,
)

SECONDS_PER_HOUR = 3600


class DateFormat(NamedTuple):
    """A Spark date pattern and a regex that a string must match before the pattern is tried."""

    pattern: str
    shape: str


_YEAR_REGEX = r"(?!0000)\d{4}"
ISO_FORMAT = DateFormat("yyyy-M-d", rf"{_YEAR_REGEX}-\d\d?-\d\d?")

# Formats for manually entered dates, in priority order: day-first takes precedence over month-first.
MANUAL_ENTRY_FORMATS = (
    ISO_FORMAT,
    DateFormat("dd/MM/yyyy", rf"\d\d/\d\d/{_YEAR_REGEX}"),
    DateFormat("MM/dd/yyyy", rf"\d\d/\d\d/{_YEAR_REGEX}"),
    DateFormat("yyyy/MM/dd", rf"{_YEAR_REGEX}/\d\d/\d\d"),
    DateFormat("dd.MM.yyyy", rf"\d\d\.\d\d\.{_YEAR_REGEX}"),
    DateFormat("dd-MMM-yyyy", rf"\d\d-[A-Za-z]{{3}}-{_YEAR_REGEX}"),
    DateFormat("yyyyMMdd", rf"{_YEAR_REGEX}\d{{4}}"),
)


def _parse_with_format(text: Column, date_format: DateFormat) -> Column:
    # For ISO dates, a cast is several times faster than pattern-based parsing.
    parsed = (
        text.try_cast("date")
        if date_format == ISO_FORMAT
        else try_to_date(text, date_format.pattern)
    )
    return when(text.rlike(rf"\A{date_format.shape}\z"), parsed)


def parse_date(text: Column, formats: Sequence[DateFormat] = (ISO_FORMAT,)) -> Column:
    """Parse with the first format that matches the full string and yields a valid date, or return null."""
    return coalesce(*(_parse_with_format(text, date_format) for date_format in formats))


def parse_date_with_format_no(text: Column, formats: Sequence[DateFormat]) -> Column:
    """Like :func:`parse_date`, but return a struct of ``parsed_date`` and the 1-based ``format_no``."""
    attempts = []
    for format_no, date_format in enumerate(formats, start=1):
        parsed = _parse_with_format(text, date_format)
        result = struct(parsed.alias("parsed_date"), lit(format_no).alias("format_no"))
        attempts.append(when(parsed.isNotNull(), result))
    return coalesce(*attempts)


def timestamp_lit(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def interval_lit(value: timedelta) -> Column:
    """Return an interval literal that can be added to a timestamp or compared with a timestamp difference."""
    return expr(f"INTERVAL '{value.total_seconds():.6f}' SECOND")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the exact number of seconds between two timestamp columns as a decimal."""
    return (col(end_col) - col(start_col)).cast("decimal(18,6)")


def seconds_to_hours(seconds: Column) -> Column:
    """Convert seconds to fractional hours."""
    return seconds.cast("double") / SECONDS_PER_HOUR


def time_bucket(
    timestamp_col: str, bucket_size: timedelta = timedelta(minutes=1)
) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return call_function(
        "div",
        col(timestamp_col) - timestamp_lit(datetime.min),
        interval_lit(bucket_size),
    )


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which depends on the session time zone."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(to_date(date_col), "week")


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return trunc(to_date(date_col), "month")
