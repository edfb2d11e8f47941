"""Column expressions shared by the feed jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Dates and hours are computed from epoch microseconds, which
makes them UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_number(c: str | Column = "event_id") -> Column:
    """An event id given as decimal text, read as a 64-bit number (NULL if it is not one)."""
    return col_of(c).try_cast("bigint")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_start(ts: str | Column) -> Column:
    """The start of the UTC hour holding a timestamp."""
    micros = F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR)
    return F.timestamp_micros(micros.cast("bigint"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (truncated toward zero)."""
    diff = F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))
    return (diff / F.lit(MICROS_PER_SECOND)).cast("bigint")


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Exact hours from ``start`` to ``end`` as a double."""
    diff = F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))
    return diff.cast("double") / F.lit(float(MICROS_PER_HOUR))


def chars_without_trailing_spaces(c: str | Column) -> Column:
    """Length in Unicode code points once trailing spaces are ignored, as VARCHAR limits count."""
    return F.char_length(F.rtrim(col_of(c)))


def utf8_bytes(c: str | Column) -> Column:
    """Length in UTF-8 bytes, as TEXT limits count."""
    return F.octet_length(col_of(c))


def normalized_name(c: str | Column) -> Column:
    """Surrounding white space removed and lower-cased, for case-insensitive name keys."""
    return F.lower(F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", ""))
