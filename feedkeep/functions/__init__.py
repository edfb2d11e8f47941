"""Column expressions: event order, UTC time buckets, text limits and JSON types."""

from feedkeep.functions.columns import (
    chars_without_trailing_spaces,
    event_number,
    hours_between,
    normalized_name,
    seconds_between,
    utc_date,
    utc_hour_start,
    utf8_bytes,
)

__all__ = [
    "chars_without_trailing_spaces",
    "event_number",
    "hours_between",
    "normalized_name",
    "seconds_between",
    "utc_date",
    "utc_hour_start",
    "utf8_bytes",
]
