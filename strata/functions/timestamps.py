"""Strict timestamp parsing and calendar keys that do not depend on the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DD, optionally followed by a space or 'T' and HH:MM:SS with up to six
# fraction digits. Other layouts (such as DD/MM/YYYY HH:MM) are not accepted.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)?$"

# The same layout for the datetime parser, with an explicit UTC offset appended
# so the wall-clock time is read as UTC whatever the session time zone.
_PARSE_FORMAT = "yyyy-MM-dd[ HH:mm:ss[.SSSSSS]] Z"

_MICROS_PER_DAY = 86_400_000_000


def parse_timestamp(col: Column | str) -> Column:
    """Parse text as a UTC wall-clock time; anything unparsable gives NULL.

    Spaces around the text are ignored and a date alone means midnight. One
    regular-expression test checks the layout; the datetime parser (strict
    resolver) then rejects impossible values such as month 13, hour 24,
    second 60 or 29 February of a common year. Never raises, whatever the
    session's ANSI setting.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.trim(c)
    return F.when(
        text.rlike(TIMESTAMP_PATTERN),
        F.try_to_timestamp(F.concat(F.translate(text, "T", " "), F.lit(" +0000")),
                           F.lit(_PARSE_FORMAT)),
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the instant's UTC calendar month."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
