"""UTC timestamp parsing, conversion and formatting, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    replace,
    rpad,
    substring_index,
    timestamp_add,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
ISO_SECONDS_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"


def micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def to_epoch_seconds(dt: datetime) -> int:
    """Convert a datetime to epoch seconds, dropping fractional seconds."""
    return int(as_utc(dt).replace(microsecond=0).timestamp())


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return lit(as_utc(dt))


def parse_utc(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ssZ`` as a timestamp, returning null for any other input."""
    text = col(text) if isinstance(text, str) else text
    return when(text.rlike(rf"\A{ISO_SECONDS_PATTERN}Z\z"), text.try_cast("timestamp"))


def parse_utc_seconds(text: Column | str) -> Column:
    """Parse like :func:`parse_utc`, but return epoch seconds."""
    return unix_seconds(parse_utc(text))


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.fraction]`` as a ``timestamp_ntz``; null for any other input."""
    return when(
        text.rlike(rf"\A{ISO_SECONDS_PATTERN}(\.\d+)?\z"),
        text.try_cast("timestamp_ntz"),
    )


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return to_utc_timestamp_ntz(timestamp).cast("date")


def format_timestamp_ntz(timestamp_ntz: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss.SSSSSS``.

    Avoids ``date_format``, which converts through the session time zone and shifts timestamps that
    fall into a daylight-saving gap.
    """
    text = timestamp_ntz.cast("string")
    fraction = when(text.contains("."), substring_index(text, ".", -1)).otherwise("")
    return concat(substring_index(text, ".", 1), lit("."), rpad(fraction, 6, "0"))


def format_utc(timestamp: Column | str, precision: str = "seconds") -> Column:
    """Format a timestamp as ISO-8601 ending in Z, at ``seconds`` or ``microseconds`` precision."""
    if precision not in ("seconds", "microseconds"):
        raise ValueError(f"unknown precision {precision!r}")
    text = replace(
        format_timestamp_ntz(to_utc_timestamp_ntz(timestamp)), lit(" "), lit("T")
    )
    if precision == "seconds":
        text = substring_index(text, ".", 1)
    return concat(text, lit("Z"))
