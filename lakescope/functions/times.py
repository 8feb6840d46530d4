"""Timestamp helpers. All timestamps are `timestamp_ntz` in UTC, so results do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    left,
    length,
    lit,
    replace,
    right,
    rpad,
    substring,
    substring_index,
    when,
    year,
)

# Sentinel `valid_to` value for open-ended versions.
OPEN_END = "9999-12-31 00:00:00"

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
CLOCK_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIME = rf"\A{DATE_PATTERN}[T ]{CLOCK_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?(?:Z|[+-]{CLOCK_PATTERN})?\z"
_OFFSET_LENGTH = len("+00:00")


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def utc_time(time: datetime | str) -> datetime:
    """Convert a datetime or ISO string to a naive datetime. Timezone-aware values are converted to UTC."""
    time = datetime.fromisoformat(time) if isinstance(time, str) else time
    return time.astimezone(timezone.utc).replace(tzinfo=None) if time.tzinfo else time


def moment(time: datetime | str) -> Column:
    """Return a `timestamp_ntz` literal in UTC."""
    return lit(utc_time(time).isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` in whole seconds, truncated toward zero."""
    return (end - start).cast("bigint")


def time_bucket(time: Column, bucket_seconds: int) -> Column:
    """Return the index of the `bucket_seconds`-wide bucket containing `time`, counted from the Unix epoch."""
    return floor(
        (time - moment("1970-01-01")).cast("decimal(20,6)") / bucket_seconds
    ).cast("bigint")


def _has_offset(text: Column) -> Column:
    return substring(text, -_OFFSET_LENGTH, 1).isin("+", "-")


def has_zone(text: Column) -> Column:
    """Check whether a string accepted by `parse_iso_time` specifies a time zone."""
    return text.endswith("Z") | _has_offset(text)


def parse_iso_time(text: Column) -> Column:
    """Parse `YYYY-MM-DD[T ]HH:MM:SS[.ffffff][Z|+HH:MM|-HH:MM]` to a UTC timestamp, or null for any other input."""
    local_ts = left(text, length(text) - _OFFSET_LENGTH).try_cast("timestamp_ntz")
    adjusted_ts = local_ts - right(text, lit(_OFFSET_LENGTH)).try_cast(
        "interval hour to minute"
    )
    in_range_ts = when(year(adjusted_ts).between(1, 9999), adjusted_ts)
    utc_ts = when(_has_offset(text), in_range_ts).otherwise(
        text.try_cast("timestamp_ntz")
    )
    return when(text.rlike(_ISO_TIME), utc_ts)


def format_iso_seconds(time: Column) -> Column:
    """Format as `YYYY-MM-DDTHH:MM:SS`, truncating fractional seconds."""
    return replace(substring_index(time.cast("string"), ".", 1), lit(" "), lit("T"))


def format_iso_time(time: Column) -> Column:
    """Format as `YYYY-MM-DDTHH:MM:SS`, followed by six-digit microseconds if they are nonzero."""
    text = replace(time.cast("string"), lit(" "), lit("T"))
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)
