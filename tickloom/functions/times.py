"""Exact arithmetic on timezone-naive timestamps.

Built-ins such as `date_trunc` and `timestampdiff` convert through the session time zone, which
shifts timestamps around DST transitions. These functions use interval arithmetic instead.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.values import as_column

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_UNIX_EPOCH = datetime(1970, 1, 1)
# Index buckets from the minimum date so offsets are non-negative and division always floors.
_ORIGIN = datetime.min

# A zero-padded date with dashes or slashes, then an optional time with up to nanosecond precision.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}(?:-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}"
    r"(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,9})?)?)?\z"
)


def timestamp_literal(dt: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal for a timezone-naive datetime."""
    if dt.tzinfo is not None:
        raise ValueError(f"Times are zone-naive, but got {dt.isoformat()}")
    return F.expr(f"TIMESTAMP_NTZ '{dt.isoformat(sep=' ')}'")


def elapsed(
    start: Column | str, end: Column | str, unit: timedelta = MICROSECOND
) -> Column:
    """Return the number of whole units from `start` to `end`."""
    return F.call_function("div", as_column(end) - as_column(start), F.lit(unit))


def slot(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the clock-aligned bucket of size `width` containing the timestamp."""
    return elapsed(timestamp_literal(_ORIGIN), timestamp, width)


def bucket_start(bucket_index: Column | str, width: timedelta) -> Column:
    """Return the start timestamp for a bucket index produced by `slot`."""
    return timestamp_literal(_ORIGIN) + F.lit(width) * as_column(bucket_index)


def is_aligned(timestamp: Column | str, step: timedelta = HOUR) -> Column:
    """Return whether the timestamp falls exactly on a `step` boundary."""
    return slot(timestamp, MICROSECOND) % (step // MICROSECOND) == 0


def floor_datetime(dt: datetime, step: timedelta = HOUR) -> datetime:
    """Round a Python datetime down to a `step` boundary."""
    return dt - (dt - _ORIGIN) % step


def from_epoch_micros(micros: Column | str) -> Column:
    """Convert microseconds since the Unix epoch to a timezone-naive timestamp."""
    return timestamp_literal(_UNIX_EPOCH) + F.lit(MICROSECOND) * as_column(micros)


def to_event_time(timestamp: Column | str) -> Column:
    """Interpret a naive timestamp as UTC, since watermarks require timezone-aware timestamps."""
    return F.timestamp_micros(elapsed(timestamp_literal(_UNIX_EPOCH), timestamp))


def from_event_time(timestamp: Column | str) -> Column:
    """Convert the result of `to_event_time` back to a timezone-naive timestamp."""
    return from_epoch_micros(F.unix_micros(timestamp))


def parse_time(text: Column | str) -> Column:
    """Trim and parse a year-first timestamp string, returning null if it is invalid.

    Precision is truncated to microseconds. A plain cast would also accept incomplete strings and
    time zone suffixes, producing timestamps that the feed never sent.
    """
    text = F.trim(text)
    normalised = F.replace(text, F.lit("/"), F.lit("-"))
    return F.when(text.rlike(_TIMESTAMP_PATTERN), normalised.try_cast("timestamp_ntz"))


def is_blank(text: Column | str) -> Column:
    """Return whether a timestamp string is null, empty or only spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def parse_time_strict(text: Column | str) -> Column:
    """Parse like `parse_time`, but fail the job if a non-blank string is not a valid timestamp."""
    error_message = F.concat(F.lit("Unreadable time: "), as_column(text))
    return F.when(
        ~is_blank(text), F.coalesce(parse_time(text), F.raise_error(error_message))
    )
