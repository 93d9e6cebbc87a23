"""Timestamp parsing, formatting and truncation. Everything is in UTC, regardless of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.columns import ColumnOrName, to_column

HOUR = 3600
DAY = 24 * HOUR

# The exact formats of the two timestamp strings in a message: 2024-03-01 10:20:30 and 2024-03-01T10:20:30Z.
_INGESTED_AT_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_PUBLISHED_AT_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_DATE_AND_TIME_LENGTH = 19


def _parse_utc(text: Column, pattern: str) -> Column:
    # Casting is much faster than parsing with a datetime format, but lenient, so validate with a regex.
    timestamp_ntz = text.substr(1, _DATE_AND_TIME_LENGTH).try_cast("timestamp_ntz")
    return F.when(
        text.rlike(pattern), F.timestamp_seconds(F.unix_timestamp(timestamp_ntz))
    )


def parse_ingested_at(text: ColumnOrName) -> Column:
    """Parse an observation timestamp, returning null for an unexpected format or an invalid time."""
    return _parse_utc(to_column(text), _INGESTED_AT_PATTERN)


def parse_published_at(text: ColumnOrName) -> Column:
    """Parse a publication timestamp, returning null for fractional seconds, numeric offsets or invalid times."""
    return _parse_utc(to_column(text), _PUBLISHED_AT_PATTERN)


def format_ingested_at(time: ColumnOrName) -> Column:
    """Format a timestamp for a message, with second precision and no time zone."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(time), epoch).cast("string")


def time_bucket(time: ColumnOrName, seconds: int) -> Column:
    """Round a timestamp down to a multiple of `seconds`."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / seconds) * seconds)


def hour_bucket(time: ColumnOrName) -> Column:
    """Round a timestamp down to the hour."""
    return time_bucket(time, HOUR)


def utc_date(time: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / DAY).cast("int"))


def second_of_day(time: ColumnOrName) -> Column:
    """Return the number of whole seconds since midnight."""
    return F.pmod(F.unix_seconds(time), DAY)


def end_of_day(time: ColumnOrName) -> Column:
    """Return the next midnight after a timestamp."""
    return add_seconds(time_bucket(time, DAY), DAY)


def add_seconds(time: ColumnOrName, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp, preserving sub-second precision."""
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(seconds).cast("long") * 1_000_000
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, after truncating both to whole seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the hours from `start` to `end`, rounded down."""
    return F.floor(seconds_between(start, end) / HOUR)


def as_utc(dt: datetime) -> datetime:
    """Interpret a naive datetime as UTC. Timezone-aware datetimes are returned unchanged."""
    return dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_or_now(dt: datetime | None) -> Column:
    """Return `dt` as a timestamp literal, or the current query or micro-batch timestamp if it is None."""
    return (
        F.current_timestamp()
        if dt is None
        else F.lit(as_utc(dt).isoformat()).cast("timestamp")
    )


def with_run_timestamp(
    df: DataFrame, col_name: str, clock: datetime | None = None
) -> DataFrame:
    """Add the run timestamp as column `col_name`. Pass `clock` to make the run reproducible."""
    return df.withColumn(col_name, timestamp_or_now(clock))
