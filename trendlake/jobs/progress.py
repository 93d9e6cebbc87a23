"""Look up the high-water marks of previous runs."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from trendlake.sources.lake import AnyTable

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def get_max_timestamp(table: AnyTable, column: str) -> datetime | None:
    """Return the maximum value of a timestamp column, or None if the table is missing or empty."""
    if not table.exists():
        return None
    # Collect epoch microseconds, because PySpark converts timestamps to the driver's local time zone.
    (micros,) = (
        table.read(f"{column} TIMESTAMP").select(F.unix_micros(F.max(column))).first()
    )
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)
