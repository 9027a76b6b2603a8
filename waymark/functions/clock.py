"""Date and time zone expressions. The session time zone must be UTC."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    current_timestamp,
    floor,
    from_utc_timestamp,
    lit,
    map_from_arrays,
    to_date,
    trunc,
    try_element_at,
    unix_seconds,
)

from waymark.functions.columns import ColumnOrName, as_column

DEFAULT_TIMEZONE = "Australia/Sydney"


def local_time(timestamp: ColumnOrName, timezone: ColumnOrName) -> Column:
    """Convert a UTC timestamp to local time in ``timezone``. Local times repeat when daylight saving ends."""
    return from_utc_timestamp(timestamp, as_column(timezone))


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC, regardless of the system time zone."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def timestamp_or_now(dt: datetime | None = None) -> Column:
    """Return ``dt`` as a timestamp literal, or the query start time if it is None."""
    return current_timestamp() if dt is None else lit(as_utc(dt))


def month_start(timestamp: ColumnOrName) -> Column:
    return trunc(to_date(timestamp), "month")


def time_bucket(timestamp: ColumnOrName, seconds: int = 3600) -> Column:
    """Return the index of the fixed-width bucket that contains a timestamp, counted from the epoch."""
    return floor(unix_seconds(timestamp) / seconds)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_seconds(end) - unix_seconds(start)


def city_timezone(
    city: ColumnOrName, timezones: Mapping[str, str], default: str = DEFAULT_TIMEZONE
) -> Column:
    """Look up a time zone by exact city name, falling back to ``default`` for unknown or null names."""
    if not timezones:
        return lit(default)
    timezone_map = map_from_arrays(lit(list(timezones)), lit(list(timezones.values())))
    return coalesce(try_element_at(timezone_map, as_column(city)), lit(default))
