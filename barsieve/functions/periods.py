"""UTC calendar arithmetic on epoch values, so results do not depend on the session time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    next_day,
    quarter,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    year,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

TIMEFRAME_SECONDS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


def period_index(ts: Column | str, seconds: Column | int) -> Column:
    """Return the number of whole periods between the Unix epoch and a timestamp."""
    return floor(unix_seconds(ts) / seconds)


def period_start(ts: Column | str, seconds: Column | int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period."""
    return timestamp_seconds(period_index(ts, seconds) * seconds)


def add_seconds(ts: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, unaffected by daylight saving transitions."""
    return timestamp_micros(unix_micros(ts) + seconds * MICROS_PER_SECOND)


def utc_date(ts: Column | str) -> Column:
    return date_from_unix_date(period_index(ts, DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(ts), "month")


def week_end(ts: Column | str) -> Column:
    """Return the Sunday that ends a timestamp's Monday-to-Sunday week."""
    return next_day(date_sub(utc_date(ts), 1), "Sun")


def week_no(ts: Column | str) -> Column:
    """Return the index of a timestamp's Monday-to-Sunday week. Week 0 starts on 1969-12-29."""
    return floor((unix_seconds(ts) + 3 * DAY) / (7 * DAY))


def week_index_to_end_date(week_index: Column) -> Column:
    return date_from_unix_date((week_index * 7 + 3).cast("int"))


def quarter_index(ts: Column | str) -> Column:
    """Return a sequential quarter index: `year * 4` plus the zero-based quarter."""
    return year(utc_date(ts)) * 4 + quarter(utc_date(ts)) - 1


def utc_midnight(day: Column | date) -> Column:
    """Return the timestamp at the start of a UTC date."""
    if isinstance(day, date):
        return lit(datetime.combine(day, time(), timezone.utc))
    return timestamp_seconds(unix_date(day).cast("long") * DAY)
