"""Timestamp, UTC date and date key expressions. All are independent of the session time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    floor,
    lit,
    month,
    octet_length,
    overlay,
    substr,
    timestamp_micros,
    trim,
    trunc,
    unix_micros,
    unix_seconds,
    when,
    year,
)

# Durations in microseconds, the resolution of a Spark timestamp.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Spark's dayofweek values for Sunday and Saturday.
WEEKEND_DAYS = (1, 7)

_ISO_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?\z"
_AFTER_MINUTES = len("yyyy-MM-dd HH:mm") + 1


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp, assuming UTC if it has no offset. Invalid input yields null.

    Seconds are optional, and an offset may be ``Z``, ``+02``, ``+0200`` or ``+02:00``. The format is
    validated first because Spark's cast also accepts ``2026`` and parses ``10:15`` as today.
    """
    text = trim(text)
    suffix = substr(text, lit(_AFTER_MINUTES))
    # Spark's cast accepts a time zone only after the seconds, so add them if missing.
    with_seconds = (
        when(suffix.startswith(":"), text)
        .when(octet_length(text) == len("yyyy-MM-dd"), concat(text, lit("T00:00:00")))
        .otherwise(overlay(text, lit(":00"), _AFTER_MINUTES, 0))
    )
    default_zone = when(
        text.endswith("Z") | suffix.contains("+") | suffix.contains("-"), ""
    ).otherwise("Z")
    # Fast path: the two most common formats skip the normalization above.
    length = octet_length(text)
    length_with_seconds = len("yyyy-MM-dd HH:mm:ss")
    normalized = (
        when((length > length_with_seconds) & text.endswith("Z"), text)
        .when(
            (length == length_with_seconds) & suffix.startswith(":"),
            concat(text, lit("Z")),
        )
        .otherwise(concat(with_seconds, default_zone))
    )
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), normalized.try_cast("timestamp"))


def utc_midnight(day: date) -> Column:
    """Return the start of a UTC day as a timestamp literal, which allows predicate pushdown."""
    return lit(datetime.combine(day, time.min, timezone.utc))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def add_micros(instant: Column | str, micros: int) -> Column:
    """Add ``micros`` microseconds to a timestamp."""
    return timestamp_micros(unix_micros(instant) + micros)


def time_bucket(instant: Column | str, width_micros: int) -> Column:
    """Return the timestamp's bucket index since the Unix epoch. The width is truncated to whole seconds."""
    return floor(unix_seconds(instant) / (width_micros // SECOND))


def hour_start(instant: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return timestamp_micros(time_bucket(instant, HOUR) * HOUR)


def utc_date(instant: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(time_bucket(instant, DAY).cast("int"))


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_date(instant), "month")


def to_date_key(day: Column | str) -> Column:
    """Convert a date to a yyyyMMdd integer."""
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def to_month_key(day: Column | str) -> Column:
    """Convert a date to a yyyyMM integer."""
    return year(day) * 100 + month(day)


def date_key(instant: Column | str) -> Column:
    """Return the timestamp's UTC date as a yyyyMMdd integer, the key of the date dimension."""
    return to_date_key(utc_date(instant))


def month_key(instant: Column | str) -> Column:
    """Return the timestamp's UTC month as a yyyyMM integer."""
    return to_month_key(utc_date(instant))


def is_weekend(day: Column | str) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return dayofweek(day).isin(*WEEKEND_DAYS)
