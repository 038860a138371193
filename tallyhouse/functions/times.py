"""Timestamp, local time and date key helpers with explicit time zones."""

import calendar
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    convert_timezone,
    dayofmonth,
    expr,
    format_string,
    greatest,
    least,
    lit,
    pmod,
    regexp_replace,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    trunc,
    try_multiply,
    unix_micros,
    when,
)

from tallyhouse.functions.columns import column

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Timestamps are stored as 64-bit microseconds, so the maximum falls in the year 294247.
MAX_EPOCH_MILLIS = 2**63 // 1000

_ISO_INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"


def to_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def start_of_day(day: date, zone: str = "UTC") -> datetime:
    """Return the start of ``day`` in ``zone`` as a UTC datetime."""
    return to_utc(datetime.combine(day, time(), ZoneInfo(zone)))


def today(zone: str = "UTC") -> date:
    """Return the current date in ``zone``."""
    return datetime.now(ZoneInfo(zone)).date()


def subtract_months(day: date, months: int) -> date:
    """Subtract calendar months from a date, clamping to the last day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def to_micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a datetime to microseconds since the epoch."""
    duration = value if isinstance(value, timedelta) else to_utc(value) - EPOCH
    return duration // timedelta(microseconds=1)


def instant(timestamp: datetime) -> Column:
    """Create a timestamp literal from a datetime."""
    return timestamp_micros(lit(to_micros(timestamp)))


def from_epoch_millis(milliseconds: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, clamping out-of-range values to preserve ordering."""
    value = column(milliseconds)
    max_millis = lit(MAX_EPOCH_MILLIS)
    return when(
        value.isNotNull(),
        timestamp_millis(greatest(-max_millis, least(value, max_millis))),
    )


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or a UTC offset, returning null for any other input."""
    value = column(text)
    with_seconds = regexp_replace(value, r"(?<=T\d\d:\d\d)(?=[Z+-])", ":00")
    return when(value.rlike(_ISO_INSTANT), with_seconds.try_cast("timestamp"))


def to_local_timestamp(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Convert a timestamp to local time in ``zone``, as a ``timestamp_ntz``."""
    epoch_ntz = expr("timestamp_ntz'1970-01-01 00:00:00'")
    utc = timestamp_add("MICROSECOND", unix_micros(column(timestamp)), epoch_ntz)
    return utc if zone == "UTC" else convert_timezone(lit("UTC"), lit(zone), utc)


def from_local_timestamp(local_timestamp: Column | str, zone: str = "UTC") -> Column:
    """Convert local time in ``zone`` to a timestamp. Inverse of :func:`to_local_timestamp`."""
    utc = convert_timezone(lit(zone), lit("UTC"), column(local_timestamp))
    seconds = (utc - expr("timestamp_ntz'1970-01-01 00:00:00'")).cast("decimal(20,6)")
    return timestamp_seconds(seconds)


def local_date(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Return the date of a timestamp in ``zone``."""
    return to_local_timestamp(timestamp, zone).cast("date")


def format_local_time(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in ``zone``, truncating fractional seconds."""
    return substring_index(to_local_timestamp(timestamp, zone).cast("string"), ".", 1)


def format_utc_time(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss[.SSSSSS]+00:00``, omitting the fraction if it is zero."""
    micros = pmod(unix_micros(column(timestamp)), lit(1_000_000))
    fraction = when(micros == 0, "").otherwise(format_string(".%06d", micros))
    return concat(format_local_time(timestamp), fraction, lit("+00:00"))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(column(day), "week")


def month_start(day: Column | str) -> Column:
    """Return the first day of a date's month."""
    return trunc(column(day), "month")


def month_key(day: Column | str) -> Column:
    """Convert a date to a yyyyMM integer key."""
    return F.year(column(day)) * 100 + F.month(column(day))


def to_date_key(day: Column | str) -> Column:
    """Convert a date to a yyyyMMdd integer key, returning null on 32-bit overflow."""
    return try_multiply(month_key(day), lit(100)) + dayofmonth(column(day))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds elapsed from ``start`` to ``end``, truncated to an integer."""
    elapsed_micros = unix_micros(column(end)) - unix_micros(column(start))
    return call_function("div", elapsed_micros, lit(1000))
