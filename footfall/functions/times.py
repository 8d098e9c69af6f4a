"""Date and time arithmetic in UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

_MAX_MILLIS = (2**63 - 1) // 1_000


def period_number(instant: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and `instant`."""
    return F.floor(F.unix_seconds(instant) / period_seconds)


def floor_time(instant: Column | str, period_seconds: int) -> Column:
    """Round `instant` down to the start of its period."""
    return F.timestamp_seconds(period_number(instant, period_seconds) * period_seconds)


def utc_date(instant: Column | str) -> Column:
    return F.date_from_unix_date(period_number(instant, DAY).cast("int"))


def month_id(date: Column | str) -> Column:
    """Return a date's month as a yyyyMM integer, e.g. 202503."""
    return F.year(date) * 100 + F.month(date)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if out of range."""
    return F.when(millis.between(-_MAX_MILLIS, _MAX_MILLIS), F.timestamp_millis(millis))
