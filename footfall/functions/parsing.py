"""Parsers that return null for malformed input. Spark's casts are lenient, so each validates the format first."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UUID = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
INTEGER = r"[+-]?\d++"
DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
DATE = r"(?:19|2[0-2])\d\d-\d\d-\d\d"
TIME = r"[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?"
ZONE = r"(?:Z|[+-]\d\d:\d\d)"
EPOCH_SECONDS = r"\d{10}"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`. Unlike `$`, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_uuid(text: Column) -> Column:
    """Parse an 8-4-4-4-12 hexadecimal UUID to lowercase. Most are already lowercase, which avoids a copy."""
    return F.when(matches(text, UUID), text).when(
        matches(text, f"(?i){UUID}"), F.lower(text)
    )


def parse_integer(text: Column) -> Column:
    """Parse a signed 64-bit integer."""
    return F.when(matches(text, INTEGER), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number with an optional exponent, rejecting padding, suffixes and NaN."""
    return F.when(matches(text, DECIMAL), text.try_cast("double"))


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp, truncated to microseconds.

    Accepts ten-digit epoch seconds, or an ISO date from 1900 to 2299 with an optional time, fractional seconds
    and zone offset. The zone defaults to UTC and the time to midnight.
    """
    zoned_text = (
        F.when(matches(text, DATE + TIME), F.concat(text, F.lit("Z")))
        .when(matches(text, DATE + TIME + ZONE), text)
        .when(matches(text, DATE), F.concat(text, F.lit("T00:00:00Z")))
    )
    epoch_ts = F.when(
        matches(text, EPOCH_SECONDS), F.timestamp_seconds(text.try_cast("bigint"))
    )
    return F.coalesce(zoned_text.try_cast("timestamp"), epoch_ts)
