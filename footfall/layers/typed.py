"""The typed layer: messages parsed into columns, with a quality flag for each required field that fails to parse.

A message with a valid key becomes a version of that key, and a message with any parse error is copied to
quarantine. A message with both is routed to both outputs. Parsing and routing also work on streaming DataFrames.
"""

from functools import cache

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.json_fields import (
    is_negative_zero,
    string_field_or_null,
    variant_string_or_null,
    with_json_fields,
)
from footfall.functions.marks import build_quality_flags
from footfall.functions.parsing import (
    matches,
    parse_decimal,
    parse_integer,
    parse_timestamp,
    parse_uuid,
)
from footfall.functions.times import utc_date
from footfall.layers.feeds import Feed, Field, FieldKind
from footfall.layers.raw import RAW_COLUMNS
from footfall.layers.tables import typed_table
from footfall.operators.versions import (
    latest_per_key_low_shuffle,
    latest_non_null,
    latest_per_key,
)

# Oldest to newest. The payload is the final tiebreaker, so even rows from one file load sort deterministically.
RAW_ORDER = ("ingest_ts", "kafka_partition", "kafka_offset", "raw")
VERSION_ORDER = ("src_ingest_ts", "kafka_partition", "kafka_offset", "src_raw")

# Parsed messages grow with table size, so caching them on heap would take memory from the sort and write tasks.
# PySpark compresses data cached on disk.
MESSAGE_STORAGE_LEVEL = StorageLevel.DISK_ONLY

_MAX_FLAG_VALUE = 255
# Quoted and unquoted values look the same as strings, so these are read as variants to preserve the JSON type.
_NUMERIC_KINDS = (FieldKind.DECIMAL, FieldKind.INTEGER, FieldKind.FLAG)


def type_messages(raw: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's typed columns and `parse_errors` to every raw row. Malformed messages never raise."""
    extract_exprs, parse_exprs, quality_flags = _build_parse_expressions(feed)
    raw_columns = raw.columns
    field_types = {
        field.name: "variant" if field.kind in _NUMERIC_KINDS else "string"
        for field in feed.fields
    }
    extracted = with_json_fields(raw, "raw", field_types, "_message").select(
        *raw_columns, *extract_exprs
    )
    return extracted.select(*raw_columns, *parse_exprs).withColumn(
        "parse_errors", quality_flags
    )


def filter_valid_keys(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return the typed messages that have a valid key."""
    derived_columns = {"src_ingest_ts": F.col("ingest_ts"), "src_raw": F.col("raw")}
    if "event_ts" in feed.columns:
        derived_columns["event_date"] = utc_date(F.coalesce("event_ts", "ingest_ts"))
    keyed_messages = messages.where(F.col(feed.key).isNotNull())
    return keyed_messages.withColumns(derived_columns).select(
        *typed_table(feed).columns, "kafka_partition", "kafka_offset"
    )


def filter_quarantined(messages: DataFrame) -> DataFrame:
    """Return the messages with parse errors in their raw form, including duplicates."""
    invalid_messages = messages.where(F.size("parse_errors") > 0)
    return invalid_messages.select(
        *RAW_COLUMNS, F.array_join("parse_errors", ",").alias("error_reason")
    )


def build_typed_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Build the rows of a feed's typed table from its raw messages."""
    return get_latest_versions(get_candidate_versions(raw, feed), feed).select(
        *typed_table(feed).columns
    )


def get_candidate_versions(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the versions with a valid key, possibly omitting older duplicates of the same payload.

    Parsing costs several times as much as a shuffle, so a repetitive feed is deduplicated by payload first.
    """
    if feed.repetitive:
        # Payloads share a common prefix, so sorting by hash first avoids expensive string comparisons.
        hashed = raw.withColumn("_hash", F.xxhash64("raw"))
        raw = latest_per_key(hashed, ["_hash", "raw"], RAW_ORDER[:-1]).drop("_hash")
    return filter_valid_keys(type_messages(raw, feed), feed)


def get_latest_versions(versions: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest version of each key as is, even if an older version is more complete."""
    return latest_per_key(versions, [feed.key], VERSION_ORDER)


def get_latest_persisted_versions(versions: DataFrame, feed: Feed) -> DataFrame:
    """Like `get_latest_versions`, for stored or cached rows that are cheaper to rescan than to shuffle in full."""
    return (
        get_latest_versions(versions, feed)
        if feed.repetitive
        else latest_per_key_low_shuffle(versions, [feed.key], VERSION_ORDER)
    )


def repair_latest_versions(versions: DataFrame, feed: Feed) -> DataFrame:
    """Return each key's latest version with nulls forward-filled from older ones. `parse_errors` is unchanged."""
    nullable_columns = [
        field.column for field in feed.fields[1:] if field.kind is not FieldKind.TEXT
    ]
    repaired = latest_non_null(
        versions.drop("event_date"), [feed.key], VERSION_ORDER, nullable_columns
    )
    return repaired.select(*feed.columns, "parse_errors")


@cache
def _build_parse_expressions(feed: Feed) -> tuple[list[Column], list[Column], Column]:
    extract_exprs = [
        _extract_field_text(field).alias(field.column) for field in feed.fields
    ]
    parse_exprs = [
        _PARSERS[field.kind](F.col(field.column)).alias(field.column)
        for field in feed.fields
    ]
    quality_flags = build_quality_flags(
        {
            field.mark: F.col(field.column).isNull()
            for field in feed.fields
            if field.mark
        }
    )
    return extract_exprs, parse_exprs, quality_flags


def _extract_field_text(field: Field) -> Column:
    value = F.col("_message")[field.name]
    if field.kind is FieldKind.ID:
        # No type check is needed: only a JSON string can match the UUID format.
        return value
    if field.kind is FieldKind.FLAG:
        json_type = F.schema_of_variant(value)
        as_string = value.cast("string")
        as_digit = F.when(as_string == "true", "1").otherwise("0")
        is_passthrough = json_type.isin("BIGINT", "STRING") & ~is_negative_zero(
            F.col("raw"), field.name
        )
        return F.when(json_type == "BOOLEAN", as_digit).when(is_passthrough, as_string)
    return (
        variant_string_or_null(value)
        if field.kind in _NUMERIC_KINDS
        else string_field_or_null(value, F.col("raw"), field.name)
    )


def _parse_flag(text: Column) -> Column:
    number = text.try_cast("smallint")
    return F.when(matches(text, r"\d++") & (number <= _MAX_FLAG_VALUE), number)


_PARSERS = {
    FieldKind.TEXT: lambda text: F.coalesce(text, F.lit("")),
    FieldKind.ID: parse_uuid,
    FieldKind.TIMESTAMP: parse_timestamp,
    FieldKind.DECIMAL: parse_decimal,
    FieldKind.INTEGER: parse_integer,
    FieldKind.FLAG: _parse_flag,
}
