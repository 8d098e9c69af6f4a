"""Strict extraction of top-level JSON fields that does not raise on malformed messages.

`from_json` is several times faster than reading fields from a variant, but it has two limitations: it ignores
trailing text after the object, and it serializes non-string values into string fields. Both are handled here
with a cheap check on every row, followed by an exact check on the few rows that fail it.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_bad",
}

# Matches Spark's serialization of arrays, objects, numbers that overflow a double, booleans and other numbers.
_SERIALIZED_VALUE_PATTERN = (
    r'\A(?:[\[{"]|(?:true|false|-?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?)\z)'
)


def with_json_fields(
    df: DataFrame, json_column: str, field_types: Mapping[str, str], output_column: str
) -> DataFrame:
    """Add a struct of the given `string` or `variant` fields, or null unless `json_column` is a single JSON object.

    A string field accepts a JSON value of any type. Use `string_field_or_null` to reject non-string values.
    """
    schema = ", ".join(
        f"`{field}` {data_type}"
        for field, data_type in {**field_types, "_bad": "string"}.items()
    )
    message = F.col(json_column)
    is_object = F.isnull("_fields._bad") & (
        _ends_at_first_brace(message) | is_single_json_value(message)
    )
    parsed = df.withColumn(
        "_fields", F.from_json(message, schema, _STRICT_JSON_OPTIONS)
    )
    return parsed.select(
        *df.columns,
        with_pushdown_barrier(F.when(is_object, F.col("_fields"))).alias(output_column),
    )


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap `value` in a generator to block predicate pushdown, which would re-evaluate it in each filter."""
    return F.explode(F.array(value))


def is_single_json_value(text: Column) -> Column:
    """Check whether `text` is exactly one JSON value with no trailing content.

    The text is parsed inside an array, followed by its own hash as a sentinel that the input cannot forge.
    """
    sentinel = F.sha2(text, 256)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )
    return F.try_variant_get(wrapped, "$[1]", "string") == sentinel


def is_negative_zero(text: Column, field: str) -> Column:
    """Check whether a field is the literal `-0`. Parsers drop the sign, so reparse with `-0` replaced by `-1`."""
    reparsed = F.get_json_object(
        F.replace(text, F.lit("-0"), F.lit("-1")), f"$.{field}"
    )
    return text.rlike(r":\s*+-0") & reparsed.eqNullSafe("-1")


def parse_json_object(text: Column) -> Column:
    """Parse a JSON object into a map of variants. Return null for any other input."""
    return F.when(
        is_single_json_value(text),
        F.try_parse_json(text).try_cast("map<string,variant>"),
    )


def string_field_or_null(extracted: Column, text: Column, field: str) -> Column:
    """Return the value `extracted` from `text` if `field` is a JSON string, otherwise null."""
    value = F.try_variant_get(F.try_parse_json(text), f"$.{field}", "variant")
    return F.when(
        extracted.rlike(_SERIALIZED_VALUE_PATTERN), variant_string_or_null(value)
    ).otherwise(extracted)


def variant_string_or_null(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _ends_at_first_brace(text: Column) -> Column:
    """Check whether `text` ends at its first closing brace, which rules out trailing content.

    Searches bytes because that is much faster than searching characters.
    """
    all_but_last = F.substring(text.cast("binary"), 1, F.octet_length(text) - 1)
    return text.endswith("}") & ~F.contains(all_but_last, F.lit(b"}"))
