"""Strict parsing of JSON objects and ISO-8601 timestamps from string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode_outer,
    from_json,
    json_array_length,
    lit,
    regexp_extract,
    transform,
    translate,
    when,
)
from pyspark.sql.types import BooleanType, StructField, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_DATE_HOUR_MINUTE_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_STRICT_TIMESTAMP_PATTERN = (
    rf"^{_DATE_HOUR_MINUTE_PATTERN}:\d\d(?:\.\d+)?{_UTC_OFFSET_PATTERN}\z"
)
_LENIENT_TIMESTAMP_PATTERN = (
    rf"^({_DATE_HOUR_MINUTE_PATTERN})(:\d\d(?:[.,]\d+)?)?({_UTC_OFFSET_PATTERN})?\z"
)


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return ~text.rlike(r"(?U)\S")


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Return a single-row generator of the parsed JSON object, or null if it is not a valid object.

    A field of the wrong type becomes null without affecting other fields. This permissive parsing
    also lets ``from_json`` skip some syntax errors and stop at the first closing brace, so the
    structure is validated separately. ``from_json`` returns the same result for a malformed object
    and ``{}``, so an envelope is used to distinguish them. Using a generator prevents Spark from
    repeating the parse in each downstream filter.
    """
    envelope_schema = StructType(
        [StructField("content", schema), StructField("end", BooleanType())]
    )
    wrapped = concat(lit('{"content":'), text, lit(',"end":true}'))
    parsed = when(
        is_single_json_value(text),
        array(from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)),
    )
    return explode_outer(
        transform(parsed, lambda envelope: when(envelope["end"], envelope["content"]))
    )


def is_single_json_value(text: Column) -> Column:
    """Check that the text is exactly one JSON value by parsing it as the first of two array items."""
    return json_array_length(concat(lit("["), text, lit(",0]"))) == 2


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""

    def extract_group(index: int, default: str) -> Column:
        matched = regexp_extract(text, _LENIENT_TIMESTAMP_PATTERN, index)
        return when(matched != "", matched).otherwise(default)

    normalized = concat(
        extract_group(1, ""),
        translate(extract_group(2, ":00"), ",", "."),
        extract_group(3, "Z"),
    )
    timestamp_text = when(text.rlike(_STRICT_TIMESTAMP_PATTERN), text).when(
        text.rlike(_LENIENT_TIMESTAMP_PATTERN), normalized
    )
    return timestamp_text.try_cast("timestamp")
