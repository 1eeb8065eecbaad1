"""Strict, type-aware access to JSON through Spark's variant type.

``from_json`` coerces the number 7 to "7" and rejects an entire array if one element is mistyped.
Variants preserve each value's type, so mistyped, valid and missing fields can be distinguished.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Captures the text from the previous match up to the next unquoted number, then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'


def parse_strict(col_name: str) -> Column:
    """Parse a string column as a variant, returning null unless it is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the input is
    wrapped in an array followed by its own hash as a sentinel, which must be the second element.
    """
    sentinel = xxhash64(col_name)
    wrapped_json = concat(
        lit("["), col_name, lit(","), sentinel.cast("string"), lit("]")
    )

    def unwrap_if_valid(items: Column) -> Column:
        sentinel_matches = try_variant_get(items, "$[1]", "bigint") == sentinel
        return when(sentinel_matches, try_variant_get(items, "$[0]", "variant"))

    # Transform a one-element array so the JSON is parsed once even though the result is used twice.
    return get(transform(array(try_parse_json(wrapped_json)), unwrap_if_valid), 0)


def encode_numbers_as_strings(text: Column | str, marker: Column) -> Column:
    """Encode numbers in valid JSON as marker-prefixed strings so parsing preserves them exactly."""
    replacement = concat(lit('$1"'), marker, lit('$2"'))
    return regexp_replace(text, lit(_NEXT_NUMBER_PATTERN), replacement)


def restore_numbers(text: Column, marker: Column) -> Column:
    """Reverse :func:`encode_numbers_as_strings`.

    The marker must be alphanumeric and must not be a prefix of any string in the original JSON.
    """
    return regexp_replace(text, concat(lit('"'), marker, lit('([^"]*)"')), lit("$1"))


def get_variant_at_path(value: Column | str, path: str) -> Column:
    """Return the variant at a dotted path. A missing field is SQL null; a JSON null is not."""
    return try_variant_get(value, f"$.{path}", "variant")


def as_object(value: Column) -> Column:
    """Cast a JSON object to a map of variants, returning null for any other value."""
    return value.try_cast("map<string,variant>")


def as_array(value: Column) -> Column:
    """Cast a JSON array to an array of variants, returning null for any other value."""
    return value.try_cast("array<variant>")


def as_type(value: Column, sql_type: str) -> Column:
    """Extract a ``string``, ``bigint`` or ``boolean`` without coercion; null on a type mismatch."""
    return when(schema_of_variant(value) == sql_type.upper(), value.try_cast(sql_type))


def get_string_at_path(value: Column | str, path: str) -> Column:
    """Return the JSON string at a dotted path, or null if it is missing or not a string."""
    return as_type(get_variant_at_path(value, path), "string")


def names(value: Column) -> Column:
    """Return the distinct non-empty strings in a JSON array, or null for any other value."""
    strings = transform(as_array(value), lambda item: as_type(item, "string"))
    return array_distinct(F.filter(strings, lambda name: name != ""))
