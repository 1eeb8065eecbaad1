"""Null and empty-string checks, and value canonicalization for comparison and hashing."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    lit,
    map_concat,
    map_entries,
    map_filter,
    md5,
    octet_length,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from tablesync.functions.times import to_utc_timestamp_ntz, format_timestamp_ntz

WHITESPACE = " \t\r\n"

# Portable row hash encoding: pipe-delimited values, with a sentinel for nulls.
HASH_SEPARATOR = "|"
NULL_SENTINEL = "__NULL__"

_CANONICAL_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def quote_identifier(name: str) -> str:
    """Quote a column name for Spark SQL, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def named(name: str) -> Column:
    """Return the top-level column with this exact name."""
    return col(quote_identifier(name))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, lit(False))


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN from ordered ``(condition, value)`` pairs, falling back to ``default``."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def is_true(condition: Column | str) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def is_blank(text: Column | str) -> Column:
    """Return true for null or empty strings. Whitespace-only strings are not blank."""
    return coalesce(text, lit("")) == ""


def if_blank(text: Column | str, default: Column | str | None) -> Column:
    """Replace null or empty strings with ``default``."""
    text = col(text) if isinstance(text, str) else text
    return when(text != "", text).otherwise(default)


def join_sorted(strings: Column | str) -> Column:
    """Sort an array of strings by code point and join it with commas."""
    return array_join(sort_array(strings), ",")


def map_put(map_col: Column, key: Column, value: Column) -> Column:
    """Return the map with ``key`` set to ``value``, overwriting any existing entry."""
    return map_concat(
        map_filter(map_col, lambda name, _: name != key), create_map(key, value)
    )


def _is_comparable(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_comparable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_is_comparable(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType))


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Convert a value to a form that Spark can compare, sort and hash.

    Recursively converts maps to entry arrays sorted by key, and variants to JSON strings.
    """
    if _is_comparable(data_type):
        return value
    if isinstance(data_type, VariantType):
        return to_json(value)
    if isinstance(data_type, ArrayType):
        return transform(value, lambda item: to_comparable(item, data_type.elementType))
    if isinstance(data_type, MapType):
        converted = transform_values(
            value, lambda _, item: to_comparable(item, data_type.valueType)
        )
        return sort_array(map_entries(converted))
    fields = [to_comparable(value[f.name], f.dataType).alias(f.name) for f in data_type]
    return when(value.isNotNull(), struct(*fields))


def to_canonical_string(value: Column, data_type: DataType) -> Column:
    """Convert a value to a session-independent canonical string, preserving nulls."""
    if isinstance(data_type, TimestampNTZType):
        return format_timestamp_ntz(value)
    if isinstance(data_type, TimestampType):
        return format_timestamp_ntz(to_utc_timestamp_ntz(value))
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, (FloatType, DoubleType)):
        return when(value == 0, "0.0").otherwise(value.cast("string"))
    if isinstance(data_type, VariantType):
        return to_json(value)
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return to_json(to_comparable(value, data_type), _CANONICAL_JSON_OPTIONS)
    return value.cast("string")


def row_hash(
    schema: StructType, columns: Sequence[str], encoding: str = "sentinel"
) -> Column:
    """Return the hex MD5 digest of the given columns' canonical strings.

    The ``sentinel`` encoding is reproducible in any SQL database, but can collide when values
    contain the separator or sentinel. ``safe`` adds a byte-length prefix and is unambiguous.
    """
    strings = [
        to_canonical_string(named(name), schema[name].dataType) for name in columns
    ]
    if encoding == "sentinel":
        parts = [coalesce(text, lit(NULL_SENTINEL)) for text in strings]
    elif encoding == "safe":
        length_prefixed = [
            concat(octet_length(text).cast("string"), lit(":"), text)
            for text in strings
        ]
        parts = [coalesce(text, lit("-")) for text in length_prefixed]
    else:
        raise ValueError(f"unknown hash encoding {encoding!r}")
    return md5(concat_ws(HASH_SEPARATOR, *parts))


def fast_hash(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return a 64-bit hash of the given columns (default: all) for sampling, salting and sketches.

    ``xxhash64`` skips nulls, so a null indicator for each column is hashed as well.
    """
    columns = columns or df.columns
    values = [to_comparable(named(name), df.schema[name].dataType) for name in columns]
    return xxhash64(*values, *[named(name).isNull() for name in columns])
