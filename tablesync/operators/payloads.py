"""Build key-value store items, extract typed JSON fields and insert results into JSON payloads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    isnotnull,
    json_object_keys,
    lit,
    map_keys,
    max_by,
    md5,
    octet_length,
    parse_json,
    to_json,
    to_variant_object,
    try_parse_json,
    when,
    zeroifnull,
)

from tablesync.functions import json
from tablesync.functions.times import timestamp_literal
from tablesync.functions.values import all_of, join_sorted, first_match, map_put
from tablesync.operators.joins import lookup_exact
from tablesync.operators.records import expiry_after, is_expired
from tablesync.operators.skew import salted_join

PAYLOAD_TTL = timedelta(days=7)
DEFAULT_RESULT_PATH = "$"

# Launch requests are limited to 8 KB and store items to 400 KB.
INLINE_LIMIT_BYTES = 8 * 1024
ITEM_LIMIT_BYTES = 400 * 1024
NEAR_LIMIT_PERCENT = 90


class Field(NamedTuple):
    """A JSON field to extract, defined by its dotted path, SQL type and default when missing."""

    path: str
    sql_type: str
    default: object = None


def build_payload_items(
    runs: DataFrame, now: datetime, ttl: timedelta = PAYLOAD_TTL
) -> DataFrame:
    """Build ``(run_id, payload, ttl)`` store items from runs with a ``job_config`` column.

    If a run appears more than once, the parameters of its latest input version are used.
    """
    payload = coalesce("job_config.job_param", lit("{}"))
    items = runs.groupBy("run_id").agg(
        max_by(payload, "last_updated_time").alias("payload")
    )
    return items.withColumn("ttl", expiry_after(timestamp_literal(now), ttl))


def extract_fields(
    df: DataFrame, json_col: str, fields: Mapping[str, Field]
) -> DataFrame:
    """Add ``readable``, a typed column per field, and ``member_names`` from a JSON string column.

    Defaults apply only when a field or its parent is missing. An explicit null, a type mismatch,
    or a non-object parent or document yields null.
    """

    def extract_field(
        members: Column, path_parts: Sequence[str], field: Field
    ) -> Column:
        value = members[path_parts[0]]
        if path_parts[1:]:
            extracted = extract_field(json.as_object(value), path_parts[1:], field)
        else:
            extracted = json.as_type(value, field.sql_type)
        is_missing = members.isNotNull() & value.isNull()
        return when(is_missing, lit(field.default).cast(field.sql_type)).otherwise(
            extracted
        )

    members = col("_members")
    field_columns = {
        name: extract_field(members, field.path.split("."), field)
        for name, field in fields.items()
    }
    parsed = df.withColumn("_members", json.as_object(json.parse_strict(json_col)))
    member_names = join_sorted(map_keys(members))
    output_columns = {
        "readable": members.isNotNull(),
        **field_columns,
        "member_names": member_names,
    }
    return parsed.withColumns(output_columns).drop("_members")


def fetch_payloads(
    requests: DataFrame, store: DataFrame, fields: Mapping[str, Field], now: datetime
) -> DataFrame:
    """Fetch each request's payload by ``run_id`` and extract fields from it.

    ``outcome`` is missing, expired, unreadable or ok; only ok rows get the payload and its fields.
    Each item is parsed once, before the join, regardless of how many requests reference it.
    """
    error_cases = [
        (is_expired("ttl", now), "expired"),
        (~col("readable"), "unreadable"),
    ]
    parsed = extract_fields(store, "payload", fields)
    parsed = parsed.withColumn("outcome", first_match(error_cases, "ok"))
    payload_columns = [
        when(col("outcome") == "ok", col(name)).alias(name)
        for name in ("payload", *fields)
    ]
    items = parsed.select("run_id", "outcome", *payload_columns)
    joined = salted_join(lookup_exact, requests, items, ["run_id"])
    return joined.fillna({"outcome": "missing"})


def classify_payload_sizes(
    store: DataFrame,
    inline_limit: int = INLINE_LIMIT_BYTES,
    item_limit: int = ITEM_LIMIT_BYTES,
) -> DataFrame:
    """Add ``payload_bytes`` and a ``size_class``: inline, stored, near_limit or over_limit."""
    size = zeroifnull(octet_length("payload")).cast("long")
    size_cases = [
        (size <= inline_limit, "inline"),
        (size < item_limit * NEAR_LIMIT_PERCENT // 100, "stored"),
        (size <= item_limit, "near_limit"),
    ]
    return store.withColumns(
        {"payload_bytes": size, "size_class": first_match(size_cases, "over_limit")}
    )


def _set_json_member(
    members: Column, path_parts: Sequence[str], value: Column
) -> Column:
    """Return the object with ``value`` set at the path, or null if any parent is not an object."""
    parents = [members]
    for name in path_parts[:-1]:
        parents.append(
            json.as_object(coalesce(parents[-1][name], parse_json(lit("{}"))))
        )
    for parent, name in zip(reversed(parents), reversed(path_parts)):
        value = to_variant_object(map_put(parent, lit(name), value))
    return when(all_of(parent.isNotNull() for parent in parents), value)


def attach_result(
    df: DataFrame,
    json_col: str,
    result_col: str,
    path: str | None = DEFAULT_RESULT_PATH,
) -> DataFrame:
    """Insert a result struct into a column of JSON objects and add a ``placed`` flag.

    ``$.a`` or ``$.a.b`` sets that field, creating missing parents and preserving all other fields.
    ``$`` (the default) replaces the document with the result, and ``None`` discards the result. If
    the path traverses a non-object, the document becomes null. Numeric literals in the document
    are preserved exactly.
    """
    root, *path_parts = (path or "$").split(".")
    if root != "$" or not all(path_parts):
        raise ValueError(f"a result path looks like '$' or '$.a.b', not {path!r}")
    value = to_variant_object(result_col)
    number_marker = md5(json_col)
    if path is None:
        output_json = col(json_col)
    elif path_parts:
        output_json = to_json(_set_json_member(col("_members"), path_parts, value))
        output_json = json.restore_numbers(output_json, number_marker)
    else:
        output_json = to_json(value)
    encoded = try_parse_json(json.encode_numbers_as_strings(json_col, number_marker))
    is_valid_json = json.parse_strict(json_col).isNotNull()
    parsed = df.withColumn("_members", when(is_valid_json, json.as_object(encoded)))
    return (
        parsed.withColumn(json_col, output_json)
        .withColumn("placed", isnotnull(json_col))
        .drop("_members")
    )


def preview_result_paths(
    df: DataFrame,
    json_col: str,
    result_col: str,
    result_paths: Mapping[str, str | None],
    parent: str,
) -> DataFrame:
    """Preview the output of each named result path for every JSON object in ``df``.

    Adds the path's name as ``placement``, the output document's top-level keys as ``top_keys``,
    and the keys of its ``parent`` field as ``<parent>_keys``.
    """
    objects = df.filter(json.as_object(json.parse_strict(json_col)).isNotNull())
    previews = reduce(
        DataFrame.union,
        [
            attach_result(objects, json_col, result_col, path).withColumn(
                "placement", lit(name)
            )
            for name, path in result_paths.items()
        ],
    )
    nested = from_json(json_col, f"{parent} variant")[parent]
    return previews.withColumns(
        {
            "top_keys": join_sorted(json_object_keys(json_col)),
            f"{parent}_keys": join_sorted(map_keys(json.as_object(nested))),
        }
    )
