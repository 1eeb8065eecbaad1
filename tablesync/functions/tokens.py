"""Extract JWT claims from logged bearer tokens. Signatures are not verified."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    array_union,
    coalesce,
    concat,
    lit,
    regexp_extract,
    replace,
    split,
    transform,
    try_to_binary,
    try_validate_utf8,
)

from tablesync.functions import json

# Three dot-separated segments; the middle one is the base64url payload, with optional padding.
TOKEN_PATTERN = r"\A[^.]*\.([\w-]+)={0,2}\.[^.]*\z"


def decode_jwt_payload(token: Column) -> Column:
    """Decode a JWT payload as UTF-8, returning null or '' if it is missing or invalid."""
    payload_base64url = regexp_extract(token, TOKEN_PATTERN, 1)
    payload_base64 = replace(
        replace(payload_base64url, lit("-"), lit("+")), lit("_"), lit("/")
    )
    return try_validate_utf8(
        try_to_binary(payload_base64, lit("base64")).cast("string")
    )


def roles(claims: Column) -> Column:
    """Return the role names, or an empty array if the ``roles`` claim is not an array."""
    return coalesce(json.names(claims["roles"]), array())


def parse_scopes(claims: Column) -> Column:
    """Parse the ``scope`` claim, which may be an array or a space-delimited string."""
    split_scopes = array_remove(split(json.as_type(claims["scope"], "string"), " "), "")
    return coalesce(json.names(claims["scope"]), split_scopes, array())


def authorities(claims: Column) -> Column:
    """Return the distinct ``SCOPE_`` and ``ROLE_`` authorities granted by the claims."""
    return array_union(
        transform(parse_scopes(claims), lambda name: concat(lit("SCOPE_"), name)),
        transform(roles(claims), lambda name: concat(lit("ROLE_"), name)),
    )
