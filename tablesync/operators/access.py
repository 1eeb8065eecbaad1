"""Audit logged web requests against token checks, revocations and role-based access rules."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from tablesync.functions import json, tokens
from tablesync.functions.times import MICROS_PER_SECOND
from tablesync.functions.values import any_of, join_sorted, first_match, is_true
from tablesync.operators.ordered import with_max_as_of


class PathRule(NamedTuple):
    """An access rule making paths public or role-restricted. ``X/**`` matches X and subpaths."""

    paths: Sequence[str]
    public: bool = False
    role: str | None = None


ISSUER = "https://auth.example.com"

# The first rule that matches a path applies. Any other path needs a valid token.
PATH_RULES = (
    PathRule(("/", "/login", "/logout", "/logout-page"), public=True),
    PathRule(("/css/**", "/oauth2/**", "/.well-known/**"), public=True),
    PathRule(("/admin", "/api/admin/**", "/api/debug/blocklist"), role="ADMIN"),
    PathRule(("/user", "/api/user/**"), role="USER"),
)

# Cap on expiry claims: the largest epoch second that fits in a 64-bit integer as microseconds.
_MAX_EPOCH_SECONDS = (2**63 - 1) // MICROS_PER_SECOND


def token_authorities(requests: DataFrame) -> DataFrame:
    """Replace ``token`` with its decoded claims so that raw tokens are not passed downstream.

    Adds ``readable``, ``subject``, ``issuer``, ``jti``, ``expires``, ``roles`` and ``authorities``.
    A claim of the wrong type is treated as missing.
    """
    claims = col("_claims")
    claim_columns = {
        "readable": claims.isNotNull(),
        "subject": json.as_type(claims["sub"], "string"),
        "issuer": json.as_type(claims["iss"], "string"),
        "jti": json.as_type(claims["jti"], "string"),
        "expires": json.as_type(claims["exp"], "bigint"),
        "roles": tokens.roles(claims),
        "authorities": when(
            claims.isNotNull(), join_sorted(tokens.authorities(claims))
        ),
    }
    decoded = requests.withColumn("_text", tokens.decode_jwt_payload(col("token")))
    parsed = decoded.withColumn("_claims", json.as_object(json.parse_strict("_text")))
    return parsed.withColumns(claim_columns).drop("token", "_text", "_claims")


def is_logout() -> Column:
    """Return whether a request is a logout, which revokes its token."""
    return is_true((col("http_method") == "POST") & (col("url_path") == "/logout"))


def expiry_micros() -> Column:
    """Convert ``expires`` to epoch microseconds, clamped to avoid overflow."""
    clamped = greatest(
        least("expires", lit(_MAX_EPOCH_SECONDS)), lit(-_MAX_EPOCH_SECONDS)
    )
    return when(isnotnull("expires"), clamped * MICROS_PER_SECOND)


def build_revocation_list(requests: DataFrame) -> DataFrame:
    """List each revoked ``jti`` with its ``revoked_at`` and ``expires``, from decoded requests."""
    logouts = requests.filter(is_logout()).dropna(subset=["jti", "expires"])
    return logouts.groupBy("jti", "expires").agg(F.min("ts").alias("revoked_at"))


def flag_revoked(requests: DataFrame, revocations: DataFrame) -> DataFrame:
    """Add ``revoked_at``: the earliest revocation of the ``jti`` in effect at request time.

    Of the revocations that expire after a request, only the earliest matters: if it was made after
    the request, so were all the others. An as-of lookup per token in reverse time order finds it
    without a many-to-many join.
    """
    revocation_events = revocations.select(
        "jti",
        (1 - expiry_micros()).alias("_backwards"),
        (-unix_micros("revoked_at")).alias("_age"),
    )
    probes = requests.withColumn("_backwards", -unix_micros("ts"))
    joined = with_max_as_of(
        probes, revocation_events, ["jti"], "_backwards", "_age", ["request_id"]
    )
    revoked_at = timestamp_micros(-col("_age"))
    return joined.select(
        *requests.columns, when(revoked_at <= col("ts"), revoked_at).alias("revoked_at")
    )


def _path_matches(pattern: str) -> Column:
    path = col("url_path")
    if pattern.endswith("/**"):
        return (path == pattern.removesuffix("/**")) | path.startswith(
            pattern.removesuffix("**")
        )
    return path == pattern


def audit_access(
    requests: DataFrame,
    revocations: DataFrame,
    rules: Sequence[PathRule] = PATH_RULES,
    issuer: str = ISSUER,
) -> DataFrame:
    """Add ``token_state`` and a ``decision``: allowed, unauthenticated or forbidden.

    Roles are additive, and there is no role hierarchy.
    """
    token_states = [
        (~col("readable"), "no_token"),
        (~col("issuer").eqNullSafe(issuer), "wrong_issuer"),
        (~is_true(col("expires") > unix_seconds("ts")), "expired"),
        (isnotnull("revoked_at"), "revoked"),
    ]

    def evaluate_rule(rule: PathRule) -> Column:
        denials = (
            [] if rule.public else [(col("token_state") != "valid", "unauthenticated")]
        )
        if rule.role and not rule.public:
            denials.append((~array_contains("roles", rule.role), "forbidden"))
        return first_match(denials, "allowed")

    cases = [
        (any_of(map(_path_matches, rule.paths)), evaluate_rule(rule)) for rule in rules
    ]
    flagged = flag_revoked(requests, revocations)
    with_state = flagged.withColumn("token_state", first_match(token_states, "valid"))
    return with_state.withColumn(
        "decision", first_match(cases, evaluate_rule(PathRule(())))
    )
