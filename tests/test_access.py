"""Tests for access decisions and token revocation, using fake tokens."""

from tablesync.operators import access
from tablesync.plans import access as jobs
from tablesync.sources.tables import SnapshotTable
from tests.support import (
    collect_by_key,
    create_df,
    timestamp_at_minute,
    rows,
    unsigned_token,
)

PATHS = ["/", "/api/whoami", "/api/admin/stats", "/api/user/profile"]


def token(until=5, **claims):
    return unsigned_token(
        {
            "iss": access.ISSUER,
            "jti": "t",
            "exp": int(timestamp_at_minute(until).timestamp()),
            **claims,
        }
    )


def extract_token_authorities(spark, requests):
    log_rows = [
        (
            request_id,
            timestamp_at_minute(minute),
            timestamp_at_minute(minute),
            "POST",
            path,
            auth_token,
        )
        for request_id, (minute, path, auth_token) in enumerate(requests)
    ]
    return access.token_authorities(create_df(spark, log_rows, "access_log"))


def decisions(requests, **policy):
    audit_df = access.audit_access(
        requests, access.build_revocation_list(requests), **policy
    )
    return [decision for _, decision in rows(audit_df, "request_id", "decision")]


def test_roles_are_additive_and_not_hierarchical(spark):
    expected_by_token = {
        token(roles=["ADMIN"]): ["allowed", "allowed", "allowed", "forbidden"],
        token(roles=["USER"]): ["allowed", "allowed", "forbidden", "allowed"],
        token(roles=["USER", "ADMIN"]): ["allowed"] * 4,
        token(roles=["ADMIN"], until=0): ["allowed"] + ["unauthenticated"] * 3,
        None: ["allowed"] + ["unauthenticated"] * 3,
    }
    requests = extract_token_authorities(
        spark,
        [(0, path, auth_token) for auth_token in expected_by_token for path in PATHS],
    )
    assert decisions(requests) == [
        decision for expected in expected_by_token.values() for decision in expected
    ]


def test_issuer_and_ordered_rules_are_configurable(spark):
    rules = [
        access.PathRule(["/a/open"], public=True),
        access.PathRule(["/a/**"], role="X"),
    ]
    requests = [
        (0, "/a/open", None),
        (0, "/a/b", token(iss="me")),
        (0, "/ab", token(iss="me")),
        (0, "/", token()),
    ]
    assert decisions(
        extract_token_authorities(spark, requests), rules=rules, issuer="me"
    ) == [
        "allowed",
        "forbidden",
        "allowed",
        "unauthenticated",
    ]


def test_reports_earliest_unexpired_revocation(spark, slicing):
    page_requests = [(minute, "/", token()) for minute in range(8)]
    logouts = [
        (1, "/logout", token(until=4)),
        (2, "/logout", token(until=3)),
        (3, "/logout", token(until=6)),
    ]
    requests = extract_token_authorities(spark, page_requests + logouts)
    revoked_at_by_request = collect_by_key(
        access.flag_revoked(requests, access.build_revocation_list(requests)),
        "request_id",
        "revoked_at",
    )
    assert [revoked_at_by_request[request_id] for request_id in range(8)] == [
        None,
        *[timestamp_at_minute(1)] * 3,
        *[timestamp_at_minute(3)] * 2,
        None,
        None,
    ]


def test_no_raw_token_is_written(spark, awkward_dir, out):
    jobs.audit_access(spark, awkward_dir, out.path)
    jobs.flag_revoked_requests(spark, awkward_dir, out.path)
    assert out.names() == ["decisions", "revocations"]
    assert all(
        "unsigned" not in str(rows(SnapshotTable(out / name).read()))
        for name in out.names()
    )
