"""Jobs that analyze the web request log, ``access_log``. Raw tokens are never persisted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tablesync.operators import access
from tablesync.sources.dataset import read_for_parsing
from tablesync.sources.folders import materialize, resolve_output_folder
from tablesync.sources.tables import SnapshotTable


def _read_requests_with_claims(
    spark: SparkSession, data_dir: str, *claims: str
) -> DataFrame:
    """Read requests and decode their tokens, materializing the result because it is reused."""
    requests = access.token_authorities(read_for_parsing(spark, data_dir, "access_log"))
    return materialize(
        requests.select(
            "request_id", "ts", "http_method", "url_path", "jti", "expires", *claims
        )
    )


def token_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the subject and granted authorities from each request's token.

    Returns one row per request. ``authorities`` lists the token's scopes and roles, prefixed with
    SCOPE_ and ROLE_. Tokens are only decoded; expiry and revocation are not checked.
    """
    requests = access.token_authorities(read_for_parsing(spark, data_dir, "access_log"))
    return requests.select(
        "request_id", "readable", "subject", "issuer", "jti", "expires", "authorities"
    )


def flag_revoked_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag requests that use a token after logout, which may indicate a stolen or leaked token.

    A logout revokes its token ID from that time until the token expires; the list is written to
    ``revocations``. Returns one row per non-logout request with a token ID, indicating whether the
    token was revoked at request time.
    """
    out = resolve_output_folder(spark, "flag_revoked_requests", output)
    requests = _read_requests_with_claims(spark, data_dir)
    revocations = SnapshotTable(out / "revocations").replace(
        access.build_revocation_list(requests)
    )
    flagged = access.flag_revoked(
        requests.filter(~access.is_logout() & isnotnull("jti")), revocations
    )
    return flagged.select(
        "request_id", "jti", isnotnull("revoked_at").alias("revoked"), "revoked_at"
    )


def audit_access(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Sequence[access.PathRule] = access.PATH_RULES,
    issuer: str = access.ISSUER,
) -> DataFrame:
    """Evaluate the access policy to get the expected decision for every logged request.

    A token must be decodable, issued by ``issuer``, unexpired and not revoked. The first of
    ``rules`` that matches the path then determines access. Results are written to ``decisions``.
    """
    out = resolve_output_folder(spark, "audit_access", output)
    requests = _read_requests_with_claims(
        spark, data_dir, "readable", "issuer", "roles"
    )
    audited = access.audit_access(
        requests, access.build_revocation_list(requests), rules, issuer
    )
    decisions = audited.select("request_id", "url_path", "token_state", "decision")
    return SnapshotTable(out / "decisions").replace(decisions)
