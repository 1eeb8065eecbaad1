"""Detect tokens used after logout in the live request stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, when

from tablesync.operators import access
from tablesync.sources.folders import resolve_output_folder
from tablesync.streaming.event_time import EventRule, EventTimeJob
from tablesync.streaming.replay import replay


def extract_token_usage(requests: DataFrame) -> DataFrame:
    """Replace each request's token with its ID and expiry, so the raw token is never stored."""
    return access.token_authorities(requests).select(
        "request_id", "ts", "received_at", "http_method", "url_path", "jti", "expires"
    )


def revocation_rule() -> EventRule:
    """Build a rule that flags revoked tokens in the output of :func:`extract_token_usage`.

    Each logout is retained in state until its token expires.
    """

    def flag_requests(token_usage: DataFrame) -> DataFrame:
        flagged = access.flag_revoked(
            token_usage, access.build_revocation_list(token_usage)
        )
        return flagged.withColumn(
            "matters_until", when(access.is_logout(), access.expiry_micros())
        )

    def build_report(finalized: DataFrame) -> DataFrame:
        revoked_requests = finalized.filter(
            isnotnull("revoked_at") & ~access.is_logout()
        )
        return revoked_requests.select("request_id", "jti", "ts", "revoked_at")

    return EventRule(flag_requests, build_report)


def stream_revoked_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report tokens used after logout as requests arrive.

    Each request is buffered until the watermark passes it, so earlier logouts have time to arrive,
    and is then reported once. Requests more than ten minutes late are counted and excluded.
    """
    output_folder = resolve_output_folder(spark, "stream_revoked_requests", output)
    token_usage = extract_token_usage(replay(data_dir, "access_log", output_folder))
    return EventTimeJob(revocation_rule(), output_folder).run_to_end(token_usage)
