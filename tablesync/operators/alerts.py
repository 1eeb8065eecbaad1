"""Decide which alerts to email. Decisions are returned as data; this module sends no email."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tablesync.functions.times import micros, parse_utc
from tablesync.functions.values import first_match, is_true
from tablesync.operators.gate import throttle_events
from tablesync.operators.ledger import FAILURE_STATUSES, JOB, VERSION_KEY

THROTTLE_TIME = timedelta(minutes=10)
NOTICE_INTERVAL = timedelta(hours=1)

SENT = "SENT"


def _throttle_alerts(
    alerts: DataFrame, key: Column | str, ttl: timedelta, send_micros: Column
) -> DataFrame:
    event_micros = unix_micros("ts")
    is_sent = is_true("send_ok")
    lease = struct(
        (event_micros + send_micros + when(is_sent, micros(ttl)).otherwise(0)).alias(
            "until"
        ),
        (event_micros + send_micros).alias("send_ends"),
        "alert_id",
    )
    is_disabled = is_true(~col("mail_enabled"))
    key = col(key) if isinstance(key, str) else key
    enabled = alerts.filter(~is_disabled).withColumn("_key", key)
    passed = col("passed")
    decisions = [
        (passed & is_sent, SENT),
        (passed, "FAILED"),
        (event_micros < col("holder.send_ends"), "IN_FLIGHT"),
    ]
    evaluated = throttle_events(
        enabled, ["_key"], event_micros, ["alert_id"], lease
    ).select(
        *alerts.columns,
        first_match(decisions, "THROTTLED").alias("decision"),
        when(~passed, col("holder.alert_id")).alias("blocked_by"),
        when(passed, timestamp_micros("holder.until")).alias("blocks_until"),
    )
    disabled = alerts.filter(is_disabled).withColumn("decision", lit("DISABLED"))
    return evaluated.unionByName(disabled, allowMissingColumns=True)


def throttle_alerts(
    alerts: DataFrame,
    key: Column | str = "throttle_key",
    ttl: timedelta = THROTTLE_TIME,
) -> DataFrame:
    """Classify already deduplicated alerts as DISABLED, THROTTLED, SENT or FAILED.

    Only a successful send blocks its key for ``ttl``, so the alert after a failure is attempted.
    Adds ``decision``, ``blocked_by`` and, for attempted alerts, ``blocks_until``.
    """
    return _throttle_alerts(alerts, key, ttl, lit(0))


def suppress_in_flight(
    alerts: DataFrame,
    key: Column | str = "throttle_key",
    ttl: timedelta = THROTTLE_TIME,
) -> DataFrame:
    """Throttle alerts like :func:`throttle_alerts`, accounting for the send duration ``send_ms``.

    An alert that arrives during a send for its key is dropped as IN_FLIGHT, even if that send
    then fails, and ``ttl`` counts from the end of the send.
    """
    return _throttle_alerts(
        alerts, key, ttl, greatest("send_ms", lit(0)).cast("long") * 1000
    )


def build_failure_notices(
    ledger: DataFrame, interval: timedelta = NOTICE_INTERVAL
) -> DataFrame:
    """Build at most one notice per job and interval, with a count of ``suppressed`` failures."""
    event_micros = unix_micros(parse_utc("last_updated_time"))
    failures = ledger.filter(
        col("status").isin(FAILURE_STATUSES) & event_micros.isNotNull()
    )
    lease = struct((event_micros + micros(interval)).alias("until"), *VERSION_KEY)
    evaluated = throttle_events(
        failures.select(*VERSION_KEY, *JOB, "error").distinct(),
        JOB,
        event_micros,
        ["run_id"],
        lease,
    )
    return evaluated.groupBy("holder.run_id", "holder.last_updated_time", *JOB).agg(
        F.max(when(col("passed"), col("error"))).alias("error"),
        count_if(~col("passed")).alias("suppressed"),
    )
