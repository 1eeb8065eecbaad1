"""Alerting and notification jobs. They write to an outbox table and do not send email."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tablesync.operators import alerts, markers
from tablesync.operators.ledger import VERSION_KEY
from tablesync.sources.dataset import AS_OF, read_table
from tablesync.sources.folders import Folder, resolve_output_folder
from tablesync.sources.tables import AppendTable, SnapshotTable


def _write_decisions(df: DataFrame, out: Folder) -> DataFrame:
    """Write all ``decisions`` and idempotently append the alerts to be sent to ``outbox``."""
    alert_cols = ["alert_id", "throttle_key", "ts"]
    decisions = df.select(*alert_cols, "decision", "blocked_by", "subject")
    stored = SnapshotTable(out / "decisions").replace(decisions)
    to_send = stored.filter(col("decision") == alerts.SENT).select(
        *alert_cols, "subject"
    )
    AppendTable(out / "outbox").append_new(to_send, ["alert_id"])
    return stored.drop("subject")


def _read_distinct_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_events").drop("received_at").distinct()


def throttle_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    key: Column | str = "throttle_key",
    ttl: timedelta = alerts.THROTTLE_TIME,
) -> DataFrame:
    """Throttle alerts per key to limit email volume during bursts.

    After a successful send, alerts with the same ``key`` are suppressed for ``ttl`` and reference
    that send in ``blocked_by``. Every distinct alert is written to ``decisions``, and those to be
    sent are appended to ``outbox``.
    """
    decisions = alerts.throttle_alerts(_read_distinct_alerts(spark, data_dir), key, ttl)
    return _write_decisions(
        decisions, resolve_output_folder(spark, "throttle_alerts", output)
    )


def suppress_in_flight_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    key: Column | str = "throttle_key",
    ttl: timedelta = alerts.THROTTLE_TIME,
) -> DataFrame:
    """Suppress repeated alerts, accounting for send latency.

    Like :func:`throttle_alerts`, except that a key is also blocked while its send is in flight, and
    ``ttl`` starts when the send finishes.
    """
    decisions = alerts.suppress_in_flight(
        _read_distinct_alerts(spark, data_dir), key, ttl
    )
    return _write_decisions(
        decisions, resolve_output_folder(spark, "suppress_in_flight_alerts", output)
    )


def notify_failed_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Queue failure notices for each job's owners, at most once per hour.

    Returns one row per notice, with the triggering failure and the number of additional failures
    it covers. ``notices`` is recomputed on each run; ``outbox`` receives each notice only once.
    """
    out = resolve_output_folder(spark, "notify_failed_runs", output)
    notices = alerts.build_failure_notices(read_table(spark, data_dir, "job_runs"))
    stored = SnapshotTable(out / "notices").replace(notices)
    AppendTable(out / "outbox").append_new(stored, VERSION_KEY)
    return stored


def track_markers(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Derive the status of each asynchronous execution from its marker events.

    Writes one row per execution to ``status``: COMPLETED or FAILED if it ended within 15 minutes of
    the first start, TIMED_OUT if it did not, STARTED if the timeout has not elapsed, or NO_START.
    """
    out = resolve_output_folder(spark, "track_markers", output)
    events = markers.filter_markers(read_table(spark, data_dir, "status_events"))
    return SnapshotTable(out / "status").replace(markers.track_status(events, now))
