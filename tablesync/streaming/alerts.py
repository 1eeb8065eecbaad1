"""Throttle a live alert stream. Decisions are written to a table; no email is sent."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros, when

from tablesync.operators import alerts
from tablesync.sources.folders import resolve_output_folder
from tablesync.streaming.event_time import EventRule, EventTimeJob
from tablesync.streaming.replay import replay


def throttle_rule(
    key: Column | str = "throttle_key",
    ttl: timedelta = alerts.THROTTLE_TIME,
    in_flight: bool = False,
) -> EventRule:
    """Build a throttle rule matching the batch jobs. Key state expires with its throttle window."""
    operator = alerts.suppress_in_flight if in_flight else alerts.throttle_alerts

    def apply_throttle(events: DataFrame) -> DataFrame:
        return operator(events, key, ttl).withColumn(
            "matters_until", unix_micros("blocks_until")
        )

    def build_report(finalized: DataFrame) -> DataFrame:
        decision = when(col("late"), "LATE").otherwise(col("decision"))
        return finalized.select(
            "alert_id", "throttle_key", "ts", decision.alias("decision")
        )

    return EventRule(apply_throttle, build_report)


def stream_throttle_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Throttle alerts as they arrive, producing the same decisions as the batch job.

    Each alert is buffered until the watermark passes it, so earlier alerts have time to arrive.
    Alerts more than ten minutes late are marked LATE and do not suppress other alerts.
    """
    output_folder = resolve_output_folder(spark, "stream_throttle_alerts", output)
    return EventTimeJob(throttle_rule(), output_folder).run_to_end(
        replay(data_dir, "alert_events", output_folder)
    )


def stream_in_flight_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Throttle alerts as they arrive, accounting for send latency.

    Like :func:`stream_throttle_alerts`, but alerts raised during a send are marked IN_FLIGHT.
    """
    output_folder = resolve_output_folder(spark, "stream_in_flight_alerts", output)
    job = EventTimeJob(throttle_rule(in_flight=True), output_folder)
    return job.run_to_end(replay(data_dir, "alert_events", output_folder))
