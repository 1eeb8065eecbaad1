"""Match an execution's STARTED markers to its COMPLETED or FAILED marker."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    isnotnull,
    isnull,
    struct,
    unix_micros,
    when,
)

from tablesync.functions.times import timestamp_literal, micros
from tablesync.functions.values import first_match
from tablesync.operators.joins import lookup_exact
from tablesync.operators.ordered import with_preceding_aggregates
from tablesync.operators.skew import salted_join
from tablesync.operators.versions import get_earliest_versions

STARTED = "STARTED"
END_STATES = ["COMPLETED", "FAILED"]
TIMED_OUT = "TIMED_OUT"
MARKER_TIMEOUT = timedelta(minutes=15)


def filter_markers(status_events: DataFrame) -> DataFrame:
    """Select the markers from batch or streaming status events."""
    markers = status_events.filter("kind = 'marker'")
    return markers.select("event_id", "ts", "received_at", "execution_id", "state")


def _micros_since(start: str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def track_status(
    markers: DataFrame, now: datetime, timeout: timedelta = MARKER_TIMEOUT
) -> DataFrame:
    """Return each execution's earliest start, earliest end within the timeout, and status."""
    join_keys = ["execution_id"]
    started_at = F.min(when(col("state") == STARTED, col("ts"))).alias("started_at")
    starts = markers.groupBy(*join_keys).agg(started_at)
    ends = markers.filter(col("state").isin(END_STATES))
    ends = salted_join(lookup_exact, ends, starts, join_keys, how="inner")
    valid_ends = ends.filter(
        _micros_since("started_at", "ts").between(0, micros(timeout))
    )
    first_end = get_earliest_versions(
        valid_ends.select(*join_keys, "ts", "event_id", "state"),
        join_keys,
        ["ts", "event_id"],
    )
    status_cases = [
        (isnotnull("state"), col("state")),
        (isnull("started_at"), "NO_START"),
        (
            _micros_since("started_at", timestamp_literal(now)) > micros(timeout),
            TIMED_OUT,
        ),
    ]
    return starts.join(first_end, join_keys, "left").select(
        *join_keys,
        "started_at",
        col("ts").alias("ended_at"),
        first_match(status_cases, STARTED).alias("status"),
    )


def with_next_end(markers: DataFrame, timeout: timedelta = MARKER_TIMEOUT) -> DataFrame:
    """Add ``status`` and ``ended_at`` from the next end marker within the timeout.

    Expects deduplicated markers. They are scanned in reverse time order, so multiple start markers
    can match the same end marker without a self-join.
    """
    is_end = col("state").isin(END_STATES)
    reverse_sort_key = struct(
        -unix_micros("ts"), when(is_end, 0).otherwise(1), bitwise_not("event_id")
    )
    end_marker = when(is_end, struct("_backwards", "ts", "state"))
    markers_with_end = with_preceding_aggregates(
        markers.withColumn("_backwards", reverse_sort_key),
        ["execution_id"],
        ["_backwards"],
        maxima={"_end": end_marker},
    )
    is_within_timeout = _micros_since("ts", "_end.ts") <= micros(timeout)
    return markers_with_end.select(
        *markers.columns,
        when(is_within_timeout, col("_end.ts")).alias("ended_at"),
        when(is_within_timeout, col("_end.state")).otherwise(TIMED_OUT).alias("status"),
    )
