"""Run health metrics from the ledger: daily summaries, stalls, overlaps and failure streaks."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    unix_seconds,
    when,
)

from tablesync.functions.times import (
    to_epoch_seconds,
    parse_utc,
    parse_utc_seconds,
    to_utc_date,
)
from tablesync.functions.values import is_true
from tablesync.operators.joins import with_keys
from tablesync.operators.ledger import (
    FAILED,
    FAILURE_STATUSES,
    JOB,
    RUNNING,
    SUCCESS,
    SUCCESS_STATUSES,
    get_latest_runs,
)
from tablesync.operators.ordered import with_preceding_aggregates, with_previous_row
from tablesync.operators.outcomes import (
    POLL_ORDER,
    RUN_TIMEOUT,
    STALL_AFTER,
    normalize_status,
)
from tablesync.operators.versions import get_earliest_versions, get_latest_versions
from tablesync.sources.folders import materialize


def run_duration_seconds() -> Column:
    """Return the run duration in seconds; null if it is negative or either timestamp is invalid."""
    seconds = parse_utc_seconds("end_time") - parse_utc_seconds("start_time")
    return when(seconds >= 0, seconds)


def summarize_daily_health(ledger: DataFrame) -> DataFrame:
    """Aggregate run counts by outcome and successful run durations, per job and UTC day."""
    is_successful = col("status").isin(SUCCESS_STATUSES)
    is_failed = col("status").isin(FAILURE_STATUSES)
    runs = get_latest_runs(
        ledger, *JOB, "status", "start_time", "end_time"
    ).withColumns(
        {
            "day": to_utc_date(parse_utc("last_updated_time")),
            "seconds": when(is_successful, run_duration_seconds()),
        }
    )
    return runs.groupBy(*JOB, "day").agg(
        count("*").alias("runs"),
        count_if(is_successful).alias("succeeded"),
        count_if(is_failed).alias("failed"),
        count_if(~is_true(is_successful | is_failed)).alias("others"),
        avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def stalled_runs(
    ledger: DataFrame,
    now: datetime,
    stall_after: timedelta = STALL_AFTER,
    timeout: timedelta = RUN_TIMEOUT,
) -> DataFrame:
    """Return RUNNING runs that have a stale heartbeat or have exceeded the timeout."""
    runs = get_latest_runs(ledger, *JOB, "status", "start_time", "last_heartbeat_time")
    last_seen = coalesce(parse_utc("last_heartbeat_time"), parse_utc("start_time"))
    heartbeat_age = to_epoch_seconds(now) - unix_seconds(last_seen)
    run_age = to_epoch_seconds(now) - parse_utc_seconds("start_time")
    flagged = runs.filter(col("status") == RUNNING).select(
        "run_id",
        *JOB,
        last_seen.alias("last_seen"),
        heartbeat_age.alias("silent_seconds"),
        (~is_true(heartbeat_age <= stall_after.total_seconds())).alias("stalled"),
        is_true(run_age > timeout.total_seconds()).alias("overdue"),
    )
    return flagged.filter("stalled or overdue")


def overlapping_runs(ledger: DataFrame, configs: DataFrame, now: datetime) -> DataFrame:
    """Return runs of non-concurrent jobs that started while others were active, with that count.

    A sweep line over each job's timeline (+1 per start, -1 per end) avoids a self-join.
    """
    exclusive_jobs = configs.filter(~is_true("concurrent_runs_enabled"))
    runs = with_keys(
        get_latest_runs(ledger, *JOB, "status", "start_time", "end_time"),
        exclusive_jobs,
        JOB,
    )
    start = parse_utc_seconds("start_time")
    recorded_end = parse_utc_seconds("end_time")
    end = when(col("status") == RUNNING, to_epoch_seconds(now)).otherwise(recorded_end)
    endpoints = [
        struct(ts.alias("at"), lit(delta).alias("step"))
        for ts, delta in ((start, 1), (end, -1))
    ]
    valid_runs = runs.filter(end > start)
    timeline = valid_runs.select(
        "run_id", *JOB, "start_time", inline(array(*endpoints))
    )
    with_active_count = with_preceding_aggregates(
        timeline, JOB, ["at", "step", "run_id"], sums={"active_before": col("step")}
    )
    return with_active_count.filter("step = 1 and active_before > 0").drop("at", "step")


def summarize_status_transitions(ledger: DataFrame) -> DataFrame:
    """Aggregate status transitions per job type, with the seconds spent in the previous status."""
    updated_at = parse_utc_seconds("last_updated_time").alias("at")
    versions = (
        ledger.select("run_id", updated_at, "status", "job_type")
        .dropna(subset=["at"])
        .distinct()
    )
    status_changed = isnull("previous") | ~col("previous.status").eqNullSafe(
        col("status")
    )
    status_changes = (
        with_previous_row(versions, ["run_id"], ["at"], ["status"])
        .filter(status_changed)
        .drop("previous")
    )
    transitions = with_previous_row(
        materialize(status_changes), ["run_id"], ["at"], ["status"]
    )
    seconds = col("at") - col("previous.at")
    return (
        transitions.filter(isnotnull("previous"))
        .groupBy(
            "job_type",
            col("previous.status").alias("from_status"),
            col("status").alias("to_status"),
        )
        .agg(
            count("*").alias("transitions"),
            F.sum(seconds).alias("total_seconds"),
            F.max(seconds).alias("max_seconds"),
        )
    )


def find_failure_streaks(ledger: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find each job's streaks of consecutive failed runs, with the recovery time if any."""
    is_failed = col("status").isin(FAILURE_STATUSES)
    updated_at = col("last_updated_time")
    runs = get_latest_runs(ledger, *JOB, "status").dropna(subset=JOB)
    finished_runs = runs.filter(is_failed | col("status").isin(SUCCESS_STATUSES))
    order_by = ["last_updated_time", "run_id"]
    # Gaps and islands: a streak and the success that ends it share a count of preceding successes.
    with_streak_id = with_preceding_aggregates(
        finished_runs, JOB, order_by, sums={"streak": (~is_failed).cast("int")}
    )
    streaks = with_streak_id.groupBy(*JOB, "streak").agg(
        min_by("run_id", struct(*order_by)).alias("first_run_id"),
        count_if(is_failed).alias("failures"),
        F.min(updated_at).alias("first_failed_time"),
        F.max(when(is_failed, updated_at)).alias("last_failed_time"),
        F.max(when(~is_failed, updated_at)).alias("recovered_time"),
    )
    return streaks.filter(col("failures") >= min_failures).select(
        "first_run_id",
        *JOB,
        "failures",
        "first_failed_time",
        "last_failed_time",
        "recovered_time",
    )


def find_runner_status_mismatches(
    ledger: DataFrame, executions: DataFrame, status_events: DataFrame
) -> DataFrame:
    """Find runs whose ledger status conflicts with the terminal status of their latest launch."""
    launched = executions.filter("launch is not null").select(
        "run_id", "started_at", "execution_id"
    )
    terminal_events = normalize_status(status_events).filter(
        "state in ('TERMINATED', 'INTERNAL_ERROR')"
    )
    runner_statuses = get_earliest_versions(
        terminal_events.select("execution_id", *POLL_ORDER, "job_status"),
        ["execution_id"],
        POLL_ORDER,
    )
    joined = (
        get_latest_versions(launched, ["run_id"], ["started_at", "execution_id"])
        .join(get_latest_runs(ledger, "status"), "run_id")
        .join(runner_statuses, "execution_id")
    )
    ledger_status = col("status")
    runner_status = col("job_status")
    statuses_match = when(
        runner_status == SUCCESS, ledger_status.isin(SUCCESS_STATUSES)
    ).otherwise(ledger_status == FAILED)
    return joined.filter(~is_true(statuses_match)).select(
        "run_id",
        "execution_id",
        ledger_status.alias("ledger_status"),
        runner_status.alias("runner_status"),
        col("ts").alias("reported_at"),
    )
