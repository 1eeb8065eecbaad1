"""Derive request outcomes from routing, recorded launch responses and status polls."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    isnotnull,
    lit,
    row_number,
    size,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from tablesync.functions.times import micros, parse_utc_seconds, format_utc
from tablesync.functions.values import first_match, if_blank, is_blank, is_true
from tablesync.operators.joins import lookup_exact
from tablesync.operators.ledger import (
    COMPLETED,
    FAILED,
    FAILURE_STATUSES,
    RUNNING,
    SUCCESS,
    TRIGGER_FAILED,
)
from tablesync.operators.ordered import assign_free_slots, with_preceding_aggregates
from tablesync.operators.records import route_rows

# Runner type config values and the stage that launches each type.
CONTAINER_RUNNER = "ECS_Fargate"
CLUSTER_RUNNER = "Databricks"
CONTAINER_ROUTE = "TriggerEcsJob"
CLUSTER_ROUTE = "TriggerDbrJob"
ERROR_ROUTE = "HandleError"
ROUTES = ((CONTAINER_RUNNER, CONTAINER_ROUTE), (CLUSTER_RUNNER, CLUSTER_ROUTE))

TRIGGERED = "TRIGGERED"
STORE_CONFIG_ERROR = "param_store_config_error"
STORE_WRITE_FAILED = "param_store_write_failed"

POLL_LIMIT = "POLL_LIMIT"
MAX_POLLS = 120
POLL_ORDER = ["ts", "event_id"]
STALL_AFTER = timedelta(minutes=5)
RUN_TIMEOUT = timedelta(days=1)

# Ledger column identifying the poll or outcome that produced a version.
CHANGE_ID = "change_id"


def route_runs(
    runs: DataFrame,
    rules: Sequence[tuple[str, str]] = ROUTES,
    default: str = ERROR_ROUTE,
) -> DataFrame:
    """Add ``runner_type`` and the matching ``route`` to runs with a ``job_config`` column."""
    runs_with_type = runs.withColumn("runner_type", col("job_config.job_runner.type"))
    return route_rows(runs_with_type, "runner_type", rules, default)


def launch_error() -> Column:
    """Return the error kind for ``launch``, or null if it succeeded or was not recorded."""
    return first_match(
        [
            (isnotnull("launch.store_error"), STORE_WRITE_FAILED),
            (isnotnull("launch.client_error"), "client_error"),
            (isnotnull("launch") & ~is_true(size("launch.tasks") > 0), "no_tasks"),
        ]
    )


def classify_launches(runs: DataFrame) -> DataFrame:
    """Derive trigger results from the recorded launch responses of routed runs.

    Adds ``error_kind``, ``error_detail``, ``task_arn`` and ``trigger_status``, which is null if
    no launch was attempted. A container run without a payload store fails before launch.
    """
    store_name = col("job_config.job_runner.config.param_store_table")
    is_store_missing = (col("runner_type") == CONTAINER_RUNNER) & is_blank(store_name)
    classified = runs.withColumn(
        "error_kind",
        when(is_store_missing, STORE_CONFIG_ERROR).otherwise(launch_error()),
    )

    error_kind = col("error_kind")
    detail_cases = [
        (error_kind == STORE_WRITE_FAILED, col("launch.store_error")),
        (error_kind == "client_error", col("launch.client_error")),
        (error_kind == "no_tasks", concat_ws(",", "launch.failures.reason")),
    ]
    status_cases = [
        (error_kind.isNotNull(), TRIGGER_FAILED),
        (isnotnull("launch"), TRIGGERED),
    ]
    return classified.withColumns(
        {
            "error_detail": first_match(detail_cases),
            "trigger_status": first_match(status_cases),
            "task_arn": when(
                error_kind.isNull(), get("launch.tasks", 0)["task_arn"]
            ).otherwise(""),
        }
    )


def needs_payload() -> Column:
    """Return a predicate matching classified container launches that stored their payload."""
    store_failed = is_true(
        col("error_kind").isin(STORE_CONFIG_ERROR, STORE_WRITE_FAILED)
    )
    return (
        (col("runner_type") == CONTAINER_RUNNER) & isnotnull("launch") & ~store_failed
    )


def normalize_status(status_events: DataFrame) -> DataFrame:
    """Filter status events to polls and add a normalized ``job_status``."""
    status_cases = [
        (col("state").isin("PENDING", "RUNNING"), RUNNING),
        ((col("state") == "TERMINATED") & (col("result_state") == "SUCCESS"), SUCCESS),
    ]
    polls = status_events.filter("kind = 'poll'")
    return polls.withColumn("job_status", first_match(status_cases, FAILED))


def _get_distinct_polls(status_events: DataFrame) -> DataFrame:
    return (
        normalize_status(status_events)
        .select("execution_id", *POLL_ORDER, "job_status")
        .distinct()
    )


def get_effective_polls(
    status_events: DataFrame, max_polls: int = MAX_POLLS
) -> DataFrame:
    """Return each execution's polls through its first terminal poll, with a 0-based ``poll_count``.

    A poll is terminal if its status is not RUNNING, or if its index is ``max_polls``, in which case
    ``job_status`` is overridden with POLL_LIMIT. Later polls cannot affect the outcome. Spark
    applies the rank limit before the shuffle, which bounds the rows an execution sends to one task.
    """
    poll_window = Window.partitionBy("execution_id").orderBy(*POLL_ORDER)
    ranked = _get_distinct_polls(status_events).withColumn(
        "_rank", row_number().over(poll_window)
    )
    effective_status = when(col("_rank") > max_polls, POLL_LIMIT).otherwise(
        col("job_status")
    )
    preceding_window = poll_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranked.filter(col("_rank") <= max_polls + 1)
        .withColumn(
            "_decided",
            count_if(col("job_status") != RUNNING).over(preceding_window) > 0,
        )
        .filter("not _decided")
        .withColumns({"poll_count": col("_rank") - 1, "job_status": effective_status})
        .drop("_rank", "_decided")
    )


def classify_outcomes(executions: DataFrame, polls: DataFrame) -> DataFrame:
    """Add ``outcome``, ``polls`` and ``decided_at`` from the launch and the effective polls."""
    is_terminal = col("job_status") != RUNNING
    poll_outcomes = polls.groupBy("execution_id").agg(
        F.max(when(is_terminal, col("job_status"))).alias("outcome"),
        count("*").cast("int").alias("polls"),
        F.max(when(is_terminal, col("ts"))).alias("decided_at"),
    )
    no_launch_error = launch_error().isNull()
    return lookup_exact(executions, poll_outcomes, ["execution_id"]).withColumns(
        {
            "outcome": when(no_launch_error, if_blank("outcome", RUNNING)).otherwise(
                TRIGGER_FAILED
            ),
            "polls": when(no_launch_error, zeroifnull("polls")).otherwise(0),
            "decided_at": when(no_launch_error, col("decided_at")),
        }
    )


def ledger_changes(runs: DataFrame, polls: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return versions missing from the ledger: a heartbeat per RUNNING poll and a final status.

    ``runs`` has one row per execution, with its outcome and the version it ran. Version timestamps
    have second precision. A final status is timestamped one second after its poll, and collisions
    move to the run's next free second. ``change_id`` is used to skip changes already stored.
    """
    outcome = col("outcome")
    was_polled = outcome.isin(RUNNING, SUCCESS, FAILED, POLL_LIMIT)
    polled_runs = runs.filter(was_polled).select("execution_id", "run_id")
    running_polls = polls.filter(col("job_status") == RUNNING)
    heartbeats = lookup_exact(running_polls, polled_runs, ["execution_id"], how="inner")
    heartbeats = heartbeats.select(
        "run_id", "execution_id", "ts", "event_id", lit(False)
    )
    ended_at = coalesce("decided_at", "started_at")
    final_events = runs.filter(outcome.isin(SUCCESS, FAILED, TRIGGER_FAILED))
    final_events = final_events.select(
        "run_id", "execution_id", ended_at, lit(None), lit(True)
    )

    # Resolve timestamp collisions on this narrow projection before joining the remaining columns.
    events = heartbeats.union(final_events).toDF(
        "run_id", "execution_id", *POLL_ORDER, "_final"
    )
    change_suffix = coalesce(col("event_id").cast("string"), lit("final"))
    events = events.withColumns(
        {
            CHANGE_ID: concat_ws("/", "execution_id", change_suffix),
            "_second": unix_seconds("ts") + col("_final").cast("int"),
        }
    )
    if CHANGE_ID in ledger.columns:
        events = events.join(ledger.select(CHANGE_ID), CHANGE_ID, "left_anti")
    occupied_slots = ledger.select(
        "run_id", parse_utc_seconds("last_updated_time").alias("_second")
    )
    occupied_slots = occupied_slots.dropna().join(
        runs.select("run_id").distinct(), "run_id", "left_semi"
    )
    events = assign_free_slots(
        events, occupied_slots, "run_id", "_second", ["ts", "_final", CHANGE_ID]
    )
    events = events.select("execution_id", CHANGE_ID, "_second", "_final")
    is_final = col("_final")
    updated_at = format_utc(timestamp_seconds("_second"))
    status = first_match(
        [(~is_final, RUNNING), (outcome == SUCCESS, COMPLETED)], outcome
    )
    updated_columns = {
        "last_updated_time": updated_at,
        "status": status,
        "start_time": if_blank("start_time", format_utc("started_at")),
        "end_time": when(is_final, format_utc(ended_at)).otherwise(""),
        "last_heartbeat_time": when(is_final, col("last_heartbeat_time")).otherwise(
            updated_at
        ),
        "error": when(status.isin(FAILURE_STATUSES), col("error")).otherwise(""),
    }
    changes = lookup_exact(events, runs.drop(CHANGE_ID), ["execution_id"], how="inner")
    ledger_cols = [
        name for name in ledger.columns if name in runs.columns and name != CHANGE_ID
    ]
    return changes.withColumns(updated_columns).select(*ledger_cols, CHANGE_ID)


def track_poll_progress(
    status_events: DataFrame,
    executions: DataFrame,
    stall_after: timedelta = STALL_AFTER,
    timeout: timedelta = RUN_TIMEOUT,
) -> DataFrame:
    """Number each poll, forward-fill the last heartbeat, and flag stalls and timeouts.

    Each execution's start is unioned in as a row with a null ``ts``, which sorts first. The start
    time is forward-filled like the heartbeat, avoiding the extra shuffle of a join.
    """
    heartbeat = when(col("job_status") == RUNNING, col("ts"))
    starts = executions.select("execution_id", "started_at")
    timeline = with_preceding_aggregates(
        _get_distinct_polls(status_events).unionByName(
            starts, allowMissingColumns=True
        ),
        ["execution_id"],
        POLL_ORDER,
        sums={"poll_count": isnotnull("ts").cast("int")},
        maxima={
            "start": col("started_at"),
            "previous_poll": col("ts"),
            "previous_heartbeat": heartbeat,
        },
    )

    def exceeds_duration(limit: timedelta, since: str) -> Column:
        return is_true(unix_micros("ts") - unix_micros(since) > micros(limit))

    return timeline.filter(isnotnull("ts")).select(
        "event_id",
        "execution_id",
        col("poll_count").cast("int"),
        "job_status",
        greatest("previous_heartbeat", heartbeat).alias("last_heartbeat"),
        exceeds_duration(stall_after, since="previous_poll").alias("stalled"),
        exceeds_duration(timeout, since="start").alias("overdue"),
    )
