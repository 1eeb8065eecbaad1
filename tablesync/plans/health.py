"""Operational reports: job health, stalled runs, failure streaks, lineage and dependencies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tablesync.operators import dependencies, health
from tablesync.sources.dataset import AS_OF, read_table, read_tables


def job_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily success counts, failure counts and run durations for each job.

    Runs are grouped by the UTC date of their latest version. Durations include only successful
    runs with valid timestamps.
    """
    return health.summarize_daily_health(read_table(spark, data_dir, "job_runs"))


def stalled_runs(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Find runs that are marked RUNNING but are probably no longer active.

    A run is ``stalled`` after five minutes without a heartbeat, and ``overdue`` one day after it
    started.
    """
    return health.stalled_runs(read_table(spark, data_dir, "job_runs"), now)


def overlapping_runs(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Find overlapping runs of jobs that do not allow concurrency.

    Returns one row per violating run, with the number of already active runs of the same job. A run
    that is still RUNNING counts as active until ``now``.
    """
    return health.overlapping_runs(
        *read_tables(spark, data_dir, "job_runs", "job_configs"), now
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the observed run status transitions per job type.

    Each transition has a count and the total and maximum time spent in the previous status.
    Heartbeats extend the time in a status. WAITING to RUNNING measures queue time, and COMPLETED to
    FAILED should not occur.
    """
    return health.summarize_status_transitions(read_table(spark, data_dir, "job_runs"))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive failures to distinguish outages from isolated failures.

    Returns one row per streak of two or more failed runs of a job, with the timestamp of the
    success that ended it, or null if it is ongoing.
    """
    return health.find_failure_streaks(read_table(spark, data_dir, "job_runs"))


def ledger_runner_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose terminal status is missing or incorrect in the ledger.

    A run's latest status is compared with the first terminal status polled for its latest launch.
    """
    tables = read_tables(spark, data_dir, "job_runs", "executions", "status_events")
    return health.find_runner_status_mismatches(*tables)


def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each run's lineage and return its root run and depth.

    ``lineage`` is complete, parent_gone if an ancestor is not in the ledger, or cycle if it loops.
    """
    return dependencies.trace_run_lineage(read_table(spark, data_dir, "job_runs"))


def job_dependency_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure: all jobs downstream of each job, with their distance.

    A job in a cycle appears as its own downstream job.
    """
    return dependencies.find_downstream_jobs(read_table(spark, data_dir, "job_configs"))


def job_execution_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a full reload as topologically ordered waves of jobs that can run in parallel.

    Each job is in a later wave than all its upstream jobs. Jobs in or downstream of a cycle are
    flagged and have no wave.
    """
    return dependencies.compute_execution_waves(
        read_table(spark, data_dir, "job_configs")
    )


def failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs whose input is blocked by upstream failures.

    A job is failing if its last finished run failed. Each affected job is reported with the number
    of other failing jobs upstream and the nearest one, as a starting point for debugging.
    """
    return dependencies.compute_failure_impact(
        *read_tables(spark, data_dir, "job_runs", "job_configs")
    )
