"""Scheduling jobs: queue downstream runs, start waiting runs and restart failed runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, when

from tablesync.functions.times import timestamp_literal, format_utc
from tablesync.operators import follow_ups, ledger
from tablesync.operators.joins import lookup_exact
from tablesync.operators.ledger import JOB, SUCCESS_STATUSES, WAITING
from tablesync.session import run_concurrently
from tablesync.sources import stores
from tablesync.sources.dataset import AS_OF, read_tables
from tablesync.sources.folders import resolve_output_folder
from tablesync.sources.tables import AppendTable, SnapshotTable


def schedule_next_jobs(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Queue the jobs listed in ``next_jobs`` for each successful run.

    Returns one row per successful run and child job. New child runs are appended to ``ledger`` as
    WAITING with a reference to their parent, so reruns do not duplicate them. Child jobs without a
    config are reported in ``children``, in the ``outcome=no_config`` partition.
    """
    out = resolve_output_folder(spark, "schedule_next_jobs", output)
    job_runs, configs = read_tables(spark, data_dir, "job_runs", "job_configs")
    ledger_table = stores.sync_ledger_copy(out, job_runs)
    history = ledger_table.read(job_runs.schema)

    parents = ledger.get_latest_runs(history, *JOB, "status").filter(
        col("status").isin(SUCCESS_STATUSES)
    )
    children = follow_ups.expand_next_jobs(parents, configs, history)
    children = SnapshotTable(out / "children").replace(
        children, partition_by=["outcome"]
    )
    stores.append_versions(
        ledger_table, follow_ups.build_waiting_versions(children), now
    )

    is_scheduled = col("outcome") == "scheduled"
    return children.withColumns(
        {
            "status": when(is_scheduled, WAITING),
            "last_updated_time": when(is_scheduled, format_utc(timestamp_literal(now))),
        }
    )


def gate_waiting_runs(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Start waiting runs if their job's ``enabled`` and concurrency settings allow it.

    Each waiting run gets a decision: start, queued, already_running, disabled or no_config.
    ``start_requests`` is written before runs are marked RUNNING in ``ledger``, so a crash between
    the two writes cannot lose a request.
    """
    out = resolve_output_folder(spark, "gate_waiting_runs", output)
    job_runs, configs = read_tables(spark, data_dir, "job_runs", "job_configs")
    ledger_table = stores.sync_ledger_copy(out, job_runs)
    runs = ledger.get_latest_runs(ledger_table.read(job_runs.schema))
    decisions = follow_ups.gate_waiting_runs(runs, configs)
    decisions = SnapshotTable(out / "decisions").replace(decisions)

    runs_to_start = decisions.filter("decision = 'start'").drop("decision")
    AppendTable(out / "start_requests").append_new(runs_to_start, ledger.VERSION_KEY)
    stores.append_versions(
        ledger_table,
        follow_ups.build_running_versions(runs_to_start.drop("job_config"), now),
        now,
    )
    return decisions.select("run_id", *JOB, "decision")


def restart_failed_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create requests to restart failed runs from their last healthy state.

    The restart point is a run's latest WAITING or RUNNING version. Runs with a restart point and a
    config get a row in ``requests`` that pins that version; ``resolved`` holds the version joined
    with its config. The ledger is not modified.
    """
    out = resolve_output_folder(spark, "restart_failed_runs", output)
    job_runs, configs = read_tables(spark, data_dir, "job_runs", "job_configs")
    restart_points = follow_ups.find_restart_points(job_runs, configs)
    restart_points = SnapshotTable(out / "failed_runs").replace(restart_points)

    requests = (
        restart_points.filter("outcome = 'ready'")
        .select("run_id", "restart_time")
        .toDF(*ledger.VERSION_KEY)
    )
    pinned = ledger.get_pinned_versions(requests, job_runs)
    run_concurrently(
        spark,
        lambda: SnapshotTable(out / "requests").write(requests),
        lambda: SnapshotTable(out / "resolved").write(
            ledger.enrich_with_config(pinned, configs)
        ),
    )
    return restart_points


def validate_job_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate job configs to catch errors before they cause runs to fail.

    Returns one row per job and problem: an unknown runner, a missing payload store, malformed
    parameters or steps, or a nonexistent follow-up job. ``runs`` counts the affected job's runs.
    """
    job_runs, configs = read_tables(spark, data_dir, "job_runs", "job_configs")
    run_counts = job_runs.groupBy(*JOB).agg(count_distinct("run_id").alias("runs"))
    return lookup_exact(
        follow_ups.find_config_problems(configs), run_counts, JOB
    ).fillna({"runs": 0})
