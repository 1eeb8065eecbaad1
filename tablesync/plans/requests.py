"""Jobs that each apply one pipeline stage to all run requests or all runs.

They process recorded runner output and launch nothing. ``plans.orchestration`` chains the stages.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    map_filter,
    map_keys,
    when,
)

from tablesync.functions.times import timestamp_literal
from tablesync.functions.values import join_sorted
from tablesync.operators import ledger, outcomes, pre_steps
from tablesync.operators.ledger import JOB, SUCCESS
from tablesync.operators.payloads import build_payload_items
from tablesync.session import run_concurrently
from tablesync.sources import stores
from tablesync.sources.dataset import AS_OF, read_tables
from tablesync.sources.folders import materialize, resolve_output_folder
from tablesync.sources.tables import SnapshotTable

log = logging.getLogger(__name__)


def resolve_runs(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Resolve each request to its ledger version and job config. This is the first stage.

    ``resolve_error`` names what was missing, if anything. ``requests`` is written with failures in
    the ``audit_status=FAILED`` partition, and each request is recorded in ``audit_log``.
    """
    out = resolve_output_folder(spark, "resolve_runs", output)
    resolved = ledger.resolve_runs(
        *read_tables(spark, data_dir, "executions", "job_runs", "job_configs")
    )
    resolved = resolved.withColumn("audit_status", ledger.resolve_status())
    snapshot = SnapshotTable(out / "requests").replace(
        resolved, partition_by=["audit_status"]
    )

    status = col("audit_status")
    audit = ledger.build_audit_rows(
        snapshot, ledger.RESOLVE_STAGE, status, timestamp_literal(now), ["execution_id"]
    )
    stores.append_audit_log(out, audit, stores.REQUEST_AUDIT_KEY)
    return snapshot.select(
        "execution_id",
        ledger.display_run_id(),
        col("last_updated_time").alias("version_time"),
        ledger.display_job_id(),
        "job_type",
        "status",
        col("job_config.job_runner.type").alias("runner_type"),
        "job_config.job_param",
        "resolve_error",
        "audit_status",
    )


def apply_pre_steps(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Apply each run's configured pre-steps to collect its inputs before launch.

    Writes every configured run with its ``pre_steps_result`` to ``runs``. Returns a summary with
    the last-success watermark and the side tables that were requested and found.
    """
    out = resolve_output_folder(spark, "apply_pre_steps", output)
    job_runs, configs, side_configs = read_tables(
        spark, data_dir, "job_runs", "job_configs", "side_configs"
    )
    handlers = pre_steps.build_default_handlers(job_runs, side_configs)
    enriched = pre_steps.apply_pre_steps(
        ledger.get_latest_runs(job_runs), configs, handlers
    )
    snapshot = SnapshotTable(out / "runs").replace(
        enriched.filter(isnotnull("pre_steps_result"))
    )

    audit = ledger.build_audit_rows(
        snapshot, ledger.PRE_STEPS_STAGE, SUCCESS, timestamp_literal(now)
    )
    stores.append_audit_log(out, audit, ["run_id", "stage", "log_time"])
    result = col("pre_steps_result")
    watermark = result[pre_steps.WATERMARK_STEP]
    side_items = result[pre_steps.PULL_STEP]
    found_items = map_filter(side_items, lambda _, item: item.isNotNull())
    return snapshot.select(
        "run_id",
        result["job_param"].alias("job_param"),
        watermark.isNotNull().alias("wants_mark"),
        watermark["last_successful_start_time"].alias("mark"),
        join_sorted(map_keys(side_items)).alias("tables_asked"),
        join_sorted(map_keys(found_items)).alias("tables_found"),
    )


def explode_pre_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's pre-steps, exposing those silently skipped because of a typo or wrong type.

    Returns one row per run and configured step, labelled known, unknown or invalid.
    """
    job_runs, configs = read_tables(spark, data_dir, "job_runs", "job_configs")
    steps = ledger.get_latest_runs(job_runs, *JOB).join(
        pre_steps.explode_steps(configs), JOB
    )
    return steps.select("run_id", "step_no", "step_type", "label")


def pull_side_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each run's settings from the side tables listed in its config.

    Returns one row per run and table, with outcome found, no_row or no_table. A missing table only
    logs a warning, because it may not have been created yet.
    """
    job_runs, configs, side_configs = read_tables(
        spark, data_dir, "job_runs", "job_configs", "side_configs"
    )
    lookups = materialize(
        pre_steps.pull_configs(pre_steps.explode_steps(configs), side_configs)
    )
    missing_stats = lookups.filter("outcome = 'no_table'").agg(
        count("*"), F.min("table_name")
    )
    missing_count, example_table = missing_stats.first()
    if missing_count:
        log.warning(
            "%d pulls name side tables that do not exist, such as %r",
            missing_count,
            example_table,
        )
    run_lookups = ledger.get_latest_runs(job_runs, *JOB).join(lookups, JOB)
    return run_lookups.select("run_id", "table_name", "outcome", "item")


def route_runs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Sequence[tuple[str, str]] = outcomes.ROUTES,
    default: str = outcomes.ERROR_ROUTE,
) -> DataFrame:
    """Route each run to a runner and write ``runs`` partitioned by route.

    ``rules`` are (runner type, route) pairs, and the first that matches a run's config applies.
    Unmatched runs, including those without a config, take the ``default`` route.
    """
    out = resolve_output_folder(spark, "route_runs", output)
    job_runs, configs = read_tables(spark, data_dir, "job_runs", "job_configs")
    runs = ledger.enrich_with_config(ledger.get_latest_runs(job_runs), configs)
    routed = outcomes.route_runs(runs, rules, default).drop("job_config")
    snapshot = SnapshotTable(out / "runs").replace(routed, partition_by=["route"])
    return snapshot.select("run_id", *JOB, "runner_type", "route")


def launch_container_runs(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Classify the recorded launches of container runs as TRIGGERED or TRIGGER_FAILED.

    Parameters are upserted into ``payload_store`` first, unless the launch had a store error.
    ``launches`` is then written with the task or error and the payload key, and each launch is
    recorded in ``audit_log``.
    """
    out = resolve_output_folder(spark, "launch_container_runs", output)
    executions, job_runs, configs = read_tables(
        spark, data_dir, "executions", "job_runs", "job_configs"
    )
    run_versions = job_runs.select(*ledger.VERSION_KEY, *JOB)
    resolved = ledger.find_versions(
        executions.filter(isnotnull("launch")), run_versions
    )
    routed = outcomes.route_runs(ledger.enrich_with_config(resolved, configs))
    container_runs = routed.filter(col("route") == outcomes.CONTAINER_ROUTE)
    launches = materialize(outcomes.classify_launches(container_runs))

    stores.payload_store(out).upsert(
        build_payload_items(launches.filter(outcomes.needs_payload()), now)
    )
    trigger_results = launches.select(
        "execution_id",
        "run_id",
        "trigger_status",
        "task_arn",
        "error_kind",
        "error_detail",
        coalesce("job_config.job_runner.name", lit("")).alias("runner_name"),
        lit("ECS").alias("runner_type"),
        when(outcomes.needs_payload(), col("run_id")).alias("payload_key"),
    )
    snapshot = SnapshotTable(out / "launches").replace(trigger_results)
    audit = ledger.build_audit_rows(
        launches,
        col("route"),
        col("trigger_status"),
        timestamp_literal(now),
        ["execution_id"],
    )
    stores.append_audit_log(out, audit, stores.REQUEST_AUDIT_KEY)
    return snapshot.drop("payload_key")


def monitor_runs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_polls: int = outcomes.MAX_POLLS,
) -> DataFrame:
    """Determine the outcome of each launched execution from its status polls.

    Appends a heartbeat to ``ledger`` for each poll that found it running, then its final status.
    Executions that are polled more than ``max_polls`` times are written to ``poll_limit_errors``.
    """
    out = resolve_output_folder(spark, "monitor_runs", output)
    executions, events, job_runs = read_tables(
        spark, data_dir, "executions", "status_events", "job_runs"
    )
    polls, ledger_table = run_concurrently(
        spark,
        lambda: materialize(outcomes.get_effective_polls(events, max_polls)),
        lambda: stores.sync_ledger_copy(out, job_runs),
    )
    classified = outcomes.classify_outcomes(
        executions.filter(isnotnull("launch")), polls
    )
    classified = SnapshotTable(out / "outcomes").replace(
        ledger.find_versions(classified, job_runs)
    )

    with_run_id = classified.filter("run_id != ''")
    over_poll_limit = classified.filter(col("outcome") == outcomes.POLL_LIMIT)
    run_concurrently(
        spark,
        lambda: ledger_table.append(
            outcomes.ledger_changes(with_run_id, polls, ledger_table.read())
        ),
        lambda: SnapshotTable(out / "poll_limit_errors").write(over_poll_limit),
    )
    follow_up = (col("outcome") == SUCCESS).alias("follow_up")
    return classified.select(
        "execution_id", "run_id", "outcome", "polls", "decided_at", follow_up
    )


def poll_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timeline of every execution, with one row per poll.

    A poll is ``stalled`` if it came more than five minutes after the previous one, and ``overdue``
    if it came more than a day after the execution started.
    """
    return outcomes.track_poll_progress(
        *read_tables(spark, data_dir, "status_events", "executions")
    )
