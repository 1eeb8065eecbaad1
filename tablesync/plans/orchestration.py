"""End-to-end batch processing of run requests, from config resolution to follow-up jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tablesync.functions.times import timestamp_literal
from tablesync.functions.values import first_match
from tablesync.operators import follow_ups, ledger, outcomes, pre_steps
from tablesync.operators.joins import lookup_exact
from tablesync.operators.ledger import FAILED, JOB, SUCCESS, TRIGGER_FAILED
from tablesync.operators.payloads import build_payload_items
from tablesync.operators.records import add_timestamps
from tablesync.session import run_concurrently
from tablesync.sources import stores
from tablesync.sources.dataset import AS_OF, read_table, read_tables
from tablesync.sources.folders import Folder, materialize, resolve_output_folder
from tablesync.sources.tables import AppendTable, SnapshotTable

CONFIG_ERROR = "CONFIG_ERROR"
ROUTE_ERROR = "ROUTE_ERROR"
NOT_LAUNCHED = "NOT_LAUNCHED"
REJECTED_OUTCOMES = [CONFIG_ERROR, ROUTE_ERROR, outcomes.POLL_LIMIT]


@dataclass(frozen=True)
class RunTables:
    """Input tables needed to process run requests."""

    job_runs: DataFrame
    job_configs: DataFrame
    side_configs: DataFrame
    status_events: DataFrame


def build_job_metadata(tables: RunTables) -> DataFrame:
    """Return each job's ``pre_steps_result`` and ``children`` count, shared by all its requests."""
    handlers = pre_steps.build_default_handlers(tables.job_runs, tables.side_configs)
    edges = follow_ups.build_next_job_edges(tables.job_configs).filter("configured")
    child_counts = edges.groupBy(*JOB).agg(count("*").alias("children"))
    return pre_steps.compute_step_results(tables.job_configs, handlers).join(
        child_counts, JOB, "left"
    )


def build_request_documents(
    requests: DataFrame, tables: RunTables, job_metadata: DataFrame, polls: DataFrame
) -> DataFrame:
    """Return one row per request with the columns added by each stage and its ``outcome``."""
    # Polls are joined first, while the rows are still narrow.
    polled = outcomes.classify_outcomes(requests, polls)
    resolved = ledger.resolve_runs(polled, tables.job_runs, tables.job_configs)
    documents = (
        lookup_exact(resolved, job_metadata, JOB)
        .transform(outcomes.route_runs)
        .transform(outcomes.classify_launches)
    )
    early_exit_rules = [
        (isnotnull("resolve_error"), CONFIG_ERROR),
        (col("route") == outcomes.ERROR_ROUTE, ROUTE_ERROR),
        (col("trigger_status") == TRIGGER_FAILED, TRIGGER_FAILED),
        (isnull("trigger_status"), NOT_LAUNCHED),
    ]
    child_count = when(col("outcome") == SUCCESS, col("children")).cast("int")
    classified = documents.withColumn(
        "outcome", first_match(early_exit_rules, col("outcome"))
    )
    return classified.withColumn("children", zeroifnull(child_count))


def build_stage_audit(documents: DataFrame, now: datetime) -> DataFrame:
    """Build an audit row for every stage that a request reached."""
    outcome = col("outcome")
    trigger_status = col("trigger_status")
    is_routed = ~outcome.isin(CONFIG_ERROR, ROUTE_ERROR)
    is_polled = is_routed & (trigger_status == outcomes.TRIGGERED) & (col("polls") > 0)
    stage_statuses = [
        (ledger.RESOLVE_STAGE, ledger.resolve_status()),
        (ledger.PRE_STEPS_STAGE, when(outcome != CONFIG_ERROR, SUCCESS)),
        (
            col("route"),
            when(is_routed, trigger_status).when(outcome == ROUTE_ERROR, FAILED),
        ),
        (ledger.POLL_STAGE, when(is_polled, outcome)),
        (
            ledger.FINISH_STAGE,
            when(outcome.isin(SUCCESS, FAILED, TRIGGER_FAILED), outcome),
        ),
        (ledger.FOLLOW_UP_STAGE, when(outcome == SUCCESS, SUCCESS)),
    ]
    stages = array(
        *[
            struct(lit(name).alias("name"), status.alias("status"))
            for name, status in stage_statuses
        ]
    )
    stage_rows = documents.select(
        "execution_id", "run_id", "job_id", explode(stages).alias("stage")
    )
    stage_rows = stage_rows.filter(isnotnull("stage.status"))
    return ledger.build_audit_rows(
        stage_rows,
        col("stage.name"),
        col("stage.status"),
        timestamp_literal(now),
        ["execution_id"],
    )


def _append_to_ledger(
    ledger_table: AppendTable,
    documents: DataFrame,
    polls: DataFrame,
    configs: DataFrame,
    now: datetime,
) -> None:
    """Append the heartbeats, final statuses and waiting child runs not yet in the ledger."""
    history = ledger_table.read()
    parents = (
        documents.filter(col("outcome") == SUCCESS).select("run_id", *JOB).distinct()
    )
    children = follow_ups.build_waiting_versions(
        follow_ups.expand_next_jobs(parents, configs, history)
    )
    run_concurrently(
        documents.sparkSession,
        lambda: ledger_table.append(outcomes.ledger_changes(documents, polls, history)),
        lambda: ledger_table.append(add_timestamps(children, "last_updated_time", now)),
    )


def process_requests(
    requests: DataFrame, tables: RunTables, now: datetime, out: Folder
) -> DataFrame:
    """Run requests through every stage, write the output tables and return the request documents.

    ``documents`` is written first. ``payload_store``, ``ledger``, ``audit_log`` and ``rejected``
    are derived from it and written idempotently, so a retry completes an interrupted call.
    """
    job_metadata, polls, ledger_table = run_concurrently(
        out.spark,
        lambda: materialize(build_job_metadata(tables)),
        lambda: materialize(outcomes.get_effective_polls(tables.status_events)),
        lambda: stores.sync_ledger_copy(out, tables.job_runs),
    )
    documents = build_request_documents(requests, tables, job_metadata, polls)
    documents = SnapshotTable(out / "documents").replace(documents)

    payloads = build_payload_items(documents.filter(outcomes.needs_payload()), now)
    rejected = documents.filter(col("outcome").isin(REJECTED_OUTCOMES))
    run_concurrently(
        out.spark,
        lambda: stores.payload_store(out).upsert(payloads),
        lambda: _append_to_ledger(
            ledger_table, documents, polls, tables.job_configs, now
        ),
        lambda: stores.append_audit_log(
            out, build_stage_audit(documents, now), stores.REQUEST_AUDIT_KEY
        ),
        lambda: AppendTable(out / "rejected").append_new(rejected, ["execution_id"]),
    )
    return documents


def orchestrate_runs(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Process all run requests in one batch and return the outcome of each.

    ``outcome`` is CONFIG_ERROR, ROUTE_ERROR, TRIGGER_FAILED or NOT_LAUNCHED for requests that never
    ran. Otherwise it comes from the polls: SUCCESS, FAILED, RUNNING or POLL_LIMIT. ``children``
    counts the follow-up jobs of a successful run. See :func:`process_requests` for the outputs.
    """
    out = resolve_output_folder(spark, "orchestrate_runs", output)
    table_names = ("job_runs", "job_configs", "side_configs", "status_events")
    tables = RunTables(*read_tables(spark, data_dir, *table_names))
    documents = process_requests(
        read_table(spark, data_dir, "executions"), tables, now, out
    )
    return documents.select("execution_id", *JOB, "outcome", "children")
