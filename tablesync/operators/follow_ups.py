"""Scheduling decisions computed from a ledger snapshot: child runs, run starts and restarts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    col,
    concat,
    count_distinct,
    create_map,
    explode,
    greatest,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    md5,
    struct,
    timestamp_seconds,
    to_json,
    when,
)

from tablesync.functions import json
from tablesync.functions.times import to_epoch_seconds, parse_utc_seconds, format_utc
from tablesync.functions.values import first_match, is_blank, is_true
from tablesync.operators.joins import lookup_exact
from tablesync.operators.ledger import (
    FAILURE_STATUSES,
    JOB,
    RUNNING,
    WAITING,
    enrich_with_config,
    nest_configs,
    parent_run_id,
)
from tablesync.operators.outcomes import CLUSTER_RUNNER, CONTAINER_RUNNER

CHILD_KEY = ["child_id", "child_type"]


def build_next_job_edges(configs: DataFrame) -> DataFrame:
    """Return one edge per job and distinct ``next_jobs`` entry, with a ``configured`` flag."""
    next_jobs = configs.select(*JOB, explode(array_distinct("next_jobs")).alias("next"))
    edges = next_jobs.select(*JOB, "next.id", "next.type").toDF(*JOB, *CHILD_KEY)
    return lookup_exact(
        edges, configs.select(*JOB).toDF(*CHILD_KEY), CHILD_KEY, found="configured"
    )


def expand_next_jobs(
    parents: DataFrame, configs: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return one row per parent run and downstream job, with an ``outcome``.

    The outcome is ``exists`` (the child is already in the ledger), ``no_config`` or ``scheduled``.
    A scheduled child's run ID is a hash of its parent and job, which makes retries idempotent.
    """
    edges = build_next_job_edges(configs).dropna(subset=CHILD_KEY)
    child_key = ["parent_run_id", *JOB]
    children = parents.select("run_id", *JOB).join(edges, JOB)
    children = children.select("run_id", *CHILD_KEY, "configured").toDF(
        *child_key, "configured"
    )
    existing = ledger.select(parent_run_id().alias("parent_run_id"), *JOB).distinct()
    outcome = first_match(
        [(col("_exists"), "exists"), (col("configured"), "scheduled")], "no_config"
    )
    child_run_id = concat(lit("run-"), md5(to_json(struct(*child_key))))
    return (
        lookup_exact(children, existing, child_key, found="_exists")
        .select(*child_key, outcome.alias("outcome"))
        .withColumn("child_run_id", when(col("outcome") == "scheduled", child_run_id))
    )


def build_waiting_versions(children: DataFrame) -> DataFrame:
    """Build the initial ledger version, without a timestamp, for each scheduled child run."""
    return children.filter("outcome = 'scheduled'").select(
        col("child_run_id").alias("run_id"),
        *JOB,
        lit("PARENT_JOB").alias("trigger_type"),
        lit(WAITING).alias("status"),
        create_map(lit("parent_run_id"), "parent_run_id").alias("custom_attributes"),
    )


def gate_waiting_runs(runs: DataFrame, configs: DataFrame) -> DataFrame:
    """Filter current runs to those waiting, and add ``job_config`` and a ``decision``.

    A job with concurrency disabled starts only its oldest waiting run, and only if none is running.
    """
    is_waiting = col("status") == WAITING
    queue_order = struct("last_updated_time", "run_id")
    job_state = runs.filter(col("status").isin(WAITING, RUNNING)).groupBy(*JOB)
    job_state = job_state.agg(
        bool_or(~is_waiting).alias("_busy"),
        F.min(when(is_waiting, queue_order)).alias("_first"),
    )
    decisions = [
        (isnull("job_config"), "no_config"),
        (~col("job_config.enabled"), "disabled"),
        (col("job_config.concurrent_runs_enabled"), "start"),
        (col("_busy"), "already_running"),
        (queue_order > col("_first"), "queued"),
    ]
    job_state = job_state.join(nest_configs(configs), JOB, "left")
    candidates = lookup_exact(runs.filter(is_waiting), job_state, JOB)
    with_decision = candidates.withColumn("decision", first_match(decisions, "start"))
    return with_decision.drop("_busy", "_first")


def build_running_versions(started_runs: DataFrame, now: datetime) -> DataFrame:
    """Build RUNNING versions at ``now``, or one second after the previous version if that is later.

    Version timestamps are compared as strings. If the previous one is invalid and sorts after the
    new one, it is reused with a ``+`` suffix so that the new version still sorts last.
    """
    previous_time = col("last_updated_time")
    start_seconds = greatest(
        lit(to_epoch_seconds(now)), parse_utc_seconds(previous_time) + 1
    )
    start_time = format_utc(timestamp_seconds(start_seconds))
    return started_runs.withColumns(
        {
            "status": lit(RUNNING),
            "last_updated_time": when(start_time > previous_time, start_time).otherwise(
                concat(previous_time, lit("+"))
            ),
            "start_time": start_time,
            "last_heartbeat_time": start_time,
        }
    )


def find_restart_points(ledger: DataFrame, configs: DataFrame) -> DataFrame:
    """Find the latest restartable version of each run whose current status is a failure."""
    is_failed = col("status").isin(FAILURE_STATUSES)
    is_active = col("status").isin(WAITING, RUNNING)
    per_run = ledger.groupBy("run_id").agg(
        F.max("last_updated_time").alias("newest_time"),
        F.max(when(is_active, struct("last_updated_time", "status", *JOB))).alias(
            "point"
        ),
    )
    failures = ledger.filter(is_failed).groupBy("run_id")
    failures = failures.agg(
        F.max("last_updated_time").alias("failed_time"),
        count_distinct("last_updated_time").alias("failures"),
    )
    restart_points = per_run.join(failures, "run_id").filter(
        "failed_time = newest_time"
    )
    restart_points = restart_points.select(
        "run_id",
        "failed_time",
        "failures",
        col("point.last_updated_time").alias("restart_time"),
        col("point.status").alias("restart_status"),
        "point.job_id",
        "point.job_type",
    )
    outcomes = [
        (isnull("restart_time"), "no_restart_point"),
        (isnull("job_config"), "no_config"),
    ]
    with_config = enrich_with_config(restart_points, configs.select(*JOB))
    return with_config.withColumn("outcome", first_match(outcomes, "ready")).drop(
        "job_config"
    )


def find_config_problems(configs: DataFrame) -> DataFrame:
    """Return one row per job and ``problem`` that would block routing, launch or follow-up."""
    runner = col("job_runner.type")
    pre_steps = col("_steps")
    missing_param_store = is_blank("job_runner.config.param_store_table")
    param_is_object = json.as_object(json.parse_strict("job_param")).isNotNull()
    pre_steps_are_valid = json.as_array(pre_steps).isNotNull() | is_variant_null(
        pre_steps
    )
    checks = {
        "unknown_runner": ~is_true(runner.isin(CONTAINER_RUNNER, CLUSTER_RUNNER)),
        "no_param_store": (runner == CONTAINER_RUNNER) & missing_param_store,
        "bad_job_param": isnotnull("job_param") & ~param_is_object,
        "bad_pre_steps": isnotnull("pre_steps") & ~pre_steps_are_valid,
    }
    failed_checks = array_compact(
        array(*[when(condition, name) for name, condition in checks.items()])
    )
    parsed = configs.withColumn("_steps", json.parse_strict("pre_steps"))
    dangling = (
        build_next_job_edges(configs).filter("not configured").select(*JOB).distinct()
    )
    problems = parsed.select(*JOB, explode(failed_checks).alias("problem"))
    return problems.unionByName(dangling.withColumn("problem", lit("unknown_next_job")))
