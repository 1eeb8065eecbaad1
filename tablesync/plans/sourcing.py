"""Incremental XML sourcing: resolve settings and watermarks, load landing files, record runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    map_values,
    md5,
    struct,
    to_json,
    when,
    zeroifnull,
)

from tablesync.functions.times import to_epoch_seconds, timestamp_literal, format_utc
from tablesync.operators import ledger, pre_steps
from tablesync.operators.joins import lookup_exact, with_keys
from tablesync.operators.ledger import JOB
from tablesync.plans.ingestion import deliver_records, parse_identifier_records
from tablesync.session import run_concurrently
from tablesync.sources import feeds, stores
from tablesync.sources.folders import Folder, materialize
from tablesync.sources.tables import AppendTable, SnapshotTable
from tablesync.sources.typed_items import read_side_tables

SKIPPED = "skipped"


def _run_id(now: datetime) -> Column:
    """Build a deterministic run ID from ``now`` and the job key, so a retry gets the same ID."""
    return concat(lit(f"run-{to_epoch_seconds(now)}-"), md5(to_json(struct(*JOB))))


def _build_job_documents(
    configs: DataFrame, history: DataFrame, side_tables: Folder
) -> DataFrame:
    """Return the enabled XML jobs with their ``output_folders`` and ``pre_steps_result``."""
    targets = feeds.get_feed_targets(configs.filter(coalesce("enabled", lit(True))))
    jobs = materialize(configs.join(targets, JOB))
    requested_tables = (
        pre_steps.get_requested_tables(pre_steps.explode_steps(jobs))
        .select("table_name")
        .distinct()
    )
    side_configs = read_side_tables(
        side_tables, sorted(name for (name,) in requested_tables.collect())
    )
    results = pre_steps.compute_step_results(
        jobs, pre_steps.build_default_handlers(history, side_configs)
    )
    return results.join(jobs.select(*JOB, "output_folders"), JOB)


def run_sourcing(
    configs: DataFrame,
    runs: AppendTable,
    side_tables: Folder,
    landing: Folder,
    now: datetime,
    out: Folder,
) -> DataFrame:
    """Run all enabled XML sourcing jobs on their landing files and return per-job counts.

    Writes each job's watermark and its settings from ``side_tables`` to ``documents``. Records
    changed since the watermark go to ``tables``, older ones are skipped, and invalid files and
    records go to ``quarantine``. Only then is each run recorded as COMPLETED in the ``runs``
    ledger. Retrying with the same ``now`` is idempotent and completes an interrupted call.
    """
    history = runs.read().filter(col("run_id") != _run_id(now))
    documents, files = run_concurrently(
        out.spark,
        lambda: SnapshotTable(out / "documents").replace(
            _build_job_documents(configs, history, side_tables)
        ),
        lambda: materialize(feeds.read_landing_files(landing)),
    )
    result = col("pre_steps_result")
    found_items = array_compact(map_values(result[pre_steps.PULL_STEP]))
    watermark = result[pre_steps.WATERMARK_STEP]["last_successful_start_time"].alias(
        "mark"
    )
    jobs = documents.select(
        *JOB, zeroifnull(array_size(found_items)).alias("settings"), watermark
    )
    jobs = materialize(jobs)

    outcome = col("outcome")
    is_changed = coalesce(
        ledger.is_changed_since("changed_at", col("mark")), lit(False)
    )
    records = lookup_exact(
        parse_identifier_records(with_keys(files, jobs, JOB)), jobs, JOB
    )
    final_outcome = when((outcome == feeds.LOADED) & ~is_changed, SKIPPED).otherwise(
        outcome
    )
    records = materialize(records.withColumn("outcome", final_outcome))
    deliver_records(records.filter(outcome != SKIPPED), documents, out)

    time_cols = [
        format_utc(timestamp_literal(now)).alias(name)
        for name in ("start_time", "end_time")
    ]
    status = lit(ledger.COMPLETED).alias("status")
    stores.append_versions(
        runs, jobs.select(_run_id(now).alias("run_id"), *JOB, status, *time_cols), now
    )

    outcome_by_metric = {
        "files": "file",
        "bad_files": feeds.BAD_FILE,
        "loaded": feeds.LOADED,
        "skipped": SKIPPED,
        "rejected": feeds.BAD_RECORD,
    }
    outcome_rows = records.select(*JOB, "outcome").union(
        files.select(*JOB, lit("file"))
    )
    counts = outcome_rows.groupBy(*JOB).agg(
        *[
            count_if(outcome == value).alias(metric)
            for metric, value in outcome_by_metric.items()
        ]
    )
    return jobs.join(counts, JOB, "left").fillna(0, list(outcome_by_metric))
