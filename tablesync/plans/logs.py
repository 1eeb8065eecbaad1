"""Jobs that parse and analyze the raw function logs, ``log_events``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, when

from tablesync.operators import ledger, logs, templates
from tablesync.sources.dataset import AS_OF, read_table, read_tables
from tablesync.sources.folders import resolve_output_folder
from tablesync.sources.tables import SnapshotTable


def _read_logs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "log_events").select(
        "event_id", "ts", *columns, "message"
    )


def parse_runtime_logs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the raw logs into the typed table ``parsed_log``.

    Returns one row per distinct record. Lines in an unrecognized format have the type OTHER, and
    the table keeps their raw text in ``unparsed_text``.
    """
    out = resolve_output_folder(spark, "parse_runtime_logs", output)
    parsed = logs.parse_runtime_logs(_read_logs(spark, data_dir).distinct())
    unparsed_text = when(col("line_type") == "OTHER", col("message"))
    result = parsed.withColumn("unparsed_text", unparsed_text).drop("message")
    return SnapshotTable(out / "parsed_log").replace(result).drop("unparsed_text")


def parse_tagged_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ``name=value`` fields from ``[component] [step]`` log lines.

    Returns one row per message and field. Values are not escaped, so each extends to the next
    ``, name=``.
    """
    fields = logs.parse_tagged_logs(_read_logs(spark, data_dir))
    return fields.select("event_id", "field_name", "component", "step", "field_value")


def search_error_logs(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "ERROR",
    since: datetime | None = None,
    limit: int = 100,
) -> DataFrame:
    """Search all logs with a regular expression, matching errors by default.

    Returns the latest ``limit`` distinct matches at or after ``since``, ranked from newest to
    oldest.
    """
    records = _read_logs(spark, data_dir, "log_group", "log_stream")
    return logs.search_logs(records, pattern, since, limit)


def slow_invocations(
    spark: SparkSession, data_dir: str, threshold_ms: float = logs.SLOW_THRESHOLD_MS
) -> DataFrame:
    """Find all invocations that took longer than ``threshold_ms``, slowest first.

    Uses the actual duration from the REPORT line, not the billed duration.
    """
    return logs.find_slow_invocations(
        _read_logs(spark, data_dir, "log_group"), threshold_ms
    )


def recent_logs(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Return the latest ``limit`` distinct records across all logs.

    Records are ordered by event time, not ingestion time.
    """
    return logs.recent_logs(_read_logs(spark, data_dir), limit)


def recent_log_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """List log streams by most recent activity to show which containers are active.

    Returns one row per log stream, with its first and last event and its distinct event count.
    """
    return logs.get_recent_streams(
        _read_logs(spark, data_dir, "log_group", "log_stream")
    )


def invocation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each function invocation in one row.

    Multiple starts indicate a retry, and ``complete`` is false unless every start has an end.
    Error lines are counted and reported durations are summed.
    """
    return logs.summarize_invocations(_read_logs(spark, data_dir, "log_group"))


def function_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each function's daily usage for cost tracking and memory sizing.

    ``gb_seconds`` is billed duration multiplied by memory size. A report with an init duration is a
    cold start, and one truncated before its billed duration counts as ``unbilled``.
    """
    return logs.aggregate_function_usage(_read_logs(spark, data_dir, "log_group"))


def trace_failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed run with its last logged error, as a starting point for debugging.

    Log lines are matched to runs by their first ``run_id=``. Runs with no matching lines are also
    included.
    """
    job_runs, log_events = read_tables(spark, data_dir, "job_runs", "log_events")
    runs = ledger.get_latest_runs(job_runs, "job_id", "status").drop(
        "last_updated_time"
    )
    return logs.trace_runs(
        runs.filter(col("status").isin(ledger.FAILURE_STATUSES)), log_events
    )


def mine_log_templates(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Group log messages into human-readable templates.

    Returns one row per template, with its count, first and last occurrence and an example. Sorted
    by failures first, then by whether first seen within a week of ``now``, then by ascending count.
    """
    log_templates = templates.mine_templates(_read_logs(spark, data_dir), now)
    return log_templates.orderBy(
        desc("is_failure"), desc("is_new"), "events", "template_id"
    )
