"""Parse, search and summarize log records. Rows with the same ``event_id`` are duplicates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    rtrim,
    struct,
    timestamp_micros,
    when,
    xxhash64,
    zeroifnull,
)

from tablesync.functions import log_lines
from tablesync.functions.times import timestamp_literal, to_utc_date
from tablesync.functions.values import WHITESPACE

SLOW_THRESHOLD_MS = 1000


def _with_trimmed_line(logs: DataFrame) -> DataFrame:
    return logs.withColumn("_line", rtrim("message", lit(WHITESPACE)))


def parse_runtime_logs(logs: DataFrame) -> DataFrame:
    """Add ``line_type`` (START, END, REPORT, LOG or OTHER) and the parsed fields for that type."""
    line = col("_line")
    runtime_type = col("_runtime")
    log_fields = log_lines.parse_levelled_line(line)
    runtime_request_id = log_lines.extract_runtime_request_id(line)
    parsed = _with_trimmed_line(logs).withColumns(
        {
            "_runtime": log_lines.extract_runtime_type(line),
            "_at": log_lines.logged_at(line),
            "_text": log_fields["text"],
        }
    )
    is_log = isnotnull("_at") & isnotnull("_text")
    is_report = runtime_type == "REPORT"
    output_columns = {
        "line_type": coalesce(runtime_type, when(is_log, "LOG").otherwise("OTHER")),
        "level": when(is_log, log_fields["level"]),
        "logged_at": when(is_log, col("_at")),
        "request_id": when(is_log, log_fields["request_id"]).otherwise(
            runtime_request_id
        ),
        "text": when(is_log, col("_text")),
        "duration_ms": when(is_report, log_lines.duration_ms(line)),
        "billed_ms": when(is_report, log_lines.billed_ms(line)),
    }
    return parsed.withColumns(output_columns).drop("_line", "_runtime", "_at", "_text")


def parse_tagged_logs(logs: DataFrame) -> DataFrame:
    """Return one row per tagged message and field.

    A message without fields produces a single row with an empty ``field_name``.
    """
    lines = _with_trimmed_line(logs.filter(col("message").startswith("["))).select(
        "event_id", "_line"
    )
    tagged = lines.filter(col("_line").rlike(log_lines.TAGGED_LINE_PATTERN)).distinct()
    tagged = tagged.withColumns(log_lines.parse_tagged_line(col("_line")))
    field = explode_outer(log_lines.parse_key_value_pairs(col("details"))).alias(
        "field_name", "field_value"
    )
    return tagged.select("event_id", "component", "step", field).fillna(
        {"field_name": ""}
    )


def filter_logs(
    logs: DataFrame, pattern: str | None = None, since: datetime | None = None
) -> DataFrame:
    """Filter batch or streaming logs by an optional message regex and inclusive start time."""
    if since is not None:
        logs = logs.filter(col("ts") >= timestamp_literal(since))
    return logs if pattern is None else logs.filter(col("message").rlike(pattern))


def recent_logs(logs: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest ``limit`` distinct records, numbered from 1 in ``row_no``.

    Deduplicating the entire log would require a full shuffle, so a timestamp cutoff is applied
    first. Events are hashed into buckets, and the cutoff is the ``limit``-th largest of the bucket
    maxima. Each maximum belongs to a different event, so at least ``limit`` distinct events fall
    at or after the cutoff and older records can be skipped.
    """
    bucket = pmod(xxhash64("event_id"), lit(8 * max(limit, 1)))
    bucket_maxima = (
        logs.groupBy(bucket)
        .agg(F.max("ts").alias("ts"))
        .orderBy(desc("ts"))
        .limit(limit)
    )
    min_timestamp = timestamp_micros(lit(-(2**62)))
    cutoff = bucket_maxima.agg(
        when(count("*") == limit, F.min("ts")).otherwise(min_timestamp)
    )
    newest_first = [desc("ts"), desc("event_id")]
    latest = (
        logs.filter(col("ts") >= cutoff.scalar())
        .distinct()
        .orderBy(*newest_first)
        .limit(limit)
    )
    return latest.select(
        row_number().over(Window.orderBy(*newest_first)).alias("row_no"), "*"
    )


def search_logs(
    logs: DataFrame,
    pattern: str = "ERROR",
    since: datetime | None = None,
    limit: int = 100,
) -> DataFrame:
    """Return the latest distinct records that match a regular expression."""
    return recent_logs(filter_logs(logs, pattern, since), limit)


def get_recent_streams(logs: DataFrame) -> DataFrame:
    """Return each log stream's event time range and distinct event count, most recent first."""
    streams = logs.groupBy("log_group", "log_stream").agg(
        F.min("ts").alias("first_event_at"),
        F.max("ts").alias("last_event_at"),
        count_distinct("event_id").alias("events"),
    )
    return streams.orderBy(desc("last_event_at"), "log_group", "log_stream")


def parse_invocation_reports(logs: DataFrame) -> DataFrame:
    """Parse and deduplicate the REPORT lines that include a duration."""
    message = col("message")
    reports = logs.filter(message.startswith("REPORT")).select(
        "event_id",
        "ts",
        "log_group",
        log_lines.extract_runtime_request_id(message).alias("request_id"),
        log_lines.duration_ms(message).alias("duration_ms"),
    )
    return reports.filter(isnotnull("duration_ms")).distinct()


def find_slow_invocations(
    logs: DataFrame, threshold_ms: float = SLOW_THRESHOLD_MS
) -> DataFrame:
    """Return invocations that took strictly longer than ``threshold_ms``, slowest first."""
    slow_invocations = parse_invocation_reports(logs).filter(
        col("duration_ms") > threshold_ms
    )
    return slow_invocations.orderBy(desc("duration_ms"), "event_id")


def aggregate_function_usage(logs: DataFrame) -> DataFrame:
    """Aggregate resource usage per function and UTC day from deduplicated REPORT lines."""
    message = col("message")
    reports = logs.filter(message.startswith("REPORT RequestId: ")).select(
        "event_id",
        "log_group",
        to_utc_date("ts").alias("day"),
        log_lines.billed_ms(message).alias("billed"),
        log_lines.extract_report_metric(message, "Init Duration", "ms").alias("init"),
        log_lines.extract_report_metric(message, "Memory Size", "MB").alias("size"),
        log_lines.extract_report_metric(message, "Max Memory Used", "MB").alias("used"),
    )
    mb_millis = zeroifnull(F.sum(col("billed") * col("size")))
    per_day = reports.distinct().groupBy("log_group", "day")
    return per_day.agg(
        count("*").alias("invocations"),
        count_if(isnull("billed")).alias("unbilled"),
        count("init").alias("cold_starts"),
        zeroifnull(F.sum("billed")).alias("billed_ms"),
        zeroifnull(F.sum("init")).alias("init_ms"),
        (mb_millis / (1024 * 1000)).alias("gb_seconds"),
        F.max("used").alias("peak_memory_mb"),
        F.max("size").alias("memory_size_mb"),
    )


def summarize_invocations(logs: DataFrame) -> DataFrame:
    """Return one row per function and request ID, aggregated across log streams."""
    message, kind = col("message"), col("kind")
    log_request_id = when(
        log_lines.logged_at(message).isNotNull(),
        log_lines.parse_levelled_line(message)["request_id"],
    )
    lines = logs.select(
        "event_id",
        "ts",
        "log_group",
        coalesce(log_lines.extract_runtime_request_id(message), log_request_id).alias(
            "request_id"
        ),
        log_lines.extract_runtime_type(message).alias("kind"),
        log_lines.is_error(message).alias("is_error"),
        log_lines.duration_ms(message).alias("duration_ms"),
    )
    invocations = (
        lines.dropna(subset=["request_id"])
        .distinct()
        .groupBy("log_group", "request_id")
    )
    return invocations.agg(
        F.min("ts").alias("first_at"),
        F.max("ts").alias("last_at"),
        count_if(kind == "START").alias("starts"),
        count_if(kind == "END").alias("ends"),
        count_if("is_error").alias("error_lines"),
        F.sum("duration_ms").alias("duration_ms"),
    ).withColumn("complete", expr("starts > 0 and starts = ends"))


def trace_runs(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Enrich each run with its log line count, error line count and latest logged error."""
    message = col("message")
    error = when(
        log_lines.is_error(message), struct("ts", "event_id", "log_group", "message")
    )
    run_logs = logs.filter(message.contains(log_lines.RUN_ID_MARKER)).select(
        "event_id",
        log_lines.extract_run_id(message).alias("run_id"),
        error.alias("error"),
    )
    last_error = F.max("error")
    log_stats = run_logs.distinct().groupBy("run_id")
    log_stats = log_stats.agg(
        count("*").alias("log_lines"),
        count("error").alias("error_lines"),
        last_error["ts"].alias("last_error_at"),
        last_error["log_group"].alias("last_error_group"),
        last_error["message"].alias("last_error_message"),
    )
    return runs.join(log_stats, "run_id", "left").fillna(
        {"log_lines": 0, "error_lines": 0}
    )
