"""The append-only run ledger.

Each row is one version of a run, keyed by ``(run_id, last_updated_time)``. The latest version,
comparing timestamps as strings, is the run's current state. A job is identified by
``(job_id, job_type)`` and has one config.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    isnull,
    lit,
    struct,
    try_element_at,
    unix_seconds,
    when,
)

from tablesync.functions.times import (
    parse_utc,
    parse_utc_seconds,
    format_utc,
    to_utc_timestamp_ntz,
)
from tablesync.functions.values import first_match, if_blank, is_blank
from tablesync.operators.joins import join_null_safe, lookup_exact
from tablesync.operators.ordered import with_max_as_of, with_row_number
from tablesync.operators.records import expiry_after
from tablesync.operators.skew import salted_join
from tablesync.operators.versions import get_key_history, get_latest_versions
from tablesync.sources.folders import materialize

JOB = ["job_id", "job_type"]
VERSION_KEY = ["run_id", "last_updated_time"]
REQUESTED_VERSION_KEYS = ["run_id", "requested_time"]

# Ledger statuses. Older writers recorded a success as SUCCESS, newer ones as COMPLETED.
WAITING = "WAITING"
RUNNING = "RUNNING"
COMPLETED = "COMPLETED"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
TRIGGER_FAILED = "TRIGGER_FAILED"
SUCCESS_STATUSES = [COMPLETED, SUCCESS]
FAILURE_STATUSES = [FAILED, TRIGGER_FAILED]

# Placeholders for missing IDs in audit rows, and the audit retention period.
MISSING_RUN_ID = "<missing>"
UNKNOWN_JOB_ID = "<unknown>"
AUDIT_TTL = timedelta(days=30)

# Request stage names used in the audit log. A launch is logged under its route.
RESOLVE_STAGE = "GetConfig"
PRE_STEPS_STAGE = "PreStepsProcessor"
POLL_STAGE = "CheckJobStatus"
MARKER_STAGE = "Marker"
FINISH_STAGE = "UpdateJobStatus"
FOLLOW_UP_STAGE = "ScheduleNextJob"


def versions(ledger: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate versions, selecting the key and ``columns`` (default: all).

    Rows with the same version key are assumed to be identical.
    """
    return (
        ledger.select(*VERSION_KEY, *columns) if columns else ledger
    ).dropDuplicates(VERSION_KEY)


def get_latest_runs(ledger: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each run's latest version, selecting the key and ``columns`` (default: all)."""
    projected = ledger.select(*VERSION_KEY, *columns) if columns else ledger
    return get_latest_versions(projected, ["run_id"], ["last_updated_time"])


def parent_run_id() -> Column:
    """Return the ID of the run whose success triggered this one, or null if there is none."""
    return if_blank(try_element_at("custom_attributes", lit("parent_run_id")), None)


def get_run_states(ledger: DataFrame) -> DataFrame:
    """Return each run's latest version with all columns, plus a ``versions`` count.

    Counting separately reads only the two key columns. That is cheaper than passing full rows
    through the chained aggregations that a single scan would need.
    """
    counts = ledger.groupBy("run_id").agg(
        count_distinct("last_updated_time").alias("versions")
    )
    return get_latest_runs(ledger).join(counts, "run_id")


def _get_pinned_keys(requests: DataFrame) -> DataFrame:
    return requests.filter("last_updated_time != ''").select(*VERSION_KEY).distinct()


def get_requested_history(
    requests: DataFrame, ledger: DataFrame, *columns: str
) -> DataFrame:
    """Return the numbered history of each pinned run, flagging pinned versions as ``requested``."""
    pinned_keys = materialize(_get_pinned_keys(requests))
    history = versions(get_key_history(ledger, pinned_keys, ["run_id"]), *columns)
    numbered = with_row_number(history, ["run_id"], ["last_updated_time"], "version_no")
    return lookup_exact(numbered, pinned_keys, VERSION_KEY, found="requested")


def nest_configs(configs: DataFrame) -> DataFrame:
    """Return each job key with its full config row as a ``job_config`` struct."""
    return configs.select(*JOB, struct("*").alias("job_config"))


def enrich_with_config(
    runs: DataFrame, configs: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each run's config as a ``job_config`` struct, null if its job has none."""
    return lookup_exact(runs, nest_configs(configs), JOB, how=how)


def get_pinned_versions(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the distinct versions that requests pin by ``run_id`` and ``last_updated_time``."""
    pinned_keys = materialize(_get_pinned_keys(requests))
    return versions(join_null_safe(ledger, pinned_keys, VERSION_KEY, "left_semi"))


def _offered(ledger: DataFrame, index_by_time: Column) -> DataFrame:
    """Key versions by ``requested_time``, using '' for each run's latest version.

    Versions matching ``index_by_time`` are also keyed by their own timestamp.
    """
    lookup_times = when(index_by_time, array(lit(""), "last_updated_time")).otherwise(
        array(lit(""))
    )
    candidates = ledger.filter("run_id != ''").withColumn(
        "requested_time", explode(lookup_times)
    )
    return get_latest_versions(
        candidates, REQUESTED_VERSION_KEYS, ["last_updated_time"]
    )


def build_version_lookup(
    ledger: DataFrame, requests: DataFrame | None = None
) -> DataFrame:
    """Build a lookup table with one version per ``run_id`` and ``requested_time``, in one scan.

    With ``requests``, older versions are included only if a request pins them, which is rare.
    Materializing the pinned keys gives Spark their size, which can avoid shuffling the ledger.
    """
    if requests is None:
        return _offered(ledger, lit(True))
    flagged = lookup_exact(
        ledger, materialize(_get_pinned_keys(requests)), VERSION_KEY, found="_pinned"
    )
    return _offered(flagged, col("_pinned")).drop("_pinned")


def with_requested_time(requests: DataFrame) -> DataFrame:
    """Rename ``last_updated_time`` to ``requested_time``, filling nulls with '' (latest)."""
    normalized = requests.withColumn(
        "requested_time", coalesce("last_updated_time", lit(""))
    )
    return normalized.drop("last_updated_time")


def find_versions(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Join each request to its ledger version, leaving the ledger columns null if unmatched.

    A request has a ``run_id`` and a ``last_updated_time``, which is kept as ``requested_time``.
    A blank timestamp selects the latest version; any other value must match exactly.
    """
    version_lookup = build_version_lookup(ledger, requests)
    return salted_join(
        lookup_exact,
        with_requested_time(requests),
        version_lookup,
        REQUESTED_VERSION_KEYS,
    )


def resolve_runs(
    requests: DataFrame, ledger: DataFrame, configs: DataFrame
) -> DataFrame:
    """Join each request to its ledger version and config, reporting failures in ``resolve_error``.

    All request, ledger and config columns pass through, including unrecognized ones.
    """
    return resolve_configs(find_versions(requests, ledger), configs)


def resolve_configs(versioned_requests: DataFrame, configs: DataFrame) -> DataFrame:
    """Add ``job_config`` and ``resolve_error`` to requests already joined to their versions."""
    valid_configs = configs.filter("job_id != '' and job_type != ''")
    missing_version = isnull("last_updated_time")
    errors = [
        (is_blank("run_id"), "missing_run_id"),
        (missing_version & (col("requested_time") != ""), "version_not_found"),
        (missing_version, "run_not_found"),
        (is_blank("job_id") | is_blank("job_type"), "missing_job_key"),
        (isnull("job_config"), "config_not_found"),
    ]
    with_config = enrich_with_config(versioned_requests, valid_configs)
    return with_config.withColumn("resolve_error", first_match(errors))


def resolve_status() -> Column:
    """Return the audit log status for a request processed by :func:`resolve_runs`."""
    return when(isnull("resolve_error"), SUCCESS).otherwise(FAILED)


def display_run_id() -> Column:
    """Return ``run_id`` for reports, replacing blanks with a placeholder."""
    return if_blank("run_id", MISSING_RUN_ID).alias("run_id")


def display_job_id() -> Column:
    """Return ``job_id`` for reports, replacing blanks with a placeholder."""
    return if_blank("job_id", UNKNOWN_JOB_ID).alias("job_id")


def build_audit_rows(
    df: DataFrame,
    stage: Column | str,
    status: Column | str,
    log_time: Column,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build one audit row per input row. ``stage`` and ``status`` are literals or expressions."""
    return df.select(
        display_run_id(),
        format_utc(log_time, "microseconds").alias("log_time"),
        display_job_id(),
        lit(stage).alias("stage"),
        lit(status).alias("status"),
        expiry_after(log_time, AUDIT_TTL).alias("delete_at"),
        *extra_columns,
    )


def _filter_successful_runs(
    ledger: DataFrame, success_statuses: Sequence[str]
) -> DataFrame:
    return ledger.filter(
        col("status").isin(*success_statuses) & parse_utc("start_time").isNotNull()
    )


def get_last_success_watermarks(
    ledger: DataFrame, success_statuses: Sequence[str] = (COMPLETED,)
) -> DataFrame:
    """Return each job's watermark (``mark``): the start time of its latest successful run.

    Using the start time rather than the end time ensures changes made during that run are reloaded.
    """
    return (
        _filter_successful_runs(ledger, success_statuses)
        .groupBy(*JOB)
        .agg(F.max("start_time").alias("mark"))
    )


def get_watermarks_at_request_time(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the job's watermark as of each request's start time, and the lookback in seconds."""
    jobs = get_latest_runs(ledger, *JOB).dropna(subset=JOB).drop("last_updated_time")
    job_requests = salted_join(lookup_exact, requests, jobs, ["run_id"], how="inner")
    job_requests = job_requests.select(
        "execution_id", *JOB, unix_seconds("started_at").alias("at")
    )
    watermarks = _filter_successful_runs(ledger, [COMPLETED]).select(
        *JOB,
        parse_utc_seconds("last_updated_time").alias("at"),
        col("start_time").alias("mark"),
    )
    with_watermark = with_max_as_of(
        job_requests, watermarks.dropna(), JOB, "at", "mark", ["execution_id"]
    )
    return with_watermark.withColumn(
        "lookback_seconds", col("at") - parse_utc_seconds("mark")
    ).drop("at")


def is_changed_since(changed_at_col: str, watermark: Column) -> Column:
    """Check if a naive UTC timestamp is at or after the watermark. No watermark means full load."""
    return watermark.isNull() | (
        col(changed_at_col) >= to_utc_timestamp_ntz(parse_utc(watermark))
    )


def filter_changed_since(
    df: DataFrame, watermarks: DataFrame, changed_at_col: str
) -> DataFrame:
    """Return the rows changed since their job's watermark, which is added as ``mark``."""
    return lookup_exact(df, watermarks, JOB).filter(
        is_changed_since(changed_at_col, col("mark"))
    )


def add_since_param(df: DataFrame, url_col: str, watermark_col: str) -> DataFrame:
    """Append a ``changedSince=<watermark>`` query parameter to each URL that has a watermark."""
    separator = when(col(url_col).contains("?"), "&").otherwise("?")
    return df.withColumn(
        url_col,
        coalesce(
            concat(url_col, separator, lit("changedSince="), watermark_col), url_col
        ),
    )
