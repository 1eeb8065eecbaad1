"""Tests for the run ledger: request resolution, watermarks, appends, TTLs and validation."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tablesync.operators import ledger, records
from tablesync.operators.versions import get_key_history
from tablesync.plans.requests import resolve_runs
from tablesync.sources import stores
from tablesync.sources.dataset import AS_OF
from tablesync.sources.tables import AppendTable
from tests.support import (
    collect_by_key,
    create_df,
    timestamp_at_minute,
    rows,
    ledger_timestamp_at_minute,
)

NOW = int(AS_OF.timestamp())
RUN_VERSIONS_SCHEMA = "run_id string, last_updated_time string, job_id string, job_type string, status string"


def test_resolve_runs_returns_version_or_error_code(spark):
    history = [
        ("good", "t1", "client", "sourcing", "WAITING"),
        ("good", "t1", "client", "sourcing", "WAITING"),
        ("good", "t2", "client", "sourcing", "RUNNING"),
        ("keyless", "t1", "client", "", "WAITING"),
        ("orphan", "t1", "gone", "sourcing", "WAITING"),
    ]
    cases = [
        ("good", None, "RUNNING", None),
        ("good", "", "RUNNING", None),
        ("good", "t1", "WAITING", None),
        (None, None, None, "missing_run_id"),
        ("", "t1", None, "missing_run_id"),
        ("good ", None, None, "run_not_found"),
        ("good", "t3", None, "version_not_found"),
        ("keyless", None, "WAITING", "missing_job_key"),
        ("orphan", None, "WAITING", "config_not_found"),
    ]
    resolved_df = ledger.resolve_runs(
        create_df(
            spark,
            [(n, *case) for n, case in enumerate(cases)],
            "n int, run_id string, last_updated_time string",
        ),
        create_df(spark, history, RUN_VERSIONS_SCHEMA).withColumn(
            "new_run_field", lit(1)
        ),
        create_df(
            spark,
            [("client", "sourcing", 2)],
            "job_id string, job_type string, new_config_field int",
        ),
    )
    assert collect_by_key(resolved_df, "n", "status", "resolve_error") == {
        n: case[2:] for n, case in enumerate(cases)
    }
    assert rows(
        resolved_df.filter("n = 0"), "new_run_field", "job_config.new_config_field"
    ) == [(1, 2)]


def test_watermark_is_latest_start_time_of_completed_runs(spark):
    history = [
        ("client", "sourcing", "COMPLETED", ledger_timestamp_at_minute(1)),
        ("client", "sourcing", "FAILED", ledger_timestamp_at_minute(2)),
        ("client", "sourcing", "COMPLETED", ledger_timestamp_at_minute(3)),
        ("client", "sourcing", "SUCCESS", ledger_timestamp_at_minute(4)),
        ("client", "sourcing", "COMPLETED", "2999-02-30T00:00:00Z"),
        ("client", "other", "RUNNING", ledger_timestamp_at_minute(5)),
    ]
    df = create_df(
        spark,
        history,
        "job_id string, job_type string, status string, start_time string",
    )
    assert rows(ledger.get_last_success_watermarks(df)) == [
        ("client", "sourcing", ledger_timestamp_at_minute(3))
    ]
    assert rows(
        ledger.get_last_success_watermarks(df, ledger.SUCCESS_STATUSES), "mark"
    ) == [(ledger_timestamp_at_minute(4),)]


def test_get_key_history_applies_extra_filter(spark):
    history_df = create_df(
        spark, [("a", 1), ("a", 2), ("b", 2)], "key string, version int"
    )
    keys_df = create_df(spark, [("a",), ("a",)], "key string")
    assert rows(get_key_history(history_df, keys_df, ["key"], col("version") > 1)) == [
        ("a", 2)
    ]


def test_append_versions_fills_timestamps_and_is_idempotent(spark, out):
    table = AppendTable(out).starting_with(
        create_df(
            spark,
            [("a", ledger_timestamp_at_minute(0), "j", "t", "WAITING")],
            RUN_VERSIONS_SCHEMA,
        )
    )
    changes = [
        ("a", ledger_timestamp_at_minute(0), "j", "t", "already stored"),
        ("a", "", "j", "t", "yields to its own time"),
        ("a", ledger_timestamp_at_minute(5), "j", "t", "COMPLETED"),
        ("b", None, "j", "t", "RUNNING"),
    ]
    for _ in range(2):
        stores.append_versions(
            table,
            create_df(spark, changes, RUN_VERSIONS_SCHEMA).withColumn("extra", lit(1)),
            timestamp_at_minute(5),
        )
    assert rows(table.read(), *ledger.VERSION_KEY, "status", "extra") == [
        ("a", ledger_timestamp_at_minute(0), "WAITING", None),
        ("a", ledger_timestamp_at_minute(5), "COMPLETED", 1),
        ("b", ledger_timestamp_at_minute(5), "RUNNING", 1),
    ]


def test_add_timestamps_preserves_existing_values_and_adds_ttl(spark):
    df = create_df(spark, [("given",), ("",)], "time string")
    timestamped_df = records.add_timestamps(
        df,
        "time",
        AS_OF + timedelta(microseconds=50),
        "microseconds",
        timedelta(days=7),
    )
    assert rows(timestamped_df) == [
        ("2024-01-31T00:00:00.000050Z", NOW + 604_800),
        ("given", NOW + 604_800),
    ]


def test_missing_required_column_fails_validation_for_all_rows(spark):
    df = create_df(spark, [(1, " "), (2, ""), (3, None)], "id int, name string")
    validated_df = records.validate_required(df, ["id", "name", "absent"])
    assert collect_by_key(validated_df, "id", "failed_field") == {
        1: "absent",
        2: "name",
        3: "name",
    }
