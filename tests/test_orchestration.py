"""Tests for orchestration job outputs, failure recovery and idempotent reruns."""

import json

import pytest
from pyspark.sql.functions import col, count, to_json

from tablesync.operators import ledger, outcomes, pre_steps
from tablesync.plans import follow_ups, orchestration, requests
from tablesync.sources import stores
from tablesync.sources.dataset import AS_OF
from tablesync.sources.folders import Folder
from tablesync.sources.tables import AppendTable, SnapshotTable
from tablesync.sources.typed_items import read_side_tables
from tests.support import (
    collect_by_key,
    create_df,
    timestamp_at_minute,
    rows,
    settings,
    ledger_timestamp_at_minute,
    write_tables,
)

MARK_STEP_CONFIG = {"pre_step_type": pre_steps.WATERMARK_STEP}
PULL_STEP_CONFIG = {
    "pre_step_type": pre_steps.PULL_STEP,
    "tables": ["service", "absent"],
}
JOB_PARAM = '{"batch_size": 5}'
ONE_WEEK_LATER = int(AS_OF.timestamp()) + 604_800


def config(job_id, **overrides):
    runner = {
        "type": "ECS_Fargate",
        "name": "loader",
        "config": {"param_store_table": "store"},
    }
    return {
        "job_id": job_id,
        "job_type": "t",
        "job_runner": runner,
        "job_param": JOB_PARAM,
        **overrides,
    }


def version(run_id, minute, status, job_id="parent"):
    return (
        run_id,
        ledger_timestamp_at_minute(minute),
        job_id,
        "t",
        "MANUAL",
        status,
        ledger_timestamp_at_minute(minute),
    )


@pytest.fixture(scope="module")
def small_dir(spark, tmp_path_factory):
    """Write four requests: success, store write failure, unknown run and poll limit exceeded."""
    launch_response = {"tasks": [{"task_arn": "task/1"}]}
    polls = [
        (1, 11, "PENDING"),
        (1, 12, "RUNNING"),
        (1, 12, "TERMINATED"),
        (1, 13, "RUNNING"),
    ]
    polls += [(4, 11 + offset, "RUNNING") for offset in range(125)]
    child_jobs = [{"id": "child", "type": "t"}] * 2 + [{"id": "gone", "type": "t"}]
    return write_tables(
        tmp_path_factory.mktemp("runs"),
        job_configs=[
            config(
                "parent",
                pre_steps=json.dumps([MARK_STEP_CONFIG, PULL_STEP_CONFIG]),
                next_jobs=child_jobs,
            ),
            config("child"),
        ],
        side_configs=[("service", "parent", "t", '{"region": {"S": "north"}}')],
        job_runs=[
            *[version(run_id, 0, "WAITING") for run_id in ("good", "refused", "slow")],
            version("old", -60, "COMPLETED"),
            version("broken", -9, "RUNNING", "child"),
            version("broken", -8, "FAILED", "child"),
        ],
        executions=[
            (1, timestamp_at_minute(10), "good", None, launch_response),
            (2, timestamp_at_minute(10), "refused", None, {"store_error": "full"}),
            (3, timestamp_at_minute(10), "unknown", None, launch_response),
            (4, timestamp_at_minute(10), "slow", None, launch_response),
        ],
        status_events=[
            (
                n,
                timestamp_at_minute(minute),
                timestamp_at_minute(minute),
                execution_id,
                "poll",
                state,
                "SUCCESS",
            )
            for n, (execution_id, minute, state) in enumerate(polls)
        ],
    )


def history(out, run_id):
    return rows(
        AppendTable(out / "ledger").read().filter(col("run_id") == run_id),
        "last_updated_time",
        "status",
    )


def assert_outcomes_are_recorded(out):
    assert history(out, "good") == [
        (ledger_timestamp_at_minute(0), "WAITING"),
        (ledger_timestamp_at_minute(11), "RUNNING"),
        (ledger_timestamp_at_minute(12), "RUNNING"),
        (ledger_timestamp_at_minute(12 + 1 / 60), "COMPLETED"),
    ]
    assert [status for _, status in history(out, "refused")] == [
        "WAITING",
        "TRIGGER_FAILED",
    ]
    assert [status for _, status in history(out, "slow")] == ["WAITING"] + [
        "RUNNING"
    ] * 120


def test_orchestration_resumes_after_failure_without_data_loss_or_duplicates(
    spark, small_dir, out, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(outcomes, "ledger_changes", raise_connection_error)
        orchestration.orchestrate_runs(spark, small_dir, out.path)
    for _ in range(2):
        result_df = orchestration.orchestrate_runs(spark, small_dir, out.path)

    assert collect_by_key(result_df, "execution_id", "outcome", "children") == {
        1: ("SUCCESS", 1),
        2: ("TRIGGER_FAILED", 0),
        3: ("CONFIG_ERROR", 0),
        4: ("POLL_LIMIT", 0),
    }
    assert_outcomes_are_recorded(out)
    child_runs_df = (
        AppendTable(out / "ledger").read().filter("trigger_type = 'PARENT_JOB'")
    )
    [child_run] = rows(child_runs_df, "job_id", "status", ledger.parent_run_id())
    assert child_run == ("child", "WAITING", "good")
    assert rows(stores.payload_store(out).read()) == [
        ("good", JOB_PARAM, ONE_WEEK_LATER),
        ("slow", JOB_PARAM, ONE_WEEK_LATER),
    ]
    assert rows(AppendTable(out / "rejected").read(), "execution_id") == [(3,), (4,)]

    stage_counts_df = (
        stores.audit_log(out)
        .read()
        .groupBy("execution_id")
        .agg(count("*").alias("stages"))
    )
    assert collect_by_key(stage_counts_df, "execution_id", "stages") == {
        1: 6,
        2: 4,
        3: 1,
        4: 4,
    }
    document = (
        SnapshotTable(out / "documents").read().filter("execution_id = 1").first()
    )
    assert document.job_config.job_param == JOB_PARAM
    assert document.pre_steps_result.asDict(recursive=True) == {
        "job_param": JOB_PARAM,
        "change_since_append": {
            "last_successful_start_time": ledger_timestamp_at_minute(-60)
        },
        "ddb_config_pull": {"service": '{"region": {"S": "north"}}', "absent": None},
    }


def test_monitoring_appends_heartbeats_and_final_statuses_once(spark, small_dir, out):
    for _ in range(2):
        requests.monitor_runs(spark, small_dir, out.path)
    assert_outcomes_are_recorded(out)
    poll_errors_df = SnapshotTable(out / "poll_limit_errors").read()
    assert rows(poll_errors_df, "execution_id", "polls") == [(4, 121)]


@pytest.mark.parametrize("job", [requests.monitor_runs, orchestration.orchestrate_runs])
def test_colliding_timestamps_shift_to_next_unused_second_idempotently(
    spark, tmp_path, out, job
):
    states = ["RUNNING", "RUNNING", "TERMINATED"]
    input_dir = write_tables(
        tmp_path / "data",
        job_configs=[config("parent")],
        job_runs=[version("r", 0, "WAITING"), version("r", 1 + 1 / 60, "RUNNING")],
        executions=[
            (1, timestamp_at_minute(0), "r", None, {"tasks": [{"task_arn": "task/1"}]})
        ],
        status_events=[
            (
                n,
                timestamp_at_minute(1),
                timestamp_at_minute(1),
                1,
                "poll",
                state,
                "SUCCESS",
            )
            for n, state in enumerate(states)
        ],
    )
    for _ in range(2):
        job(spark, input_dir, out.path)
    expected_statuses = ["RUNNING", "RUNNING", "RUNNING", "COMPLETED"]
    assert history(out, "r")[1:] == [
        (ledger_timestamp_at_minute(1 + n / 60), status)
        for n, status in enumerate(expected_statuses)
    ]


def test_orchestration_scans_all_ledger_columns_only_to_copy_and_resolve(
    spark, small_dir, out, stored_plans
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        orchestration.orchestrate_runs(spark, small_dir, out.path)
    lines = "".join(stored_plans).splitlines()
    scans = [
        line
        for line in lines
        if "job_runs.parquet" in line or f"{out.path}/ledger" in line
    ]
    assert (len(scans), sum("last_heartbeat_time" in scan for scan in scans)) == (5, 2)


def test_launch_records_reference_stored_payload_by_key_only(spark, small_dir, out):
    requests.launch_container_runs(spark, small_dir, out.path)
    launches_df = SnapshotTable(out / "launches").read()
    assert JOB_PARAM not in str(rows(launches_df))
    assert collect_by_key(launches_df, "execution_id", "payload_key") == {
        1: "good",
        2: None,
        4: "slow",
    }
    assert rows(stores.payload_store(out).read(), "run_id") == [("good",), ("slow",)]
    assert collect_by_key(stores.audit_log(out).read(), "execution_id", "status") == {
        1: "TRIGGERED",
        2: "TRIGGER_FAILED",
        4: "TRIGGERED",
    }


def test_resolve_runs_audits_all_requests_and_partitions_by_audit_status(
    spark, small_dir, out
):
    requests.resolve_runs(spark, small_dir, out.path)
    failed_df = (
        SnapshotTable(out / "requests").current() / "audit_status=FAILED"
    ).read()
    assert rows(failed_df, "run_id", "resolve_error") == [("unknown", "run_not_found")]
    audit_entries = collect_by_key(
        stores.audit_log(out).read(),
        "execution_id",
        "job_id",
        "stage",
        "status",
        "delete_at",
    )
    assert len(audit_entries) == 4
    assert audit_entries[3] == (
        "<unknown>",
        "GetConfig",
        "FAILED",
        int(AS_OF.timestamp()) + 2_592_000,
    )


def test_route_runs_uses_first_matching_rule(spark, small_dir, out):
    requests.route_runs(
        spark,
        small_dir,
        out.path,
        [("other", "x"), ("ECS_Fargate", "first"), ("ECS_Fargate", "second")],
    )
    assert SnapshotTable(out / "runs").current().names() == ["route=first"]


def test_schedule_next_jobs_is_idempotent(spark, small_dir, out):
    for outcome in ("scheduled", "exists"):
        child_runs_df = follow_ups.schedule_next_jobs(spark, small_dir, out.path)
        assert rows(child_runs_df, "job_id", "outcome") == [
            ("child", outcome),
            ("gone", "no_config"),
        ]


def test_gating_rerun_starts_no_additional_runs(spark, small_dir, out):
    first_pass_df = follow_ups.gate_waiting_runs(
        spark, small_dir, out.path, now=timestamp_at_minute(-5)
    )
    assert collect_by_key(first_pass_df, "run_id", "decision") == {
        "good": "start",
        "refused": "queued",
        "slow": "queued",
    }
    second_pass_df = follow_ups.gate_waiting_runs(spark, small_dir, out.path)
    assert rows(second_pass_df, "decision") == [("already_running",)] * 2
    start_requests_df = AppendTable(out / "start_requests").read()
    assert rows(start_requests_df, "run_id", "job_config.job_param") == [
        ("good", JOB_PARAM)
    ]


def test_gating_rerun_starts_only_new_runs_despite_invalid_timestamps(
    spark, tmp_path, out
):
    timestamps = [
        "2024-02-30T00:00:00Z",
        "soon",
        "9999-12-31T23:59:59Z",
        ledger_timestamp_at_minute(0),
    ]
    waiting_runs = [
        (f"r{n}", timestamp, "parent", "t", "MANUAL", "WAITING")
        for n, timestamp in enumerate(timestamps)
    ]
    configs = [config("parent", concurrent_runs_enabled=True)]
    for run_count, expected_run_ids in ((3, ["r0", "r1", "r2"]), (4, ["r3"])):
        input_dir = write_tables(
            tmp_path / str(run_count),
            job_runs=waiting_runs[:run_count],
            job_configs=configs,
        )
        decisions_df = follow_ups.gate_waiting_runs(spark, input_dir, out.path)
        assert collect_by_key(decisions_df, "run_id", "decision") == dict.fromkeys(
            expected_run_ids, "start"
        )


def test_restart_resolves_to_version_before_failure(spark, small_dir, out):
    follow_ups.restart_failed_runs(spark, small_dir, out.path)
    assert rows(SnapshotTable(out / "requests").read()) == [
        ("broken", ledger_timestamp_at_minute(-9))
    ]
    resolved_df = SnapshotTable(out / "resolved").read()
    assert rows(resolved_df, "status", "job_config.job_id") == [("RUNNING", "child")]


def test_apply_pre_steps_includes_only_registered_steps_with_results(spark):
    default_steps = {pre_steps.WATERMARK_STEP, pre_steps.PULL_STEP}
    cases = [
        ([MARK_STEP_CONFIG, PULL_STEP_CONFIG], default_steps),
        ([MARK_STEP_CONFIG, MARK_STEP_CONFIG], {pre_steps.WATERMARK_STEP}),
        ([PULL_STEP_CONFIG, {**PULL_STEP_CONFIG, "tables": []}], {pre_steps.PULL_STEP}),
        (
            [
                MARK_STEP_CONFIG,
                {"pre_step_type": "other"},
                {},
                {"pre_step_type": ""},
                "text",
                None,
                PULL_STEP_CONFIG,
            ],
            default_steps,
        ),
        (
            [
                {"pre_step_type": 7},
                {"pre_step_type": True},
                {"type": pre_steps.WATERMARK_STEP},
            ],
            set(),
        ),
        (
            [
                {**PULL_STEP_CONFIG, "tables": []},
                {"pre_step_type": pre_steps.PULL_STEP},
            ],
            set(),
        ),
        ([{"pre_step_type": "count"}] * 3, {"count"}),
        ([], set()),
        (None, set()),
    ]
    configs_df = create_df(
        spark,
        [
            config(str(n), pre_steps=json.dumps(steps))
            for n, (steps, _) in enumerate(cases)
        ],
        "job_configs",
    )
    handlers = pre_steps.build_default_handlers(
        create_df(spark, [], "job_runs"), create_df(spark, [], "side_configs")
    )
    handlers["count"] = lambda steps_df: steps_df.groupBy(*ledger.JOB).agg(
        count("*").alias("result")
    )

    enriched_df = pre_steps.apply_pre_steps(
        configs_df.select(*ledger.JOB), configs_df, handlers
    )
    results = collect_by_key(enriched_df, "job_id", to_json("pre_steps_result"))
    for case_index, (_, expected_steps) in enumerate(cases):
        assert set(json.loads(results[str(case_index)])) == {
            "job_param",
            *expected_steps,
        }


def test_read_side_tables_warns_if_missing_and_raises_if_unreadable(
    spark, tmp_path, caplog
):
    folder = Folder(spark, tmp_path)
    (folder / "service").publish(
        create_df(
            spark,
            [("j", "t", True, None)],
            "job_id string, job_type string, flag boolean, region string",
        )
    )
    [(table_name, _, _, item)] = rows(read_side_tables(folder, ["service", "absent"]))
    assert (table_name, json.loads(item)) == (
        "service",
        {"job_id": "j", "job_type": "t", "flag": True, "region": None},
    )
    assert "absent does not exist" in caplog.text

    (tmp_path / "damaged").write_text("not Parquet, on purpose")
    with pytest.raises(Exception, match="damaged"):
        read_side_tables(folder, ["damaged"])
