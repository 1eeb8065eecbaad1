"""Tests that streams are unaffected by crashes or micro-batch boundaries and evict old state."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tablesync.sources.dataset import SCHEMAS
from tablesync.sources.folders import Folder
from tablesync.sources.stores import audit_log
from tablesync.sources.tables import AppendTable
from tablesync.sql_forms import get_job_sql
from tablesync.streaming import access, alerts, logs, replay, runs
from tablesync.streaming.event_time import ALLOWED_DELAY, EventTimeJob
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    create_df,
    timestamp_at_minute,
    read_rows,
    rows,
    settings,
    ledger_timestamp_at_minute,
    write_tables,
)


def get_late_event_ids(data_dir, table, id_column):
    return {
        row[id_column]
        for row in read_rows(data_dir, table)
        if row["received_at"] - row["ts"] > ALLOWED_DELAY
    }


def run_with_injected_crash(job, spark, data_dir, out, monkeypatch, table):
    """Run a job in four batches, crashing and restarting after its second write to ``table``."""
    original_publish = Folder.publish
    write_counter = count(1)

    def publish_then_crash(folder, *args, **kwargs):
        original_publish(folder, *args, **kwargs)
        if folder.path.startswith(f"{out.path}/{table}/") and next(write_counter) == 2:
            raise ConnectionError("made-up crash")

    monkeypatch.setattr(replay, "MIN_BATCHES", 4)
    monkeypatch.setattr(Folder, "publish", publish_then_crash)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job(spark, data_dir, out.path)
    result_df = job(spark, data_dir, out.path)
    assert_matches_sql(result_df.toArrow(), get_job_sql(job), data_dir)
    return result_df


def test_late_requests_are_quarantined_exactly_once(
    spark, awkward_dir, out, monkeypatch
):
    run_with_injected_crash(
        access.stream_revoked_requests, spark, awkward_dir, out, monkeypatch, "results"
    )
    late_df = AppendTable(out / "late_events").read()
    assert "token" not in late_df.columns
    expected = get_late_event_ids(awkward_dir, "access_log", "request_id")
    assert collect_by_key(late_df, "request_id", "ts").keys() == expected


def test_late_log_lines_are_counted_exactly_once(spark, awkward_dir, out, monkeypatch):
    run_with_injected_crash(
        logs.stream_error_rates, spark, awkward_dir, out, monkeypatch, "line_counts"
    )
    [(late_count,)] = rows(logs.read_error_rates(out), F.sum("late_lines"))
    assert late_count == len(get_late_event_ids(awkward_dir, "log_events", "event_id"))


def test_dispatched_requests_are_audited_exactly_once(
    spark, awkward_dir, out, monkeypatch
):
    result_df = run_with_injected_crash(
        runs.stream_dispatch_requests, spark, awkward_dir, out, monkeypatch, "queues"
    )
    assert rows(audit_log(out).read(), "execution_id") == rows(
        result_df, "execution_id"
    )
    assert AppendTable(out / "queues").read().filter("job_config is null").isEmpty()


def test_small_replay_inherits_conf_and_reduces_shuffle_partitions(
    spark, awkward_dir, out
):
    with settings(
        spark, {"spark.sql.shuffle.partitions": "5000", "spark.custom.setting": "kept"}
    ):
        conf = replay.replay(awkward_dir, "log_events", out).sparkSession.conf
        assert int(conf.get("spark.sql.shuffle.partitions")) < 5000
        assert conf.get("spark.custom.setting") == "kept"
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"


def append_and_stream_logs(spark, out, records):
    """Append log records to the input directory and return a stream over all of its records."""
    create_df(spark, records, "log_events").write.mode("append").parquet(
        f"{out.path}/in"
    )
    return spark.readStream.schema(SCHEMAS["log_events"]).parquet(f"{out.path}/in")


def test_restarted_tail_deduplicates_and_keeps_late_records(spark, out):
    def ingest(*records):
        replay.run_available_now(
            logs.tail_logs(append_and_stream_logs(spark, out, records), out, "disk")
        )
        return rows(logs.match_table(out).read(), "event_id")

    first_record = (
        1,
        timestamp_at_minute(0),
        timestamp_at_minute(1),
        "g",
        "s",
        "disk full",
    )
    assert ingest(
        first_record,
        (2, timestamp_at_minute(0), timestamp_at_minute(1), "g", "s", "fine"),
    ) == [(1,)]
    assert ingest(
        first_record,
        (3, timestamp_at_minute(-9999), timestamp_at_minute(2), "g", "s", "disk slow"),
    ) == [(1,), (3,)]
    out_of_order = (
        4,
        timestamp_at_minute(-180),
        timestamp_at_minute(-180),
        "g",
        "s",
        "disk lost",
    )
    assert ingest(out_of_order) == ingest(out_of_order) == [(1,), (3,), (4,)]


def test_error_rates_include_lines_delivered_far_out_of_order(spark, out):
    newer_record = (
        1,
        timestamp_at_minute(9999),
        timestamp_at_minute(9999),
        "g",
        "s",
        "fine",
    )
    older_records = [
        (2, timestamp_at_minute(0), timestamp_at_minute(1), "g", "s", "ERROR"),
        (3, timestamp_at_minute(0), timestamp_at_minute(11), "g", "s", ""),
    ]
    for records in ([newer_record], older_records, older_records):
        replay.run_available_now(
            logs.build_error_rate_writer(
                append_and_stream_logs(spark, out, records), out
            )
        )
    counts = collect_by_key(
        logs.read_error_rates(out),
        "interval_start",
        "log_lines",
        "error_lines",
        "late_lines",
    )
    assert counts == {
        timestamp_at_minute(0): (1, 1, 1),
        timestamp_at_minute(9995): (1, 0, 0),
    }


def test_second_replay_ingests_new_source_rows(spark, tmp_path, out):
    versions = [
        ("r1", ledger_timestamp_at_minute(5)),
        ("r2", ledger_timestamp_at_minute(0)),
        ("r1", ledger_timestamp_at_minute(6)),
    ]
    for num_versions in (1, 3):
        data_dir = write_tables(
            tmp_path / str(num_versions), job_runs=versions[:num_versions]
        )
        states_df = runs.stream_latest_run_state(spark, data_dir, out.path)
    assert collect_by_key(states_df, "run_id", "last_updated_time") == {
        "r1": ledger_timestamp_at_minute(6),
        "r2": ledger_timestamp_at_minute(0),
    }


def test_closed_replay_rejects_new_rows(spark, tmp_path, out):
    events = [
        (n, timestamp_at_minute(n), timestamp_at_minute(n), "key", "s", True, True, 0)
        for n in range(2)
    ]
    alerts.stream_throttle_alerts(
        spark, write_tables(tmp_path / "1", alert_events=events[:1]), out.path
    )
    with pytest.raises(StreamingQueryException, match="was closed"):
        alerts.stream_throttle_alerts(
            spark, write_tables(tmp_path / "2", alert_events=events), out.path
        )


def test_dispatch_scans_ledger_once_across_batches(
    spark, awkward_dir, out, stored_plans
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        runs.stream_dispatch_requests(spark, awkward_dir, out.path)
    assert len((out / "queues").names()) >= replay.MIN_BATCHES
    assert "".join(stored_plans).count("job_runs.parquet") == 1


def test_throttling_waits_for_delayed_alerts_and_evicts_expired_keys(spark, out):
    def ingest(*events):
        records = [
            (
                alert_id,
                timestamp_at_minute(event_minute),
                timestamp_at_minute(arrival_minute),
                key,
                "s",
                True,
                True,
                0,
            )
            for alert_id, event_minute, arrival_minute, key in events
        ]
        create_df(spark, records, "alert_events").write.mode("append").parquet(
            f"{out.path}/in"
        )
        job = EventTimeJob(alerts.throttle_rule(), out)
        replay.run_available_now(
            job.follow(
                spark.readStream.schema(SCHEMAS["alert_events"]).parquet(
                    f"{out.path}/in"
                )
            )
        )
        return job

    assert ingest((1, 5, 5, "a")).results.read().isEmpty()
    job = ingest((2, 0, 10, "a"), (3, 60, 60, "b"))
    assert collect_by_key(job.results.read(), "alert_id", "decision") == {
        1: "THROTTLED",
        2: "SENT",
    }
    state_folder = out / "state"
    assert rows(
        (state_folder / state_folder.names()[-1]).read().filter("carry"), "throttle_key"
    ) == [("b",)]

    job = ingest((3, 60, 60, "b"))
    job.close()
    assert collect_by_key(job.results.read(), "alert_id", "decision")[3] == "SENT"
    with pytest.raises(StreamingQueryException, match="was closed"):
        ingest((4, 61, 61, "b"))


def test_empty_output_is_written_only_for_first_batch(spark, out):
    # One alert per batch, with equal event and arrival times. Only the last batch finalizes any.
    job = EventTimeJob(alerts.throttle_rule(), out)
    input_path = f"{out.path}/in"
    for minute in (0, 1, 30):
        alert = (
            minute,
            timestamp_at_minute(minute),
            timestamp_at_minute(minute),
            "key",
            "subject",
            True,
            True,
            5,
        )
        create_df(spark, [alert], "alert_events").write.mode("append").parquet(
            input_path
        )
        replay.run_available_now(
            job.follow(
                spark.readStream.schema(SCHEMAS["alert_events"]).parquet(input_path)
            )
        )
    assert [job.results.has_batch(batch_id) for batch_id in range(3)] == [
        True,
        False,
        True,
    ]
    assert [job.late_events.has_batch(batch_id) for batch_id in range(3)] == [
        True,
        False,
        False,
    ]
    assert rows(job.results.read(), "alert_id") == [(0,), (1,)]
