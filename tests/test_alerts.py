"""Tests that throttling matches sequential processing, with and without key slicing."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, expr, struct

from tablesync.operators import alerts
from tablesync.operators.gate import throttle_events
from tablesync.plans import alerts as jobs
from tablesync.sources.tables import AppendTable
from tests.support import (
    collect_by_key,
    create_df,
    sort_nulls_first,
    timestamp_at_minute,
    rows,
    settings,
)

MINUTES = [0, 1, 7, 10, 11, 20, 21]

# One throttle key per traffic pattern, mapped to (event time span, cooldown durations).
TRAFFIC_SCENARIOS = {
    "sparse": (20_000, [0, 10, 50]),
    "steady": (1000, [37]),
    None: (300, [5, 20]),
    "storm within one hold": (20, [0, 0, 100]),
    "nothing holds": (50, [0]),
    "rare long holds": (1000, [1] * 30 + [300]),
}


def build_failed_send_example(spark):
    """Build alerts for one key: the first send fails after two minutes, the rest succeed instantly."""
    events = [
        (
            minute,
            timestamp_at_minute(minute),
            timestamp_at_minute(minute),
            "k",
            "s",
            True,
            minute > 0,
            0 if minute else 120_000,
        )
        for minute in MINUTES
    ]
    return create_df(spark, events, "alert_events")


def test_only_successful_send_starts_throttle_window(spark):
    assert rows(
        alerts.throttle_alerts(build_failed_send_example(spark)),
        "alert_id",
        "decision",
        "blocked_by",
    ) == [
        (0, "FAILED", None),
        (1, "SENT", None),
        (7, "THROTTLED", 1),
        (10, "THROTTLED", 1),
        (11, "SENT", None),
        (20, "THROTTLED", 11),
        (21, "SENT", None),
    ]


def test_alert_is_suppressed_while_failing_send_is_in_flight(spark):
    decisions = collect_by_key(
        alerts.suppress_in_flight(build_failed_send_example(spark)),
        "alert_id",
        "decision",
    )
    assert decisions[1] == "IN_FLIGHT"
    assert [minute for minute in MINUTES if decisions[minute] == "SENT"] == [7, 20]


def test_throttle_key_and_window_are_configurable(spark):
    decisions_df = alerts.throttle_alerts(
        build_failed_send_example(spark), col("alert_id") >= 10, timedelta(hours=1)
    )
    assert rows(decisions_df.filter("decision = 'SENT'"), "alert_id") == [(1,), (10,)]


def test_throttle_events_matches_sequential_reference(spark, slicing):
    rng, events = random.Random(1), []
    for event_id in range(3000):
        scenario = rng.choice(list(TRAFFIC_SCENARIOS))
        time_span, cooldowns = TRAFFIC_SCENARIOS[scenario]
        key = scenario if rng.random() < 0.9 else f"cold {event_id % 50}"
        events.append((key, rng.randrange(time_span), event_id, rng.choice(cooldowns)))
    expected, state_by_key = {}, {}
    for key, event_time, event_id, cooldown in sort_nulls_first(events):
        if key not in state_by_key or event_time >= state_by_key[key][0]:
            state_by_key[key] = event_time + cooldown, event_id
        expected[event_id] = state_by_key[key][1] == event_id, state_by_key[key][1]

    df = create_df(spark, events, "key string, at long, id long, hold long")
    cooldown = struct(expr("at + hold").alias("until"), "id")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result_df = throttle_events(df, ["key"], col("at"), ["id"], cooldown)
        assert (
            collect_by_key(result_df, "id", "passed", col("holder.id").alias("holder"))
            == expected
        )


@pytest.mark.parametrize(
    ("job", "key", "mailed"),
    [
        (jobs.throttle_alerts, ["alert_id"], "decision = 'SENT'"),
        (jobs.notify_failed_runs, ["run_id", "last_updated_time"], "true"),
    ],
)
def test_rerun_does_not_duplicate_outbox_rows(
    spark, awkward_dir, out, job, key, mailed
):
    job(spark, awkward_dir, out.path)
    result_df = job(spark, awkward_dir, out.path)
    assert rows(AppendTable(out / "outbox").read(), *key) == rows(
        result_df.filter(mailed), *key
    )
