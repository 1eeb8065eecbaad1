"""Tests for log parsing, search and template mining."""

from pyspark.sql.functions import floor, least, lit, timestamp_seconds

from tablesync.operators import logs, templates
from tablesync.plans.logs import mine_log_templates
from tests.support import (
    collect_by_key,
    create_df,
    timestamp_at_minute,
    read_rows,
    rows,
)

LOG_LINE_PREFIX = "2024-01-10T00:00:00.000Z\treq-1\t"


def log(spark, messages):
    """Create a DataFrame of synthetic log events spaced one minute apart."""
    return create_df(
        spark,
        [
            (n, timestamp_at_minute(n), timestamp_at_minute(n), "g", "s", message)
            for n, message in enumerate(messages)
        ],
        "log_events",
    )


def test_parse_tagged_logs_allows_commas_and_keeps_last_duplicate_field(spark):
    line = f"[INFO]\t{LOG_LINE_PREFIX}[Launcher] [SEEN] keys=['a', 'b'], url=x?p=1,q=2, n=1, n=, N=3\n"
    fields = collect_by_key(
        logs.parse_tagged_logs(log(spark, [line])), "field_name", "field_value"
    )
    assert fields == {"keys": "['a', 'b']", "url": "x?p=1,q=2", "n": "", "N": "3"}


def test_search_logs_applies_pattern_start_time_and_limit(spark):
    events_df = log(
        spark, ["disk 1 full", "disk 2 full", "fine", "disk 3 full", "disk x full"]
    )
    assert rows(
        logs.search_logs(events_df, r"disk \d", since=timestamp_at_minute(1)),
        "row_no",
        "event_id",
    ) == [
        (1, 3),
        (2, 1),
    ]
    assert rows(logs.search_logs(events_df, r"disk \d", limit=1), "event_id") == [(3,)]


def test_recent_logs_deduplicates_before_applying_limit(spark):
    event_id = least("id", lit(20_000))
    events_df = spark.range(30_000).select(
        event_id.alias("event_id"), timestamp_seconds(floor(event_id / 3)).alias("ts")
    )
    latest_rows = rows(logs.recent_logs(events_df), "row_no", "event_id")
    assert latest_rows == [(n + 1, 20_000 - n) for n in range(50)]


def test_mine_templates_masks_parameters_and_separates_error_types(spark):
    names = ["fees", "rates", "trades", "limits", "prices"]
    error_types = ["DiskFull", "Timeout", "Refused", "Throttled"]
    messages = [
        f"copied {n} rows from {source} to {target}"
        for n, source in enumerate(names)
        for target in names
    ]
    messages += [
        f"[ERROR]\t{LOG_LINE_PREFIX}[{name}] [FAILED] job={name}, error_type={error_type}"
        for name in names
        for error_type in error_types
    ]
    messages += [
        "cache is warm",
        "cache is cold",
        f"[CRITICAL]\t{LOG_LINE_PREFIX}power lost in rack 12",
    ]

    templates_df = templates.mine_templates(
        log(spark, messages),
        timestamp_at_minute(47),
        new_within=timestamp_at_minute(1) - timestamp_at_minute(0),
    )
    assert collect_by_key(
        templates_df, "template", "events", "is_failure", "is_new"
    ) == {
        "copied <n> rows from <*> to <*>": (25, False, False),
        **{
            f"[<component>] [FAILED] job=<*>, error_type={error_type}": (5, True, False)
            for error_type in error_types
        },
        "cache is warm": (1, False, False),
        "cache is cold": (1, False, True),
        "power lost in rack <n>": (1, True, True),
    }


def test_templates_count_each_event_once_and_have_low_cardinality(spark, any_dir):
    event_ids = {row["event_id"] for row in read_rows(any_dir, "log_events")}
    counts = collect_by_key(mine_log_templates(spark, any_dir), "template_id", "events")
    assert sum(counts.values()) == len(event_ids)
    assert len(counts) <= len(event_ids) / 8
