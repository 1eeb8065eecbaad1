"""Tests that approximate aggregations stay within their error bounds."""

import math
from collections import Counter, defaultdict

from pyspark.sql.functions import exp, floor, rand

from tablesync.operators import logs, sketches
from tablesync.plans import estimates
from tablesync.sources.dataset import IDENTIFIER_COLUMNS, read_table
from tests.support import collect_by_key, read_rows, rows


def assert_drift_is_close(estimated, exact):
    assert estimated.keys() == exact.keys()
    for side, count in exact.items():
        assert abs(estimated[side] - count) <= max(
            0.1 * count, 0.005 * sum(exact.values())
        )


def assert_reports_heavy_hitters(heavy_hitters, counts):
    total = counts.total()
    assert {key for key, n in counts.items() if n >= 0.002 * total} <= {
        key for key, _, _ in heavy_hitters
    }
    for key, estimate, reported_total in heavy_hitters:
        assert counts[key] >= 0.001 * total
        assert abs(estimate - counts[key]) <= math.ceil(0.001 * total)
        assert reported_total == total


def test_drift_estimate_is_within_tolerance(spark, any_dir):
    a, b = (
        {tuple(row.values()) for row in read_rows(any_dir, name)}
        for name in ("alt_ids", "alt_ids_copy")
    )
    actual = dict(rows(estimates.approx_drift_estimate(spark, any_dir)))
    assert_drift_is_close(
        actual, {"only_a": len(a - b), "only_b": len(b - a), "both": len(a & b)}
    )


def test_drift_estimate_when_cardinality_exceeds_sketch_capacity(spark):
    a = spark.range(3_000_000)
    b = spark.range(150_000, 3_010_000, numPartitions=5)
    assert_drift_is_close(
        dict(rows(sketches.estimate_drift(a, b))),
        {"only_a": 150_000, "only_b": 10_000, "both": 2_850_000},
    )
    identical_input_drift = dict(
        rows(sketches.estimate_drift(a, spark.range(3_000_000, numPartitions=3)))
    )
    assert (identical_input_drift["only_a"], identical_input_drift["only_b"]) == (0, 0)


def test_distinct_counts_are_within_tolerance(spark, any_dir):
    actual = rows(estimates.approx_distinct_values(spark, any_dir))
    assert len(actual) == 20
    for table, column, total_rows, estimate in actual:
        table_rows = [tuple(row.values()) for row in read_rows(any_dir, table)]
        distinct_values = {
            row[:3] if column == "(key)" else row[IDENTIFIER_COLUMNS.index(column)]
            for row in table_rows
        } - {None}
        assert total_rows == len(table_rows)
        assert abs(estimate - len(distinct_values)) <= (
            max(2, 0.05 * len(distinct_values)) if distinct_values else 0
        )


def test_duration_percentiles_are_within_tolerance(spark, any_dir):
    durations = defaultdict(list)
    for group, timestamp, duration in rows(
        logs.parse_invocation_reports(read_table(spark, any_dir, "log_events")),
        "log_group",
        "ts",
        "duration_ms",
    ):
        durations[group, timestamp.date()].append(duration)

    actual = rows(estimates.approx_duration_percentiles(spark, any_dir))
    assert len(actual) == len(durations)
    for group, day, count, max_duration, *percentiles in actual:
        exact = sorted(durations[group, day])
        assert (count, max_duration) == (len(exact), exact[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            min_rank = math.floor((quantile - 0.01) * count)
            max_rank = math.ceil((quantile + 0.01) * count + 1)
            assert (
                exact[max(min_rank, 1) - 1]
                <= estimate
                <= exact[min(max_rank, count) - 1]
            )


def test_noisy_alert_keys_reports_heavy_hitters(spark, any_dir):
    counts = Counter(row["throttle_key"] for row in read_rows(any_dir, "alert_events"))
    del counts[None]
    assert_reports_heavy_hitters(
        rows(estimates.approx_noisy_alert_keys(spark, any_dir)), counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    keys = spark.range(600_000).select(
        floor(exp(rand(1) * 13)).cast("string").alias("key")
    )
    counts = Counter(collect_by_key(keys.groupBy("key").count(), "key", "count"))
    assert len(counts) > 50_000
    assert_reports_heavy_hitters(
        rows(sketches.find_frequent_values(keys, "key")), counts
    )
