"""Tests that forecasts beat simple baselines on held-out runs without data leakage."""

import math
import statistics
from bisect import bisect_left

import pytest

from tablesync.operators.forecasts import build_run_examples
from tablesync.plans import forecasts
from tablesync.sources.dataset import read_tables
from tablesync.sources.tables import SnapshotTable
from tests.support import (
    collect_by_key,
    timestamp_at_minute,
    rows,
    ledger_timestamp_at_minute,
    write_tables,
)

FORECASTS = [
    (forecasts.predict_run_failure, "failure_probability"),
    (forecasts.predict_run_duration, "predicted_seconds"),
]


def test_failed_runs_score_higher_than_completed_runs(spark, data_root, out):
    scores = rows(
        forecasts.predict_run_failure(spark, str(data_root / "sf0.1"), out.path),
        "label",
        "failure_probability",
    )
    completed_scores, failed_scores = (
        [score for label, score in scores if label == target_label]
        for target_label in (0, 1)
    )
    auc = statistics.mean(
        bisect_left(completed_scores, score) / len(completed_scores)
        for score in failed_scores
    )

    assert auc >= 0.65
    metrics = SnapshotTable(out / "quality").read().first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.01)


def test_predicted_durations_beat_median_baseline(spark, data_root, out):
    data_dir = str(data_root / "sf0.1")
    examples = build_run_examples(
        *read_tables(spark, data_dir, "job_runs", "job_configs"), forecasts.CUTOFF
    )
    median = statistics.median(
        s
        for (s,) in rows(examples.filter("is_past"), "actual_seconds")
        if s is not None
    )
    predictions = rows(
        forecasts.predict_run_duration(spark, data_dir, out.path).dropna(),
        "actual_seconds",
        "predicted_seconds",
    )
    mae = statistics.mean(abs(actual - predicted) for actual, predicted in predictions)

    assert mae <= 0.9 * statistics.mean(
        abs(actual - median) for actual, _ in predictions
    )
    assert SnapshotTable(
        out / "quality"
    ).read().first().mean_absolute_error == pytest.approx(mae)


@pytest.mark.parametrize(("job", "column"), FORECASTS)
def test_data_after_cutoff_does_not_leak_into_scores(spark, tmp_path, job, column):
    def build_run_rows(run_id, start, end, status):
        return [
            (run_id, ledger_timestamp_at_minute(start), "j", "t", None, "WAITING"),
            (
                run_id,
                ledger_timestamp_at_minute(end),
                "j",
                "t",
                None,
                status,
                ledger_timestamp_at_minute(start),
                ledger_timestamp_at_minute(end),
            ),
        ]

    training_rows = [
        row
        for n in range(8)
        for row in build_run_rows(
            f"p{n}", -99, -90 + n, "FAILED" if n < 3 else "COMPLETED"
        )
    ]
    scores = []
    for status, end in (("COMPLETED", 500), ("FAILED", 2)):
        data_dir = write_tables(
            tmp_path / status,
            job_runs=training_rows
            + build_run_rows("across", -1, end, status)
            + build_run_rows("new", 0, end, status),
        )
        scores.append(
            collect_by_key(
                job(spark, data_dir, cutoff=timestamp_at_minute(0)), "run_id", column
            )
        )
    assert scores[0].keys() == {"new"}
    assert scores[0] == pytest.approx(scores[1])


@pytest.mark.parametrize(("job", "column"), FORECASTS)
def test_edge_case_runs_are_scored_without_history(
    spark, awkward_dir, empty_dir, job, column
):
    scores = collect_by_key(job(spark, awkward_dir), "run_id", column)
    assert scores and all(
        math.isfinite(score) and score >= 0 for score in scores.values()
    )
    assert job(spark, empty_dir).isEmpty()
