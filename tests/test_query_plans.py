"""Tests for physical plans: shuffle counts, pre-shuffle pruning and forbidden operators."""

import re

import pytest

from tablesync.catalog import jobs
from tablesync.operators import outcomes
from tablesync.sources.dataset import IDENTIFIER_KEYS, read_table
from tests.support import get_final_plan, settings

FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
)


@pytest.fixture
def plan_of(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda job_name: get_final_plan(jobs()[job_name](spark, data_dir))


@pytest.mark.parametrize(
    "name",
    [
        "column_diff_counts",
        "overlapping_runs",
        "flag_revoked_requests",
        "recent_logs",
        "decode_typed_items",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert not [node for node in FORBIDDEN_OPERATORS if node in plan]


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("fingerprint_rows", 0),
        ("token_authorities", 0),
        ("extract_payload_fields", 0),
        ("reconcile_without_keys", 1),
        ("stalled_runs", 1),
        ("reconcile_repeated_keys", 2),
    ],
)
def test_number_of_shuffles(plan_of, name, shuffles):
    assert len(re.findall(r"\bExchange ", plan_of(name))) == shuffles


def test_drift_summary_shuffles_only_keys_and_row_hash(plan_of):
    pre_shuffle_plan = plan_of("drift_summary").rpartition("Exchange hashpartitioning")[
        2
    ]
    shuffled_cols = re.search(r"HashAggregate\(keys=\[(.*?)\]", pre_shuffle_plan)[
        1
    ].split(", ")
    assert len(shuffled_cols) == len(IDENTIFIER_KEYS) + 1
    assert re.search(rf"md5\(.* AS {shuffled_cols[-1]}", pre_shuffle_plan)


def test_poll_limit_is_applied_before_shuffle(spark, data_dir):
    plan = get_final_plan(
        outcomes.get_effective_polls(read_table(spark, data_dir, "status_events"))
    )
    assert re.search(r"WindowGroupLimit .* 121, Partial", plan)
