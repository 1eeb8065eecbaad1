"""Tests for table reconciliation: basic comparisons, type and key edge cases, reports and repairs."""

from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, lit, when

from tablesync.operators import drift, reconcile
from tablesync.operators.reconcile import MATCH, MISMATCH, MISSING, ROGUE
from tablesync.plans import reconciliation as jobs
from tablesync.sources.dataset import read_table
from tablesync.sources.tables import AppendTable, SnapshotTable
from tests.support import collect_by_key, create_df, rows, settings

EMPLOYEES_SCHEMA = "emp_id string, dept string, salary int, location string"
KEYS = ["emp_id", "dept"]
VALUES = ["salary", "location"]
EXPECTED_STATUSES = {
    "E001": MATCH,
    "E002": MISMATCH,
    "E003": MATCH,
    "E004": MISMATCH,
    "E005": MATCH,
    "E006": MISSING,
    "E007": ROGUE,
}


@pytest.fixture(scope="module")
def staff(spark):
    """Return a synthetic employee table and a copy with two rows changed, one missing and one extra."""
    common_rows = [
        ("E001", "HR", 50000, "LONDON"),
        ("E003", "IT", 55000, None),
        ("E005", None, 48000, "ROME"),
    ]
    rows_a = [
        ("E002", "IT", 60000, "PARIS"),
        ("E004", "HR", 52000, "BERLIN"),
        ("E006", "FIN", 70000, "MADRID"),
    ]
    rows_b = [
        ("E002", "IT", 65000, "PARIS"),
        ("E004", "HR", 52000, "AMSTERDAM"),
        ("E007", "OPS", 45000, "OSLO"),
    ]
    return create_df(spark, common_rows + rows_a, EMPLOYEES_SCHEMA), create_df(
        spark, common_rows + rows_b, EMPLOYEES_SCHEMA
    )


def test_hash_comparison_labels_rows_and_sorts_output_by_status(staff, out):
    result_df = jobs.run_hash_comparison(*staff, KEYS, VALUES, out)
    assert collect_by_key(result_df, "emp_id", "status") == EXPECTED_STATUSES
    assert (
        collect_by_key(result_df, "emp_id", "hash_a")["E001"]
        == "db8ce5d8d5d53085d1ebbdab9cda1418"
    )
    parquet_table = pq.read_table(SnapshotTable(out / "by_hash").current().path)
    assert parquet_table["status"].to_pylist() == sorted(EXPECTED_STATUSES.values())


def test_column_comparison_reports_status_per_column(staff):
    result_df = reconcile.column_compare(*staff, KEYS, VALUES)
    assert [row.emp_id for row in result_df.collect()] == sorted(EXPECTED_STATUSES)
    statuses = collect_by_key(
        result_df, "emp_id", "dept_status", "salary_status", "location_status"
    )
    assert statuses["E002"] == (MATCH, MISMATCH, MATCH)
    assert statuses["E004"] == (MATCH, MATCH, MISMATCH)
    assert statuses["E003"] == statuses["E005"] == (MATCH,) * 3
    assert (statuses["E006"], statuses["E007"]) == ((MISSING,) * 3, (ROGUE,) * 3)


def test_swapping_inputs_swaps_missing_and_rogue_statuses(staff):
    swapped_df = reconcile.hash_compare(*reversed(staff), KEYS, VALUES)
    assert collect_by_key(swapped_df, "emp_id", "status") == {
        **EXPECTED_STATUSES,
        "E006": ROGUE,
        "E007": MISSING,
    }


@pytest.mark.parametrize("duplicates", ["join", "pair"])
def test_null_keys_do_not_match_without_null_safe_join(staff, duplicates):
    result_df = reconcile.hash_compare(
        *staff, KEYS, VALUES, null_safe_keys=False, duplicates=duplicates
    )
    assert set(Counter(rows(result_df, "status")).values()) == {2}


def test_pair_mode_matches_one_to_one_and_prefers_identical_rows(spark):
    df_a = create_df(spark, [(1, v) for v in "aabcd"], "k int, v string")
    df_b = create_df(spark, [(1, v) for v in "daz"], "k int, v string")
    assert rows(
        reconcile.column_compare(df_a, df_b, ["k"], ["v"], duplicates="pair"),
        "v_a",
        "v_b",
        "v_status",
    ) == [
        ("a", "a", MATCH),
        ("a", "z", MISMATCH),
        ("b", None, MISSING),
        ("c", None, MISSING),
        ("d", "d", MATCH),
    ]


def test_cross_check_detects_portable_hash_collisions(spark, out, caplog):
    df_a = create_df(
        spark, [(1, "x|y", "z"), (2, None, "")], "k int, v string, w string"
    )
    df_b = create_df(
        spark, [(1, "x", "y|z"), (2, "__NULL__", "")], "k int, v string, w string"
    )

    summary = collect_by_key(
        jobs.run_cross_check(df_a, df_b, ["k"], ["v", "w"], out),
        "status",
        "hash_count",
        "column_count",
        "agree",
    )
    assert summary == {
        MATCH: (2, 0, False),
        MISMATCH: (0, 2, False),
        MISSING: (0, 0, True),
        ROGUE: (0, 0, True),
    }
    assert "disagree" in caplog.text
    detail_df = SnapshotTable(out / "column_detail").read()
    assert rows(detail_df, "k", "count_a", "columns") == [
        (1, 0, [("v", 0), ("w", 0)]),
        (1, 1, [("v", 1), ("w", 1)]),
        (2, 0, [("v", 0)]),
        (2, 1, [("v", 1)]),
    ]
    safe_result_df = reconcile.hash_compare(
        df_a, df_b, ["k"], ["v", "w"], encoding="safe"
    )
    assert rows(safe_result_df, "status") == [(MISMATCH,)] * 2


def test_comparison_requires_compatible_schemas(spark):
    df = create_df(spark, [(1, 2)], "k int, v int")
    with pytest.raises(ValueError, match="side B lacks"):
        reconcile.hash_compare(df, df.drop("v"), ["k"], ["v"])
    with pytest.raises(ValueError, match="cannot compare"):
        reconcile.column_compare(df, df.withColumn("v", lit("2")), ["k"], ["v"])
    widened_df = df.selectExpr("bigint(k) AS k", "cast(v AS decimal(12, 2)) AS v")
    assert rows(reconcile.hash_compare(df, widened_df, ["k"], ["v"]), "status") == [
        (MATCH,)
    ]


def test_detail_tables_contain_all_distinct_rows_and_match_summary_counts(spark, out):
    df_a = create_df(
        spark, [(1, "x"), (1, "x"), (2, "x"), (2, "y"), (3, "x")], "k int, v string"
    )
    df_b = create_df(
        spark, [(1, "x"), (2, "x"), (2, "y"), (4, None), (4, None)], "k int, v string"
    )
    summary_df = jobs.run_cross_check(df_a, df_b, ["k"], ["v"], out).filter("agree")
    assert collect_by_key(summary_df, "status", "hash_count") == {
        MATCH: 4,
        MISMATCH: 2,
        MISSING: 1,
        ROGUE: 2,
    }
    detail_cols = [
        "k",
        "count_a",
        "count_b",
        "status",
        "matched",
        "mismatched",
        "missing",
        "rogue",
    ]
    for table_name in ("hash_detail", "column_detail"):
        assert rows(SnapshotTable(out / table_name).read(), *detail_cols) == [
            (1, 2, 1, MATCH, 2, 0, 0, 0),
            (2, 1, 1, MISMATCH, 1, 1, 0, 0),
            (2, 1, 1, MISMATCH, 1, 1, 0, 0),
            (3, 1, 0, MISSING, 0, 0, 1, 0),
            (4, 0, 2, ROGUE, 0, 0, 0, 2),
        ]


def test_handles_special_column_names_case_insensitively(spark, out):
    key_cols = ["status", "hash"]
    value_cols = ["v.1", "count_a", "a `b`", "_c0"]
    df_a = spark.createDataFrame([(1, 2, 3, 4, 5, 6)], key_cols + value_cols)
    df_b = spark.createDataFrame(
        [(1, 2, 0, 4, 5, 6)], [name.upper() for name in df_a.columns]
    )
    assert rows(
        reconcile.hash_compare(df_a, df_b, key_cols, value_cols), "status_", "status"
    ) == [(1, MISMATCH)]
    assert rows(
        jobs.run_column_comparison(df_a, df_b, key_cols, value_cols, out),
        "`v.1_status`",
    ) == [(MISMATCH,)]
    assert rows(reconcile.find_column_diffs(df_a, df_b, key_cols, value_cols)) == [
        (1, 2, "v.1", "3", "0")
    ]
    report_df = jobs.run_cross_check_report(
        [jobs.TablePair("t", lambda: df_a, lambda: df_b, key_cols)], out
    )
    assert rows(report_df.filter("mismatched = 1"), "compared") == [
        ("<hash>",),
        ("<row>",),
        ("v.1",),
    ]
    repair_plan_df = jobs.run_repair(
        df_a, SnapshotTable(out / "copy").starting_with(df_b), key_cols, out
    )
    assert rows(repair_plan_df) == [(1, 2, "replace", 1, 1)]


@pytest.mark.parametrize("other", ["double", "float", "decimal(38, 30)"])
def test_rejects_type_coercion_that_loses_precision(spark, other):
    source_df = create_df(spark, [(2**53 + 1,)], "v long")
    with pytest.raises(ValueError, match="cannot compare"):
        jobs.verify_copy(
            source_df, source_df.select(col("v").try_cast(other).alias("v")), "copy"
        )


def test_nested_and_floating_point_columns_compare_by_value(spark):
    def build_df(entries, zero, document):
        return spark.sql(
            f"SELECT id AS k, map({entries}) AS m, array(struct(map({entries}) AS m)) AS deep, "
            f"double('NaN') AS nan, double('{zero}') AS zero, parse_json('{document}') AS doc "
            "FROM range(1)"
        )

    df_a = build_df("'x', 1, 'y', 2", "0.0", '{"p": 1, "q": 2}')
    df_b = build_df("'y', 2, 'x', 1", "-0.0", '{"q":2,"p":1}')
    value_cols = df_a.columns[1:]
    assert rows(reconcile.compute_control_totals(df_a, df_b)) == [(1, 1, 0)]
    assert rows(reconcile.hash_compare(df_a, df_b, ["k"], value_cols), "status") == [
        (MATCH,)
    ]
    column_result_df = reconcile.column_compare(df_a, df_b, ["k"], value_cols)
    assert rows(column_result_df, *[f"{name}_status" for name in value_cols]) == [
        (MATCH,) * 5
    ]
    changed_df = build_df("'x', 1, 'y', 3", "0.0", '{"p": 1}')
    assert rows(
        reconcile.find_column_diffs(df_a, changed_df, ["k"], value_cols), "column_name"
    ) == [
        ("deep",),
        ("doc",),
        ("m",),
    ]


def test_fingerprints_ignore_session_time_zone(spark):
    df = create_df(
        spark,
        [(datetime(2024, 3, 10, 2, 30),) * 2],
        "wall timestamp_ntz, instant timestamp",
    )
    utc_hashes = rows(reconcile.fingerprint_rows(df, df.columns), "row_hash")
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert (
            rows(reconcile.fingerprint_rows(df, df.columns), "row_hash") == utc_hashes
        )


def test_hash_and_column_comparisons_detect_injected_drift_in_orders(
    spark, data_dir, out
):
    def is_key_multiple_of(divisor):
        return col("o_orderkey") % divisor == 0

    def inject_nulls(column, divisor):
        return {column: when(~is_key_multiple_of(divisor), col(column))}

    price = col("o_totalprice").cast("decimal(18,2)")
    orders_df = read_table(spark, data_dir, "orders").withColumn("o_totalprice", price)
    df_a = orders_df.withColumns(
        inject_nulls("o_orderpriority", 23) | inject_nulls("o_orderstatus", 19)
    )
    drift_exprs = {
        "o_totalprice": price + is_key_multiple_of(17).cast("int")
    } | inject_nulls("o_orderstatus", 29)
    extra_df = df_a.filter(is_key_multiple_of(97)).withColumn(
        "o_orderkey", col("o_orderkey") + 10_000_000
    )
    df_b = df_a.filter(~is_key_multiple_of(50)).withColumns(drift_exprs).union(extra_df)

    key_cols = ["o_orderkey", "o_orderpriority"]
    value_cols = ["o_custkey", "o_orderstatus", "o_totalprice"]
    summary_df = jobs.run_cross_check(df_a, df_b, key_cols, value_cols, out).filter(
        "agree"
    )
    counts = collect_by_key(summary_df, "status", "hash_count")
    assert counts == {MATCH: 13_384, MISMATCH: 1316, MISSING: 300, ROGUE: 155}


def test_duplicate_keys_on_both_sides_produce_one_row_per_pair(spark, slicing):
    df_a = create_df(spark, [(1, "x")] * 7 + [(2, "x")], "k int, v string")
    df_b = create_df(spark, [(1, "x")] * 5 + [(1, "y")] * 3, "k int, v string")
    status_counts = Counter(
        rows(reconcile.hash_compare(df_a, df_b, ["k"], ["v"]), "status")
    )
    assert status_counts == {(MATCH,): 35, (MISMATCH,): 21, (MISSING,): 1}


def test_counts_billions_of_pairs_without_materializing_them(spark):
    row_count = 100_000
    df_a = spark.range(row_count).select(
        lit(1).alias("k"), col("id").cast("string").alias("v")
    )
    df_b = df_a.withColumn("v", concat("v", lit(" ")))

    counts_df = drift.column_diff_counts(df_a, df_a, ["k"], ["v"])
    assert rows(counts_df, "matched", "mismatched") == [
        (row_count, row_count**2 - row_count)
    ]
    cause_counts = collect_by_key(
        drift.count_mismatch_causes(df_a, df_b, ["k"], ["v"]), "cause", "differences"
    )
    assert cause_counts == {
        "padding": row_count,
        "different_value": row_count**2 - row_count,
    }


def test_recon_report_isolates_failures_and_retries_only_failed_pairs(staff, out):
    df_a, df_b = staff

    def raise_read_error():
        raise OSError("no such table")

    first_report_df = jobs.run_recon_report(
        [
            jobs.TablePair("x/1", raise_read_error, lambda: df_b, KEYS),
            jobs.TablePair("y", lambda: df_a, lambda: df_b, KEYS),
        ],
        out,
    )
    assert rows(first_report_df, "table_name", "mismatched_keys", "clean", "error") == [
        ("x/1", None, False, "no such table"),
        ("y", 2, False, None),
    ]

    retry_report_df = jobs.run_recon_report(
        [
            jobs.TablePair("x/1", lambda: df_a, lambda: df_a, KEYS),
            jobs.TablePair("y", raise_read_error, raise_read_error, KEYS),
        ],
        out,
    )
    assert rows(retry_report_df, "table_name", "clean", "error") == [
        ("x/1", True, None),
        ("y", False, None),
    ]
    assert rows(AppendTable(out / "failures").read(), "table_name") == [("x/1",)]


def test_repair_syncs_copy_with_source_and_is_idempotent(spark, awkward_dir, out):
    source_rows = rows(read_table(spark, awkward_dir, "alt_ids"))
    assert not jobs.repair_copy(spark, awkward_dir, out.path).isEmpty()
    repaired_df, changes_df = (
        SnapshotTable(out / name).read() for name in ("copy", "change_set")
    )

    assert rows(repaired_df) == source_rows
    assert (
        rows(reconcile.apply_change_set(repaired_df, changes_df, jobs.KEYS))
        == source_rows
    )
    assert jobs.repair_copy(spark, awkward_dir, out.path).isEmpty()


def test_verify_copy_fails_on_single_duplicate_row(staff):
    source_df, _ = staff
    with pytest.raises(jobs.CopyMismatchError, match="in 1 rows"):
        jobs.verify_copy(source_df, source_df.union(source_df.limit(1)), "staff")
