"""Jobs that reconcile a copy against its source, then diagnose and repair the differences.

The ``run_*`` functions take any two tables. The jobs apply them to the identifier table,
``alt_ids``, and its copy, ``alt_ids_copy``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, lower
from pyspark.sql.types import StructType

from tablesync.operators import drift, reconcile
from tablesync.operators.sides import AlignedTables
from tablesync.session import run_concurrently, create_literal_df
from tablesync.sources.dataset import IDENTIFIER_COLUMNS as COLUMNS
from tablesync.sources.dataset import IDENTIFIER_KEYS as KEYS
from tablesync.sources.dataset import IDENTIFIER_VALUES as VALUES
from tablesync.sources.dataset import read_identifier_sides, read_table
from tablesync.sources.folders import (
    Folder,
    encode_folder_name,
    materialize,
    resolve_output_folder,
    temporary_steps,
)
from tablesync.sources.jdbc import JdbcTable, jdbc_scan
from tablesync.sources.tables import AppendTable, SnapshotTable

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "table_name string, rows_a bigint, rows_b bigint, matched_keys bigint, "
    "mismatched_keys bigint, missing_keys bigint, rogue_keys bigint, "
    "repeated_keys_a bigint, repeated_keys_b bigint, clean boolean, error string"
)
CROSS_CHECK_SCHEMA = (
    "table_name string, compared string, matched bigint, mismatched bigint, missing bigint, "
    "rogue bigint, error string"
)


class CopyMismatchError(RuntimeError):
    """Raised when a copied or repaired table does not match its source."""


@dataclass(frozen=True)
class TablePair:
    """Two tables to reconcile. They are read lazily, so a read failure affects only this pair."""

    name: str
    read_a: Callable[[], DataFrame]
    read_b: Callable[[], DataFrame]
    keys: Sequence[str]


def verify_copy(
    source: DataFrame, target: DataFrame, name: str
) -> tuple[int, int, int]:
    """Return the source, target and mismatch (always 0) row counts; raise if any row differs."""
    source_count, target_count, mismatch_count = reconcile.compute_control_totals(
        source, target
    ).first()
    if mismatch_count:
        raise CopyMismatchError(
            f"{name} differs from its source in {mismatch_count} rows"
        )
    return source_count, target_count, mismatch_count


def run_hash_comparison(
    df_a: DataFrame,
    df_b: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    out: Folder,
    **options,
) -> DataFrame:
    """Compare row hashes and write ``by_hash``. ``options`` are passed to ``hash_compare``.

    With only four statuses, partitioning by status orders the output without a global sort.
    """
    comparison = reconcile.hash_compare(df_a, df_b, keys, value_cols, **options)
    return SnapshotTable(out / "by_hash").replace(comparison, partition_by=["status"])


def run_column_comparison(
    df_a: DataFrame,
    df_b: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    out: Folder,
    **options,
) -> DataFrame:
    """Write ``by_column``, ordered by key. ``options`` are passed to ``column_compare``."""
    comparison = reconcile.column_compare(df_a, df_b, keys, value_cols, **options)
    return SnapshotTable(out / "by_column").replace(comparison)


def run_cross_check(
    df_a: DataFrame,
    df_b: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    out: Folder,
) -> DataFrame:
    """Compare by hash and by column independently; write both detail tables and the ``summary``.

    The detail tables hold each distinct row once, with pair counts that add up to the summary.
    Their size therefore stays linear in the input, even with many duplicate keys.
    """
    compare_args = (df_a, df_b, keys, value_cols)
    details = run_concurrently(
        out.spark,
        lambda: SnapshotTable(out / "hash_detail").replace(
            reconcile.hash_detail(*compare_args)
        ),
        lambda: SnapshotTable(out / "column_detail").replace(
            reconcile.column_detail(*compare_args)
        ),
    )
    summary = SnapshotTable(out / "summary").replace(
        reconcile.build_recon_cross_check(*details)
    )
    if not summary.filter("not agree").isEmpty():
        log.warning(
            "The hash and column comparisons disagree; see %s/summary", out.path
        )
    return summary


def _append_pair_reports(
    pairs: Sequence[TablePair],
    out: Folder,
    schema: str,
    build_report: Callable[[TablePair], DataFrame],
) -> DataFrame:
    """Append each pair's rows to ``report`` as it finishes, and return the full report.

    Pairs already in the report are skipped. A failed pair is recorded in ``failures``, appears in
    the result with its ``error``, and is retried on the next call.
    """
    report = AppendTable(out / "report")
    failures = AppendTable(out / "failures")
    result = create_literal_df(out.spark, [], schema)
    for pair in pairs:
        if report.has_batch(pair.name):
            continue
        try:
            with temporary_steps():
                report.append(
                    build_report(pair).withColumn("table_name", lit(pair.name)),
                    pair.name,
                )
        except Exception as error:
            log.exception("Could not reconcile %s", pair.name)
            error_rows = [(pair.name, str(error))]
            error_df = create_literal_df(
                out.spark, error_rows, "table_name string, error string"
            )
            failures.append(error_df)
            result = result.unionByName(error_df, allowMissingColumns=True)
    if report.exists():
        result = result.unionByName(report.read(StructType.fromDDL(schema)))
    return result


def run_recon_report(pairs: Sequence[TablePair], out: Folder) -> DataFrame:
    """Reconcile the table pairs sequentially and write one ``report`` row per pair.

    A failed pair is returned with its ``error`` and does not block the others. The next call
    retries only the failed pairs.
    """

    def build_report(pair: TablePair) -> DataFrame:
        comparison = reconcile.compare_keys(pair.read_a(), pair.read_b(), pair.keys)
        return reconcile.build_table_report(comparison)

    return _append_pair_reports(pairs, out, REPORT_SCHEMA, build_report).fillna(
        {"clean": False}
    )


def build_database_pair(
    table_a: JdbcTable, table_b: JdbcTable, keys: Sequence[str], name: str = ""
) -> TablePair:
    """Build a pair of JDBC tables to reconcile, each read over parallel connections."""
    return TablePair(
        name or table_a.name.lower(),
        partial(jdbc_scan, table_a),
        partial(jdbc_scan, table_b),
        keys,
    )


def run_cross_check_report(pairs: Sequence[TablePair], out: Folder) -> DataFrame:
    """Reconcile each table pair by hash and by column, and write the counts to ``report``.

    Each pair gets one row per value column (lowercased), plus ``<row>`` and ``<hash>``. Each table
    is read once. The outputs of :func:`run_cross_check` go to ``tables/<name>``. A failed pair
    yields one ``<error>`` row with the error message and does not block the others. The next call
    retries only the failed pairs.
    """

    def build_report(pair: TablePair) -> DataFrame:
        df_a, df_b = pair.read_a(), pair.read_b()
        aligned = AlignedTables.of(df_a, df_b, pair.keys)
        value_cols = [aligned.true_name(name) for name in aligned.values]
        extracts = run_concurrently(
            out.spark, *[partial(materialize, df) for df in (aligned.a, aligned.b)]
        )
        folder = out / "tables" / encode_folder_name(pair.name)
        run_cross_check(*map(aligned.restored, extracts), pair.keys, value_cols, folder)
        details = [
            SnapshotTable(folder / f"{kind}_detail").read()
            for kind in ("hash", "column")
        ]
        return reconcile.build_column_report(*details, value_cols).withColumn(
            "compared", lower("compared")
        )

    return _append_pair_reports(pairs, out, CROSS_CHECK_SCHEMA, build_report).fillna(
        {"compared": "<error>"}
    )


def run_repair(
    source: DataFrame, target_table: SnapshotTable, keys: Sequence[str], out: Folder
) -> DataFrame:
    """Repair the target's differing keys, verify it against the source and return the repair plan.

    The ``plan`` and ``change_set`` are written first, so every repair has an audit trail.
    """
    target = target_table.read()
    plan = SnapshotTable(out / "plan").replace(
        reconcile.build_repair_plan(source, target, keys)
    )
    changes = SnapshotTable(out / "change_set").replace(
        reconcile.change_set(source, plan, keys)
    )
    if not plan.isEmpty():
        repaired = target_table.replace(
            reconcile.apply_change_set(target, changes, keys)
        )
        verify_copy(source, repaired, "the repaired copy")
    return plan


def drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the drift between source and copy in four rows, one per status.

    Rows are compared by hash, and each status gets its count and priority. Nothing is written.
    """
    hashed = reconcile.hash_sides(*read_identifier_sides(spark, data_dir), KEYS, VALUES)
    return reconcile.build_recon_summary(reconcile.compare_keys(*hashed, KEYS))


def reconcile_by_hash(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check by row hash whether each row exists in the copy and matches the source.

    Comparing only keys and hashes is fast, but does not show which columns differ. Rows found only
    in the source are MISSING IN B, and rows found only in the copy are ROGUE IN B.
    """
    out = resolve_output_folder(spark, "reconcile_by_hash", output)
    return run_hash_comparison(
        *read_identifier_sides(spark, data_dir), KEYS, VALUES, out
    )


def reconcile_by_column(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare source and copy rows side by side, with a match result per column.

    The comparison is null-safe. The result is written to ``by_column`` in key order.
    """
    out = resolve_output_folder(spark, "reconcile_by_column", output)
    return run_column_comparison(
        *read_identifier_sides(spark, data_dir), KEYS, VALUES, out
    )


def reconcile_one_to_one(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile by hash with one-to-one matching, for tables with many duplicate keys.

    Identical rows are matched first and each row is used once, so the result is never larger than
    the input. Rows are hashed with the unambiguous ``safe`` encoding.
    """
    out = resolve_output_folder(spark, "reconcile_one_to_one", output)
    df_a, df_b = read_identifier_sides(spark, data_dir)
    return run_hash_comparison(
        df_a, df_b, KEYS, VALUES, out, duplicates="pair", encoding="safe"
    )


def reconcile_and_cross_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile both by hash and by column to cross-check the counts.

    Returns four rows with both counts per status. The counts disagree when the portable hash
    collides on values containing its pipe delimiter or null placeholder. See
    :func:`run_cross_check` for the outputs.
    """
    out = resolve_output_folder(spark, "reconcile_and_cross_check", output)
    return run_cross_check(*read_identifier_sides(spark, data_dir), KEYS, VALUES, out)


def reconcile_without_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tables as multisets of rows, for when there is no reliable join key.

    Returns the rows whose occurrence counts differ, so the result is empty if the tables are equal.
    """
    return reconcile.compare_without_keys(*read_identifier_sides(spark, data_dir))


def reconcile_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the duplicate keys in either table.

    For each key, count the identical row pairs, the mismatched row pairs and the remaining
    unmatched rows.
    """
    comparison = reconcile.compare_keys(*read_identifier_sides(spark, data_dir), KEYS)
    return reconcile.summarize_duplicate_keys(comparison, KEYS)


def unmatched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows to insert into the copy and the rows to delete from it.

    These are the full rows, including duplicates, whose key is absent from the other table.
    """
    return reconcile.find_unmatched_rows(*read_identifier_sides(spark, data_dir), KEYS)


def fingerprint_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash the source rows, so that a remote copy can be checked without moving data.

    ``row_hash`` can be reproduced in any SQL database; ``safe_hash`` uses an unambiguous encoding.
    """
    with_row_hash = reconcile.fingerprint_rows(
        read_table(spark, data_dir, "alt_ids"), COLUMNS
    )
    with_both_hashes = reconcile.fingerprint_rows(
        with_row_hash, COLUMNS, "safe", "safe_hash"
    )
    return with_both_hashes.select(*KEYS, "row_hash", "safe_hash")


def column_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values in the copy that differ from the source.

    Returns one row per row pair and mismatched column, with both values as strings.
    """
    return reconcile.find_column_diffs(
        *read_identifier_sides(spark, data_dir), KEYS, VALUES
    )


def column_diff_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches per column to show which columns were loaded incorrectly.

    Returns one row per value column, counting equal pairs, unequal pairs and one-sided nulls.
    """
    return drift.column_diff_counts(
        *read_identifier_sides(spark, data_dir), KEYS, VALUES
    )


def mismatch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count column mismatches by cause, to help identify the load setting to fix.

    The causes are lost nulls, padding, letter case, truncated or shifted timestamps, and actual
    value changes.
    """
    return drift.count_mismatch_causes(
        *read_identifier_sides(spark, data_dir), KEYS, VALUES
    )


def drift_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize drift by venue and identifier type to show whether it is widespread or localized.

    Returns the key counts per status for each group, along with the proportion of keys that do not
    match.
    """
    df_a, df_b = read_identifier_sides(spark, data_dir)
    return drift.summarize_drift(df_a, df_b, KEYS, ["venue_key", "alt_id_type"])


def compare_column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a migration by comparing column profiles, without row-level matching.

    For each column, both tables must have the same row count, null count, distinct count and string
    lengths.
    """
    return drift.compare_profiles(*read_identifier_sides(spark, data_dir))


def repair_copy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair a stored ``copy`` of the drifted table without a full reload.

    Returns a row per key that was inserted, deleted or replaced. See :func:`run_repair`.
    """
    out = resolve_output_folder(spark, "repair_copy", output)
    source, target = read_identifier_sides(spark, data_dir)
    return run_repair(
        source, SnapshotTable(out / "copy").starting_with(target), KEYS, out
    )
