"""Reconcile a source of truth (side A) with its replica (side B).

Keys may be null, duplicated or skewed. Identical rows are aggregated into counts before any join,
and summaries multiply those counts instead of materializing row pairs.
Arbitrary column names are supported; see :class:`~tablesync.operators.sides.AlignedTables`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    create_map,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    monotonically_increasing_id,
    parse_json,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, VariantType

from tablesync.functions.values import (
    any_of,
    to_canonical_string,
    to_comparable,
    fast_hash,
    named,
    row_hash,
)
from tablesync.operators.joins import join_null_safe, with_keys, without_keys
from tablesync.operators.ordered import with_row_number
from tablesync.operators.sides import AlignedTables
from tablesync.operators.skew import (
    COPY_INDEX_COLUMN,
    repeat_rows,
    salted_join,
    salted_full_join,
)
from tablesync.sources.folders import materialize, materialize_measured

# Reconciliation statuses and their triage priorities.
MATCH = "MATCH"
MISMATCH = "MISMATCH"
MISSING = "MISSING IN B"
ROGUE = "ROGUE IN B"
PRIORITIES = {
    MATCH: None,
    MISMATCH: "investigate",
    MISSING: "Priority 1",
    ROGUE: "Priority 2",
}
STATUS_COUNT_COLUMNS = {
    MATCH: "matched",
    MISMATCH: "mismatched",
    MISSING: "missing",
    ROGUE: "rogue",
}


def union_sides(a: DataFrame, b: DataFrame) -> DataFrame:
    """Union two aligned sides, flagging each row's origin with 1/0 in ``count_a``/``count_b``."""
    from_a = a.withColumns({"count_a": lit(1), "count_b": lit(0)})
    from_b = b.withColumns({"count_a": lit(0), "count_b": lit(1)})
    return from_a.unionByName(from_b)


def _group_identical_rows(
    df: DataFrame, columns: Sequence[str], *aggs: Column
) -> DataFrame:
    """Aggregate identical rows. Variants cannot be grouped, so they round-trip through JSON."""
    variant_columns = [
        name for name in columns if isinstance(df.schema[name].dataType, VariantType)
    ]
    if not variant_columns:
        return df.groupBy(*columns).agg(*aggs)
    serialized = df.withColumns({name: to_json(name) for name in variant_columns})
    aggregated = serialized.groupBy(*columns).agg(*aggs)
    return aggregated.withColumns({name: parse_json(name) for name in variant_columns})


def side_count_aggs() -> list[Column]:
    """Return aggregate expressions that sum ``count_a`` and ``count_b``."""
    return [F.sum(name).alias(name) for name in ("count_a", "count_b")]


def count_rows_by_side(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return each distinct row of two aligned sides with its ``count_a`` and ``count_b``."""
    return _group_identical_rows(union_sides(a, b), a.columns, *side_count_aggs())


def _recon_status(in_a: Column, in_b: Column, is_equal: Column) -> Column:
    return (
        when(~in_a, ROGUE)
        .when(~in_b, MISSING)
        .when(is_equal, MATCH)
        .otherwise(MISMATCH)
    )


def fingerprint_rows(
    df: DataFrame,
    columns: Sequence[str],
    encoding: str = "sentinel",
    hash_column: str = "row_hash",
) -> DataFrame:
    """Add a portable MD5 of ``columns`` so other systems can compare rows without the values."""
    return df.withColumn(hash_column, row_hash(df.schema, columns, encoding))


def _hash_aligned_sides(
    aligned: AlignedTables, encoding: str = "sentinel"
) -> list[DataFrame]:
    """Project each side to its keys and a ``hash`` of keys and values to avoid shuffling values."""
    return [
        fingerprint_rows(side, side.columns, encoding, "hash").select(
            *aligned.keys, "hash"
        )
        for side in (aligned.a, aligned.b)
    ]


def hash_sides(
    a: DataFrame, b: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> list[DataFrame]:
    """Project each table to its keys and a portable ``hash`` of keys and values."""
    aligned = AlignedTables.of(a, b, keys, values)
    return [aligned.restored(side) for side in _hash_aligned_sides(aligned)]


def _suffix_side_columns(values: Sequence[str], side: str) -> list[Column]:
    """Return the value columns suffixed with ``side``, plus a presence flag for that side."""
    renamed = [col(name).alias(f"{name}_{side}") for name in values]
    return [*renamed, lit(True).alias(f"_has_{side}")]


def _join_many_to_many(
    counts: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Full outer join the distinct rows, storing each result's multiplicity in ``_copies``."""
    distinct_sides = [
        counts.filter(f"count_{side} > 0").select(
            *keys, *_suffix_side_columns(values, side), f"count_{side}"
        )
        for side in "ab"
    ]
    copies = coalesce("count_a", lit(1)) * coalesce("count_b", lit(1))
    return salted_full_join(*distinct_sides, keys).withColumn("_copies", copies)


def _join_one_to_one(
    counts: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Pair identical rows first, then each key's remaining rows in order of their values."""
    identical = counts.select(
        *keys,
        *_suffix_side_columns(values, "a"),
        *_suffix_side_columns(values, "b"),
        least("count_a", "count_b").alias("_copies"),
    ).filter("_copies > 0")

    count_diff = col("count_a") - col("count_b")
    fields = [counts.schema[name] for name in (*keys, *values)]
    sort_columns = [
        to_comparable(col(f.name), f.dataType).alias(f.name) for f in fields
    ]
    unpaired = counts.filter(count_diff != 0).select(
        *keys,
        *values,
        (count_diff > 0).alias("_from_a"),
        F.abs(count_diff).alias("_surplus"),
    )
    unpaired = repeat_rows(unpaired, "_surplus")
    unpaired = unpaired.withColumn("_content", struct(*sort_columns))
    numbered = with_row_number(
        unpaired, [*keys, "_from_a"], ["_content", COPY_INDEX_COLUMN], "_turn"
    )
    numbered = materialize(numbered.drop("_content", COPY_INDEX_COLUMN))
    remaining_pairs = join_null_safe(
        numbered.filter("_from_a").select(
            *keys, "_turn", *_suffix_side_columns(values, "a")
        ),
        numbered.filter("not _from_a").select(
            *keys, "_turn", *_suffix_side_columns(values, "b")
        ),
        [*keys, "_turn"],
        "full",
    )
    return identical.unionByName(
        remaining_pairs.drop("_turn").withColumn("_copies", lit(1))
    )


def _filter_conflicting_keys(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key has multiple distinct rows. These are rare in a mostly synced replica."""
    conflicting_keys = materialize(
        counts.groupBy(*keys).count().filter("count > 1").drop("count")
    )
    return materialize(salted_join(with_keys, counts, conflicting_keys, keys))


def _join_sides(
    a: DataFrame,
    b: DataFrame,
    keys: Sequence[str],
    null_safe_keys: bool,
    duplicates: str,
    only_disputed: bool = False,
) -> tuple[DataFrame, int]:
    """Return the joined rows with their multiplicity in ``_copies``, and an upper bound on it."""
    strategies = {"join": _join_many_to_many, "pair": _join_one_to_one}
    if duplicates not in strategies:
        raise ValueError(
            f"duplicates must be one of {sorted(strategies)}, not {duplicates!r}"
        )
    if not keys:
        raise ValueError(
            "no key columns; use compare_without_keys for a table without a key"
        )
    values = [name for name in a.columns if name not in keys]
    if not null_safe_keys:
        has_null = any_of(isnull(key) for key in keys)
        a = a.withColumn("_alone", when(has_null, "a"))
        b = b.withColumn("_alone", when(has_null, "b"))
        keys = [*keys, "_alone"]
    counts, *max_counts = materialize_measured(
        count_rows_by_side(a, b), F.max("count_a"), F.max("count_b")
    )
    if only_disputed:
        counts = _filter_conflicting_keys(counts, keys)
    return strategies[duplicates](counts, keys, values), math.prod(
        count or 1 for count in max_counts
    )


def _values_equal(name: str, data_type: DataType) -> Column:
    left, right = (to_comparable(col(f"{name}_{side}"), data_type) for side in "ab")
    return left.eqNullSafe(right)


def _joined_row_status(is_equal: Column) -> Column:
    return _recon_status(isnotnull("_has_a"), isnotnull("_has_b"), is_equal)


def hash_compare(
    a: DataFrame,
    b: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    null_safe_keys: bool = True,
    duplicates: str = "join",
    encoding: str = "sentinel",
) -> DataFrame:
    """Compare rows by hash, returning the keys, ``hash_a``, ``hash_b`` and ``status``.

    With ``duplicates="join"``, a duplicate key produces the Cartesian product of its A and B rows,
    as in SQL. ``"pair"`` uses each row once, so the result is never larger than the input.
    With ``null_safe_keys=False``, a key containing a null never matches.
    """
    aligned = AlignedTables.of(a, b, keys, values)
    joined, max_copies = _join_sides(
        *_hash_aligned_sides(aligned, encoding),
        aligned.keys,
        null_safe_keys,
        duplicates,
    )
    status = _joined_row_status(col("hash_a") == col("hash_b")).alias("status")
    compared = joined.select(*aligned.keys, "hash_a", "hash_b", status, "_copies")
    return aligned.restored(
        repeat_rows(compared, "_copies", max_copies).drop(COPY_INDEX_COLUMN)
    )


def column_compare(
    a: DataFrame,
    b: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    null_safe_keys: bool = True,
    duplicates: str = "join",
) -> DataFrame:
    """Compare rows column by column and sort by key. See :func:`hash_compare` for the options.

    Returns ``k`` and ``k_status`` per key, and ``v_a``, ``v_b`` and ``v_status`` per value column.
    """
    aligned = AlignedTables.of(a, b, keys, values)
    a = aligned.a
    b = aligned.b
    keys = aligned.keys
    values = aligned.values
    output_columns: list[Column | str] = []
    for key in keys:
        output_columns += [key, _joined_row_status(lit(True)).alias(f"{key}_status")]
    for name in values:
        status = _joined_row_status(_values_equal(name, a.schema[name].dataType))
        output_columns += [f"{name}_a", f"{name}_b", status.alias(f"{name}_status")]
    joined, max_copies = _join_sides(a, b, keys, null_safe_keys, duplicates)
    compared = repeat_rows(
        joined.select(*output_columns, "_copies"), "_copies", max_copies
    )
    # The hash tiebreaker lets the sort distribute a hot key's rows across tasks.
    return aligned.restored(
        compared.orderBy(*keys, fast_hash(compared)).drop(COPY_INDEX_COLUMN)
    )


def find_column_diffs(
    a: DataFrame,
    b: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    duplicates: str = "join",
) -> DataFrame:
    """Return one row per compared pair and differing column, with both values as strings."""
    aligned = AlignedTables.of(a, b, keys, values)
    a, b, keys, values = aligned.a, aligned.b, aligned.keys, aligned.values

    def build_diff_struct(name: str) -> Column:
        value_strings = [
            to_canonical_string(col(f"{name}_{side}"), a.schema[name].dataType)
            for side in "ab"
        ]
        return struct(lit(aligned.true_name(name)), *value_strings)

    diff_columns = inline(array(*map(build_diff_struct, values))).alias(
        "column_name", "value_a", "value_b"
    )
    has_diff = any_of(~_values_equal(name, a.schema[name].dataType) for name in values)
    joined, max_copies = _join_sides(
        a, b, keys, null_safe_keys=True, duplicates=duplicates, only_disputed=True
    )
    mismatches = joined.filter(_joined_row_status(~has_diff) == MISMATCH)
    diffs = mismatches.select(*keys, diff_columns, "_copies").filter(
        "not value_a <=> value_b"
    )
    return aligned.restored(
        repeat_rows(diffs, "_copies", max_copies).drop(COPY_INDEX_COLUMN)
    )


def _aggregate_by_key(aligned: AlignedTables) -> DataFrame:
    count_a = col("count_a")
    count_b = col("count_b")
    totals = count_rows_by_side(aligned.a, aligned.b).groupBy(*aligned.keys)
    totals = totals.agg(
        F.sum(count_a).alias("rows_a"),
        F.sum(count_b).alias("rows_b"),
        F.sum(least(count_a, count_b)).alias("identical_rows"),
        F.sum(count_a * count_b).alias("equal_pairs"),
    )
    all_rows_match = col("identical_rows") == greatest("rows_a", "rows_b")
    return totals.withColumn("status", _key_status(all_rows_match))


def _key_status(is_equal: Column) -> Column:
    return _recon_status(col("rows_a") > 0, col("rows_b") > 0, is_equal)


def compare_keys(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one comparison row per key, using two aggregations and no join.

    ``rows_a`` and ``rows_b`` are the key's row counts. ``identical_rows`` counts one-to-one matches
    between identical rows, and ``equal_pairs`` counts the identical pairs a join would produce.
    ``status`` is MATCH only if both sides contain the same rows with the same multiplicities.
    """
    aligned = AlignedTables.of(a, b, keys)
    return aligned.restored(_aggregate_by_key(aligned))


def _row_status_and_mismatches(
    matches_a: Column | str, matches_b: Column | str
) -> tuple[Column, Column]:
    """Return a distinct row's status and mismatched pair count, given its per-side match counts."""
    mismatches_a = col("count_a") * (col("rows_b") - coalesce(matches_b, "rows_b"))
    mismatches_b = col("count_b") * (col("rows_a") - coalesce(matches_a, "rows_a"))
    return _key_status(mismatches_a + mismatches_b == 0), mismatches_a


def _count_pairs(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts = materialize(
        count_rows_by_side(a, b).withColumn("_row", monotonically_increasing_id())
    )
    totals = counts.groupBy(*keys).agg(
        *[F.sum(f"count_{s}").alias(f"rows_{s}") for s in "ab"]
    )
    status, mismatched = _row_status_and_mismatches("count_a", "count_b")
    return salted_join(join_null_safe, counts, totals, keys, how="inner").withColumns(
        {
            "status": status,
            "matched": col("count_a") * col("count_b"),
            "mismatched": mismatched,
            "missing": when(col("rows_b") == 0, col("count_a")).otherwise(0),
            "rogue": when(col("rows_a") == 0, col("count_b")).otherwise(0),
        }
    )


def hash_detail(
    a: DataFrame, b: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return each distinct key and row ``hash`` with the pair counts a join would produce.

    ``count_a`` and ``count_b`` count the row on each side; ``rows_a`` and ``rows_b`` count its key.
    ``matched``, ``mismatched``, ``missing`` and ``rogue`` sum to the summary totals, with each pair
    attributed to its A row. ``status`` is MISMATCH for both rows of a mismatched pair.
    """
    aligned = AlignedTables.of(a, b, keys, values)
    return aligned.restored(
        _count_pairs(*_hash_aligned_sides(aligned), aligned.keys).drop("_row")
    )


def column_detail(
    a: DataFrame, b: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return the value-based equivalent of :func:`hash_detail`, with per-column mismatch counts.

    ``columns`` maps each value column in which the row differs from a row on the other side to the
    number of mismatched pairs attributed to this row.
    """
    aligned = AlignedTables.of(a, b, keys, values)
    pair_counts = _count_pairs(aligned.a, aligned.b, aligned.keys)
    value_strings = [
        to_canonical_string(col(name), aligned.a.schema[name].dataType)
        for name in aligned.values
    ]
    value_map = map_from_arrays(
        lit(list(values)).cast("array<string>"), array(*value_strings)
    )
    count_columns = ["count_a", "count_b", "rows_a", "rows_b"]
    join_keys = [*aligned.keys, "column", "value"]
    exploded = explode(value_map.cast("map<string,string>")).alias("column", "value")
    mismatched_rows = pair_counts.filter(col("status") == MISMATCH)
    unpivoted = materialize(
        mismatched_rows.select("_row", *aligned.keys, *count_columns, exploded)
    )

    value_counts = unpivoted.groupBy(*join_keys).agg(
        *[F.sum(f"count_{s}").alias(f"alike_{s}") for s in "ab"]
    )
    status, mismatched = _row_status_and_mismatches("alike_a", "alike_b")
    diffs = salted_join(
        join_null_safe, unpivoted, value_counts, join_keys, how="inner"
    ).filter(status == MISMATCH)
    mismatch_map = map_from_entries(
        sort_array(collect_list(struct("column", mismatched)))
    )
    detail = pair_counts.join(
        diffs.groupBy("_row").agg(mismatch_map.alias("columns")), "_row", "left"
    )
    empty_map = create_map().cast("map<string,bigint>")
    return aligned.restored(
        detail.withColumn("columns", coalesce("columns", empty_map)).drop("_row")
    )


def total(amount: Column | str) -> Column:
    """Sum ``amount``, returning 0 instead of null for empty input."""
    return zeroifnull(F.sum(amount))


def joined_row_count_aggs() -> dict[str, Column]:
    """Return aggregates over :func:`compare_keys` that count full outer join rows per status."""
    return {
        MATCH: total("equal_pairs"),
        MISMATCH: total(col("rows_a") * col("rows_b") - col("equal_pairs")),
        MISSING: total(when(col("rows_b") == 0, col("rows_a"))),
        ROGUE: total(when(col("rows_a") == 0, col("rows_b"))),
    }


def key_count_aggs() -> list[Column]:
    """Return aggregates over :func:`compare_keys` that count keys per status."""
    return [
        count_if(col("status") == s).alias(f"{name}_keys")
        for s, name in STATUS_COUNT_COLUMNS.items()
    ]


def _summarize_by_status(
    compared: DataFrame, aggs: dict[str, Column], count_column: str
) -> DataFrame:
    summary_structs = [
        struct(
            lit(status).alias("status"),
            lit(PRIORITIES[status]).cast("string").alias("priority"),
            row_count.alias(count_column),
        )
        for status, row_count in aggs.items()
    ]
    return compared.agg(array(*summary_structs).alias("lines")).select(inline("lines"))


def build_recon_summary(compared: DataFrame) -> DataFrame:
    """Reduce :func:`compare_keys` to four rows of ``status``, ``priority`` and ``row_count``."""
    return _summarize_by_status(compared, joined_row_count_aggs(), "row_count")


def build_recon_cross_check(by_hash: DataFrame, by_column: DataFrame) -> DataFrame:
    """Compare the per-status totals of :func:`hash_detail` and :func:`column_detail`."""
    aggs = {status: total(name) for status, name in STATUS_COUNT_COLUMNS.items()}
    column_summary = _summarize_by_status(by_column, aggs, "column_count").drop(
        "priority"
    )
    joined = _summarize_by_status(by_hash, aggs, "hash_count").join(
        column_summary, "status"
    )
    return joined.withColumn("agree", expr("hash_count = column_count"))


def build_column_report(
    by_hash: DataFrame, by_column: DataFrame, values: Sequence[str]
) -> DataFrame:
    """Return status counts for each column, ``<row>`` and ``<hash>``, labeled in ``compared``."""
    counts = list(STATUS_COUNT_COLUMNS.values())
    sums = [total(name).alias(name) for name in counts]
    by_row = by_column.agg(*sums)
    all_match_baseline = by_row.select(
        explode(lit(list(values)).cast("array<string>")),
        col("matched") + col("mismatched"),
        lit(0),
        "missing",
        "rogue",
    )
    mismatch_deltas = by_column.select(explode("columns")).selectExpr(
        "key", "-value", "value", "0", "0"
    )
    per_column = (
        all_match_baseline.union(mismatch_deltas)
        .toDF("compared", *counts)
        .groupBy("compared")
        .agg(*sums)
    )
    row_totals = [
        by_row.select(lit("<row>"), "*"),
        by_hash.agg(*sums).select(lit("<hash>"), "*"),
    ]
    return per_column.union(row_totals[0]).union(row_totals[1])


def build_table_report(compared: DataFrame) -> DataFrame:
    """Reduce :func:`compare_keys` to one row of row counts, key counts and a ``clean`` flag."""
    return compared.agg(
        total("rows_a").alias("rows_a"),
        total("rows_b").alias("rows_b"),
        *key_count_aggs(),
        count_if(col("rows_a") > 1).alias("repeated_keys_a"),
        count_if(col("rows_b") > 1).alias("repeated_keys_b"),
        (count_if(col("status") != MATCH) == 0).alias("clean"),
    )


def summarize_duplicate_keys(compared: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one-to-one pairing counts for each duplicate key in :func:`compare_keys` output."""
    pair_count = least("rows_a", "rows_b")
    return compared.filter(greatest("rows_a", "rows_b") > 1).select(
        *map(named, compared.columns[: len(keys)]),
        "rows_a",
        "rows_b",
        col("identical_rows").alias("matched"),
        (pair_count - col("identical_rows")).alias("mismatched"),
        (col("rows_a") - pair_count).alias("missing"),
        (col("rows_b") - pair_count).alias("rogue"),
    )


def compare_without_keys(
    a: DataFrame, b: DataFrame, status_column: str = "status"
) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the two sides."""
    status = when(col("count_a") > col("count_b"), MISSING).otherwise(ROGUE)
    aligned = AlignedTables.of(a, b)
    diffs = count_rows_by_side(aligned.a, aligned.b).filter("count_a != count_b")
    return aligned.restored(diffs.withColumn(status_column, status))


def compute_control_totals(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return one row: ``rows_a``, ``rows_b`` and ``differing_rows`` (extra rows on either side)."""
    aligned = AlignedTables.of(a, b)
    return count_rows_by_side(aligned.a, aligned.b).agg(
        total("count_a").alias("rows_a"),
        total("count_b").alias("rows_b"),
        total(F.abs(col("count_a") - col("count_b"))).alias("differing_rows"),
    )


def find_unmatched_rows(
    a: DataFrame, b: DataFrame, keys: Sequence[str], status_column: str = "status"
) -> DataFrame:
    """Return the full rows whose key exists on only one side, marked as missing or rogue."""
    aligned = AlignedTables.of(a, b, keys)
    combined = union_sides(aligned.a, aligned.b)
    key_presence = combined.groupBy(*aligned.keys).agg(
        (F.max("count_a") + F.max("count_b")).alias("_sides")
    )
    status = when(col("count_a") == 1, MISSING).otherwise(ROGUE).alias(status_column)
    unmatched = salted_join(
        join_null_safe,
        combined,
        key_presence.filter("_sides = 1"),
        aligned.keys,
        how="inner",
    )
    return aligned.restored(unmatched.select(*aligned.a.columns, status))


def build_repair_plan(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``action`` that repairs B and the affected row counts for each differing key."""
    status = col("status")
    action = (
        when(status == MISSING, "insert")
        .when(status == ROGUE, "delete")
        .otherwise("replace")
    )
    aligned = AlignedTables.of(a, b, keys)
    plan = _aggregate_by_key(aligned).filter(status != MATCH)
    plan = plan.select(
        *aligned.keys,
        action.alias("action"),
        col("rows_b").alias("rows_removed"),
        col("rows_a").alias("rows_written"),
    )
    return aligned.restored(plan)


def change_set(a: DataFrame, plan: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return A's full rows for the keys in the repair plan, plus a tombstone per deleted key."""
    plan_keys = [named(column).alias(key) for column, key in zip(plan.columns, keys)]
    upserts = salted_join(with_keys, a, plan.select(*plan_keys), keys)
    deletes = plan.filter("action = 'delete'").select(
        *plan_keys, lit(True).alias("delete_key")
    )
    return upserts.withColumn("delete_key", lit(False)).unionByName(
        deletes, allowMissingColumns=True
    )


def apply_change_set(
    b: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace or delete B's rows for each key in the change set. The operation is idempotent."""
    upserts = changes.filter("not delete_key").drop("delete_key")
    changed_keys = changes.select(*map(named, keys)).distinct()
    return salted_join(without_keys, b, changed_keys, keys).unionByName(upserts)
