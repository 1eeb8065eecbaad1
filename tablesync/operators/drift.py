"""Measure and classify data drift between a source table and its copy.

Per-column metrics count the row pairs that a join on the key would produce, without materialising
them: the number of pairs that share a property is the sum of ``count_a * count_b`` over its values.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_remove,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    substring_index,
    transform,
    translate,
    trim,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tablesync.functions.times import MICROS_PER_SECOND
from tablesync.functions.values import (
    all_of,
    to_canonical_string,
    to_comparable,
    is_true,
    named,
)
from tablesync.operators import reconcile
from tablesync.operators.joins import join_null_safe
from tablesync.operators.reconcile import MATCH, MISMATCH, MISSING, ROGUE, total
from tablesync.operators.sides import AlignedTables
from tablesync.operators.skew import salted_join
from tablesync.session import create_literal_df
from tablesync.sources.folders import materialize

# Maximum time zone offset from UTC, in hours.
MAX_SHIFT_HOURS = 14

_TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)


def summarize_drift(
    a: DataFrame, b: DataFrame, keys: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Return key counts per status and the drift rate, grouped by a subset of the key columns."""
    drift_share = avg((col("status") != MATCH).cast("int")).alias("drift_share")
    compared = reconcile.compare_keys(a, b, keys)
    output_names = dict(zip(keys, compared.columns))
    grouped = compared.groupBy(*[named(output_names[key]) for key in group_cols])
    return grouped.agg(*reconcile.key_count_aggs(), drift_share)


def _unpivot_columns(schema: StructType, columns: Sequence[str]) -> Column:
    """Unpivot a row into one row per column, with ``column_name`` and a string ``value``."""
    values = [
        to_canonical_string(col(name), schema[name].dataType).alias("value")
        for name in columns
    ]
    names = [lit(name).alias("column_name") for name in columns]
    return inline(array(*map(struct, names, values)))


def _is_column_of_type(schema: StructType, dtypes: type | tuple[type, ...]) -> Column:
    return col("column_name").isin(
        [f.name for f in schema if isinstance(f.dataType, dtypes)]
    )


def _find_mismatch_candidates(
    a: DataFrame, b: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return value counts for the columns that vary within a key present on both sides.

    Only these can mismatch, and there are few of them when the tables are mostly in sync.
    """
    unioned = reconcile.union_sides(a, b)

    def name_if_varying(name: str) -> Column:
        value = to_comparable(col(name), a.schema[name].dataType)
        partly_null = F.count(name).between(1, F.count("*") - 1)
        return when((F.min(value) != F.max(value)) | partly_null, name)

    per_key = unioned.groupBy(*keys).agg(
        array_compact(array(*map(name_if_varying, value_cols))).alias("_varying"),
        least(F.sum("count_a"), F.sum("count_b")).alias("_pairs"),
    )
    candidate_keys = materialize(per_key.filter("_pairs > 0 and size(_varying) > 0"))
    candidates = salted_join(join_null_safe, unioned, candidate_keys, keys, how="inner")
    unpivoted = candidates.select(
        struct(*keys).alias("key"),
        "_varying",
        "count_a",
        "count_b",
        _unpivot_columns(a.schema, value_cols),
    )
    varying = unpivoted.filter(array_contains("_varying", col("column_name")))
    return varying.groupBy("key", "column_name", "value").agg(
        *reconcile.side_count_aggs()
    )


def column_diff_counts(
    a: DataFrame, b: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Count matches, mismatches, one-sided nulls, and missing and rogue rows per value column."""
    aligned = AlignedTables.of(a, b, keys, value_cols)
    a = aligned.a
    b = aligned.b
    keys = aligned.keys
    value_cols = aligned.values
    count_a = col("count_a")
    count_b = col("count_b")
    is_null = isnull("value")

    def count_null_mismatches(null_side: Column, value_side: Column) -> Column:
        return F.sum(when(is_null, null_side)) * F.sum(when(~is_null, value_side))

    differences = (
        _find_mismatch_candidates(a, b, keys, value_cols)
        .groupBy("key", "column_name")
        .agg(
            (F.sum(count_a) * F.sum(count_b) - F.sum(count_a * count_b)).alias(
                "mismatched"
            ),
            count_null_mismatches(count_a, count_b).alias("null_only_in_a"),
            count_null_mismatches(count_b, count_a).alias("null_only_in_b"),
        )
    )
    row_counts = reconcile.joined_row_count_aggs()
    join_counts = reconcile.compare_keys(a.select(*keys), b, keys).agg(
        (row_counts[MATCH] + row_counts[MISMATCH]).alias("pairs"),
        row_counts[MISSING].alias("missing"),
        row_counts[ROGUE].alias("rogue"),
    )
    per_column = join_counts.withColumn("column_name", explode(lit(list(value_cols))))
    metric_cols = ("mismatched", "null_only_in_a", "null_only_in_b", "missing", "rogue")
    return (
        per_column.unionByName(differences, allowMissingColumns=True)
        .groupBy(aligned.label("column_name").alias("column_name"))
        .agg(
            (total("pairs") - total("mismatched")).alias("matched"),
            *[total(name).alias(name) for name in metric_cols],
        )
    )


def _similarity_classes(schema: StructType) -> Column:
    """Return a value's similarity classes; values in the same class match under its criterion.

    ``a`` and ``b`` are the value's weights in the class. For an asymmetric criterion, such as a
    null in A against a blank in B, each value is weighted on one side only.
    """
    value = col("value")
    count_a = col("count_a")
    count_b = col("count_b")
    zero = lit(0).cast("long")

    def make_class(
        criterion: Column | str, label: Column, weight_a: Column, weight_b: Column
    ) -> Column:
        fields = {
            "likeness": lit(criterion),
            "class": label.cast("string"),
            "a": weight_a,
            "b": weight_b,
        }
        return struct(*[field.alias(name) for name, field in fields.items()])

    def make_symmetric(criterion: str, label: Column) -> Column:
        return make_class(criterion, label, count_a, count_b)

    def make_asymmetric(
        criterion: Column | str, class_in_a: str, class_in_b: str
    ) -> Column:
        return array(
            make_class(criterion, lit(class_in_a), count_a, zero),
            make_class(criterion, lit(class_in_b), zero, count_b),
        )

    is_zero = _is_column_of_type(schema, NumericType) & is_true(
        value.try_cast("double") == 0
    )
    null_cause = when((value == "") | is_zero, "null_vs_blank").otherwise(
        "null_vs_value"
    )
    null_classes = [
        make_asymmetric(cause, "null in A", "null in B")
        for cause in ("null_vs_blank", "null_vs_value")
    ]
    non_null_classes = concat(
        make_asymmetric(null_cause, "null in B", "null in A"),
        array(make_symmetric("filled", lit("")), make_symmetric("equal", value)),
    )

    lowercased = translate(trim(value), string.ascii_uppercase, string.ascii_lowercase)
    string_classes = array(
        make_symmetric("trimmed", trim(value)), make_symmetric("folded", lowercased)
    )

    ts_micros = unix_micros(concat(value, lit("Z")).try_cast("timestamp"))
    offsets = array_remove(sequence(lit(-MAX_SHIFT_HOURS), lit(MAX_SHIFT_HOURS)), 0)
    time_classes = concat(
        array(make_symmetric("second", substring_index(value, ".", 1))),
        array(make_class("time_shift", ts_micros, zero, count_b)),
        transform(
            offsets,
            lambda h: make_class(
                "time_shift", ts_micros + h * (3600 * MICROS_PER_SECOND), count_a, zero
            ),
        ),
    )
    return (
        when(value.isNull(), concat(*null_classes))
        .when(
            _is_column_of_type(schema, StringType),
            concat(non_null_classes, string_classes),
        )
        .when(
            _is_column_of_type(schema, _TIMESTAMP_TYPES),
            concat(non_null_classes, time_classes),
        )
        .otherwise(non_null_classes)
    )


def count_mismatch_causes(
    a: DataFrame, b: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Count each column's mismatched pairs by likely cause.

    The causes are ``null_vs_blank`` (null against '' or 0), ``null_vs_value``, ``padding``,
    ``letter_case``, ``time_precision`` (equal to the second), ``time_shift`` (whole hours apart,
    e.g. from a wrong time zone) and, for everything else, ``different_value``.
    """
    aligned = AlignedTables.of(a, b, keys, value_cols)
    a = aligned.a
    b = aligned.b
    keys = aligned.keys
    value_cols = aligned.values
    criteria = ["null_vs_blank", "null_vs_value", "time_shift"]
    criteria += ["filled", "equal", "trimmed", "folded", "second"]
    pair_counts = (
        _find_mismatch_candidates(a, b, keys, value_cols)
        .select("key", "column_name", inline(_similarity_classes(a.schema)))
        .groupBy("key", "column_name", "likeness", "class")
        .agg((F.sum("a") * F.sum("b")).alias("pairs"))
        .groupBy("column_name")
        .pivot("likeness", criteria)
        .sum("pairs")
    )
    # The criteria are nested, so each cause is a looser match count minus the next stricter one.
    explained = coalesce("folded", "second", "equal") + zeroifnull("time_shift")
    causes = [
        "null_vs_blank",
        "null_vs_value",
        (col("trimmed") - col("equal")).alias("padding"),
        (col("folded") - col("trimmed")).alias("letter_case"),
        (col("second") - col("equal")).alias("time_precision"),
        "time_shift",
        (col("filled") - explained).alias("different_value"),
    ]
    by_cause = pair_counts.select(
        aligned.label("column_name").alias("column_name"), *causes
    )
    return by_cause.unpivot("column_name", None, "cause", "differences").filter(
        "differences > 0"
    )


def compare_profiles(a: DataFrame, b: DataFrame) -> DataFrame:
    """Compare row, null and exact distinct counts and maximum string byte length per column."""
    aligned = AlignedTables.of(a, b)
    a, b = aligned.a, aligned.b
    value_counts = (
        reconcile.union_sides(a, b)
        .select("count_a", "count_b", _unpivot_columns(a.schema, a.columns))
        .groupBy("column_name", "value")
        .agg(*reconcile.side_count_aggs())
    )
    byte_length = when(_is_column_of_type(a.schema, StringType), octet_length("value"))
    metrics = {
        "rows": total,
        "nulls": lambda count: total(when(isnull("value"), count)),
        "distinct": lambda count: count_if(isnotnull("value") & (count > 0)),
        "longest": lambda count: F.max(when(count > 0, byte_length)),
    }
    all_columns = create_literal_df(
        a.sparkSession, [[name] for name in a.columns], "column_name string"
    )
    profiles = value_counts.unionByName(all_columns, allowMissingColumns=True).groupBy(
        "column_name"
    )
    profiles = profiles.agg(
        *[
            metric(col(f"count_{side}")).alias(f"{name}_{side}")
            for name, metric in metrics.items()
            for side in "ab"
        ]
    )
    is_match = all_of(col(f"{name}_a").eqNullSafe(col(f"{name}_b")) for name in metrics)
    return profiles.withColumns(
        {"column_name": aligned.label("column_name"), "same": is_match}
    )
