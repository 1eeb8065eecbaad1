"""Skew-aware running totals, row numbers, lag values and as-of lookups.

A standard window sorts all rows for a key in one task. These operators range-partition hot keys
into slices, apply a window to each slice, and combine the results using a small table of
aggregates from preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from tablesync.operators.joins import join_null_safe
from tablesync.operators.skew import (
    HOT_KEY_COLUMN,
    SLICE_COLUMN,
    compute_split_points,
    with_slices,
)
from tablesync.sources.folders import materialize


def preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    """Return a window over all preceding rows with the same key, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    has_hot_keys: bool = True,
) -> DataFrame:
    """Add running aggregates per key, excluding the current row.

    ``sums`` and ``maxima`` map output column names to input expressions. A key's first row gets 0
    for a sum and null for a maximum. ``order_by`` must be unique within each key. Pass
    ``has_hot_keys=False`` to use a standard window when the data is known not to be skewed.
    """
    sums, maxima = dict(sums or {}), dict(maxima or {})
    agg_funcs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    inputs = {**sums, **maxima}
    if not has_hot_keys:
        window = preceding_rows_window(keys, order_by)
        aggregated = df.withColumns(
            {name: agg(inputs[name]).over(window) for name, agg in agg_funcs.items()}
        )
        return aggregated.withColumns({name: zeroifnull(name) for name in sums})

    sliced = with_slices(df, keys, order_by, compute_split_points(df, keys, order_by))
    slice_keys = [*keys, SLICE_COLUMN]

    # One row per hot-key slice, so this table is at most twice the size of the bounded sample.
    slice_aggs = sliced.filter(HOT_KEY_COLUMN).groupBy(*slice_keys)
    slice_aggs = slice_aggs.agg(
        *[agg(inputs[name]).alias(name) for name, agg in agg_funcs.items()]
    )
    slice_window = preceding_rows_window(keys, [SLICE_COLUMN])
    prefix_struct = struct(
        *[agg(name).over(slice_window).alias(name) for name, agg in agg_funcs.items()]
    )
    prefix_aggs = broadcast(
        slice_aggs.select(*slice_keys, prefix_struct.alias("_carry"))
    )

    row_window = preceding_rows_window(slice_keys, order_by)
    local_aggs = {
        name: agg(inputs[name]).over(row_window) for name, agg in agg_funcs.items()
    }
    joined = join_null_safe(
        sliced.withColumns(local_aggs), prefix_aggs, slice_keys, "left"
    )
    combined = {name: zeroifnull(name) + zeroifnull(f"_carry.{name}") for name in sums}
    combined |= {name: greatest(name, f"_carry.{name}") for name in maxima}
    return joined.withColumns(combined).drop(SLICE_COLUMN, HOT_KEY_COLUMN, "_carry")


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key."""
    numbered = with_preceding_aggregates(df, keys, order_by, sums={output_col: lit(1)})
    return numbered.withColumn(output_col, col(output_col) + 1)


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with the prior row's ``order_by`` and ``columns`` values.

    The struct is null for the first row of each key.
    """
    return with_preceding_aggregates(
        df, keys, order_by, maxima={"previous": struct(*order_by, *columns)}
    )


def with_max_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    left_id_cols: Sequence[str],
) -> DataFrame:
    """Add the maximum ``value_col`` from matching right rows at or before each left row's time.

    If the value is a struct whose first field is the timestamp, this is an as-of join. Both sides
    are unioned into one timeline per key instead of being joined pairwise, so the work is linear.
    """
    timeline = left.withColumn("_probe", lit(True)).unionByName(
        right.groupBy(*keys, time_col).agg(
            F.max(value_col).alias("_fact"), lit(False).alias("_probe")
        ),
        allowMissingColumns=True,
    )
    aggregated = with_preceding_aggregates(
        timeline,
        keys,
        [time_col, "_probe", *left_id_cols],
        maxima={value_col: col("_fact")},
    )
    return aggregated.filter("_probe").drop("_probe", "_fact")


def assign_free_slots(
    requested: DataFrame,
    existing: DataFrame,
    key: str,
    slot_col: str,
    tie_breakers: Sequence[str],
) -> DataFrame:
    """Assign each row the first free integer slot for its key, at or after the requested slot.

    ``existing`` lists the occupied slots. Ordering by ``slot_col`` and ``tie_breakers`` is
    preserved. Free slots are indexed consecutively, and a running maximum gives each row the
    greater of its requested index and the previous row's assigned index plus one. Adding the count
    of preceding occupied slots converts that index back to a slot.
    """
    occupied = existing.select(key, slot_col).distinct().withColumn("_old", lit(True))
    combined = requested.withColumn("_old", lit(False)).unionByName(
        occupied, allowMissingColumns=True
    )
    timeline = materialize(combined).withColumn("_new", ~col("_old"))
    sort_cols = [slot_col, "_old", *tie_breakers]
    has_hot_keys = not compute_split_points(timeline, [key], sort_cols).isEmpty()

    def with_running_aggregates(
        df: DataFrame, order_by: Sequence[str], **aggs: Mapping[str, Column]
    ) -> DataFrame:
        aggregated = with_preceding_aggregates(
            df, [key], order_by, has_hot_keys=has_hot_keys, **aggs
        )
        return materialize(aggregated) if has_hot_keys else aggregated

    requested_flag = col("_new").cast("int")
    occupied_flag = col("_old").cast("int")
    counted = with_running_aggregates(
        timeline, sort_cols, sums={"_turn": requested_flag, "_gaps": occupied_flag}
    )
    free_index = col(slot_col) - col("_gaps")
    offset = when(col("_new"), free_index - col("_turn"))
    assigned_index = when(
        col("_new"), col("_turn") + greatest(offset, "_lead")
    ).otherwise(free_index)
    indexed = with_running_aggregates(
        counted, sort_cols, maxima={"_lead": offset}
    ).withColumn("_free", assigned_index)
    assignments = with_running_aggregates(
        indexed, ["_free", "_new", slot_col], sums={"_passed": occupied_flag}
    )
    return (
        assignments.filter("_new")
        .withColumn(slot_col, expr("_free + _passed"))
        .select(*requested.columns)
    )
