"""Per-key event throttling: an event that passes suppresses later events until its hold expires.

Whether an event passes depends on the last one that passed, so no window function can express
this; a key's events must be scanned in order. Non-skewed keys are processed in parallel, each in
one pass. A hot key is split into slices that are also processed in parallel, once the active hold
at the start of each slice is known:

1. For each slice, compute the final hold for every possible entry event (the first to pass).
2. Each final hold points to an entry event in a later slice. Pointer doubling from the key's first
   event selects the entries that are actually reached.

The result is identical to that of a single sequential scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lit,
    row_number,
    struct,
)

from tablesync.operators import graphs
from tablesync.operators.joins import join_null_safe
from tablesync.operators.ordered import with_max_as_of, preceding_rows_window
from tablesync.operators.skew import (
    HOT_KEY_COLUMN,
    SLICE_COLUMN,
    compute_split_points,
    with_slices,
)
from tablesync.sources.folders import materialize

_MIN_TIME = -(2**63)


def throttle_events(
    events: DataFrame,
    keys: Sequence[str],
    event_time: Column,
    tie_breakers: Sequence[str],
    hold: Column,
) -> DataFrame:
    """Add ``passed`` and ``holder`` by throttling each key in ``event_time``, ``tie_breakers`` order.

    ``event_time`` is an integer timestamp. ``hold`` is a struct whose ``until`` field, which must be
    at least ``event_time``, is when suppression ends if this event passes. ``holder`` is the hold of
    the last event that passed: the event's own, or the one that suppressed it.
    """
    order_by = ["_at", *tie_breakers]
    timed_df = events.withColumns({"_at": event_time, "holder": hold})
    split_points = compute_split_points(timed_df, keys, order_by)
    if split_points.isEmpty():
        null_hold = lit(None).cast(timed_df.schema["holder"].dataType)
        sliced_df = timed_df.withColumns(
            {SLICE_COLUMN: lit(0), "_inherited": null_hold}
        )
    else:
        sliced_df = materialize(with_slices(timed_df, keys, order_by, split_points))
        holds_df = _compute_inherited_holds(
            sliced_df.filter(HOT_KEY_COLUMN), keys, order_by
        )
        # Safe to broadcast: one row per hot-key slice, so at most twice the bounded sample size.
        sliced_df = join_null_safe(
            sliced_df.drop(HOT_KEY_COLUMN),
            broadcast(holds_df),
            [*keys, SLICE_COLUMN],
            "left",
        )

    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    is_slice_start = row_number().over(slice_window) == 1
    flagged_df = sliced_df.withColumns(
        {"_begins": is_slice_start, "passed": lit(False)}
    )
    sorted_df = flagged_df.sortWithinPartitions(*keys, SLICE_COLUMN, *order_by)
    return sorted_df.mapInArrow(_throttle_batches, sorted_df.schema).select(
        *events.columns, "passed", "holder"
    )


def _with_values(
    data: pa.RecordBatch | pa.Table, **columns: pa.Array
) -> pa.RecordBatch | pa.Table:
    for name, values in columns.items():
        data = data.set_column(
            data.schema.get_field_index(name), data.field(name), values
        )
    return data


def _throttle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Throttle sorted slices, carrying only the active hold as state between batches."""
    carried_hold = None
    for batch in batches:
        # The active hold comes from an event in this batch, an earlier slice, or the previous batch.
        event_holds = batch["holder"]
        num_rows = len(batch)
        inherited = batch["_inherited"].cast(event_holds.type)
        holds = pa.concat_arrays(
            [
                event_holds,
                inherited,
                event_holds[:1] if carried_hold is None else carried_hold,
            ]
        )
        expiry_times = (
            pc.struct_field(holds, "until").fill_null(_MIN_TIME).to_numpy().tolist()
        )
        is_slice_start = batch["_begins"].to_numpy(zero_copy_only=False).tolist()

        active_idx, hold_indices = 2 * num_rows, []
        for row_idx, event_time in enumerate(batch["_at"].to_numpy().tolist()):
            if is_slice_start[row_idx]:
                active_idx = num_rows + row_idx
            if event_time >= expiry_times[active_idx]:
                active_idx = row_idx
            hold_indices.append(active_idx)

        carried_hold = holds.slice(active_idx, 1)
        passed = pa.array(np.arange(num_rows) == hold_indices)
        yield _with_values(batch, passed=passed, holder=holds.take(hold_indices))


def _compute_slice_transitions(events: pa.Table, order_by: Sequence[str]) -> pa.Table:
    """Return one slice's possible entry events, each with the resulting final hold.

    Of consecutive entries with the same final hold, only the last is kept.
    """
    events = events.sort_by([(name, "ascending") for name in order_by])
    event_times = events["_at"].to_numpy()
    expiry_times = pc.struct_field(events["holder"], "until").to_numpy()

    # Link each event to the next one that would pass, then find the last by pointer doubling.
    row_indices = np.arange(len(event_times))
    next_passed = np.maximum(
        np.searchsorted(event_times, expiry_times), row_indices + 1
    )
    last_passed = np.where(next_passed < len(event_times), next_passed, row_indices)
    while not np.array_equal(last_passed, last_passed[last_passed]):
        last_passed = last_passed[last_passed]

    # All earlier holds expire by _horizon, and only the first event per timestamp can be an entry.
    max_entry_idx = np.searchsorted(event_times, events["_horizon"][0].as_py())
    _, entry_indices = np.unique(event_times[: max_entry_idx + 1], return_index=True)
    entry_indices = entry_indices[
        np.append(np.diff(last_passed[entry_indices]) != 0, True)
    ]
    return _with_values(
        events.take(entry_indices),
        holder=events["holder"].take(last_passed[entry_indices]),
    )


def _resolve_slice_transitions(
    transitions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the slice transitions reachable from each key's first event."""

    # Negate positions so that finding the first entry at or after a position is an as-of lookup.
    def negate_position(time_col: str, slice_id: Column) -> Column:
        negated_fields = [(-col(time_col)).alias("at"), (-slice_id).alias("slice")]
        return struct(struct(*keys).alias("key"), *negated_fields)

    transitions = materialize(
        transitions.withColumn("source", negate_position("_at", col(SLICE_COLUMN)))
    )
    expirations = transitions.withColumn(
        "_place", negate_position("holder.until", col(SLICE_COLUMN) + 1)
    )
    entries = transitions.withColumns(
        {"_place": col("source"), "target": col("source")}
    )
    edges = with_max_as_of(expirations, entries, keys, "_place", "target", ["source"])

    roots = (
        transitions.groupBy(*keys).agg(F.max("source").alias("source")).select("source")
    )
    reachable = graphs.find_reachable(
        edges.select("source", "target").dropna(), roots
    ).select("target")
    return transitions.join(roots.union(reachable), "source", "left_semi")


def _compute_inherited_holds(
    hot: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the active hold at the start of each hot-key slice as ``_inherited``."""
    slice_key = [*keys, SLICE_COLUMN]
    preceding_window = preceding_rows_window(keys, [SLICE_COLUMN])
    max_prior_expiry = coalesce(F.max("_until").over(preceding_window), lit(_MIN_TIME))
    slices = hot.groupBy(*slice_key).agg(F.max("holder.until").alias("_until"))
    slices = materialize(slices.select(*slice_key, max_prior_expiry.alias("_horizon")))

    projected_df = hot.select(*slice_key, *order_by, "holder")
    projected_df = join_null_safe(projected_df, broadcast(slices), slice_key, "inner")
    transitions = projected_df.groupBy(*slice_key).applyInArrow(
        lambda events: _compute_slice_transitions(events, order_by), projected_df.schema
    )
    final_holds = _resolve_slice_transitions(transitions, keys).select(
        *slice_key, "holder"
    )
    inherited_hold = (
        last("holder", ignorenulls=True).over(preceding_window).alias("_inherited")
    )
    return join_null_safe(slices, final_holds, slice_key, "left").select(
        *slice_key, inherited_hold
    )
