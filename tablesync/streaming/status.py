"""Streaming jobs for runner status events: start and end markers, and status polls."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    shiftright,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tablesync.operators import markers, outcomes
from tablesync.operators.ledger import RUNNING
from tablesync.operators.outcomes import MAX_POLLS, POLL_LIMIT
from tablesync.sources.folders import Folder, resolve_output_folder
from tablesync.sources.tables import KeyedTable
from tablesync.streaming.event_time import EventRule, EventTimeJob
from tablesync.streaming.replay import run_available_now, for_each_batch, replay

# 2**8 consecutive execution IDs share a state row, so pandas processes many executions per call.
_NEIGHBOUR_BITS = 8
_POLL_COLUMNS = ["execution_id", "micros", "event_id", "job_status"]
_STATE_SCHEMA = "execution_id array<long>, micros array<long>, event_id array<long>, job_status array<string>"


def marker_rule(timeout: timedelta = markers.MARKER_TIMEOUT) -> EventRule:
    """Build a rule that emits each STARTED marker with its end, if any, after the timeout."""

    def match_end_markers(events: DataFrame) -> DataFrame:
        matched = markers.with_next_end(events, timeout)
        return matched.withColumn("matters_until", lit(None).cast("long"))

    def select_results(finalized: DataFrame) -> DataFrame:
        start_markers = finalized.where(
            ~col("late") & (col("state") == markers.STARTED)
        )
        return start_markers.select(
            "event_id",
            "execution_id",
            col("ts").alias("started_at"),
            "ended_at",
            "status",
        )

    return EventRule(match_end_markers, select_results, look_ahead=timeout)


def _get_effective_polls(polls: pd.DataFrame, max_polls: int) -> pd.DataFrame:
    """Deduplicate polls and keep those up to the one that determines each execution's outcome.

    Late arrivals can displace retained polls, but never make a dropped poll relevant again.
    """
    polls = polls.drop_duplicates().sort_values(_POLL_COLUMNS, ignore_index=True)
    is_terminal = polls.job_status != RUNNING
    per_execution = is_terminal.groupby(polls.execution_id)
    return polls[
        (per_execution.cumcount() <= max_polls)
        & (per_execution.cumsum() == is_terminal)
    ]


def poll_outcomes(status_events: DataFrame, max_polls: int = MAX_POLLS) -> DataFrame:
    """Return a stream that emits an execution's outcome whenever new polls change it.

    Polls that cannot affect the outcome are pruned before the shuffle and from the state, so at
    most ``max_polls + 1`` are stored per execution. State never expires, because an arbitrarily
    late poll can still change an outcome.
    """

    def prune_polls(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for polls in batches:
            yield _get_effective_polls(polls, max_polls)

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored = (
            pd.DataFrame(dict(zip(_POLL_COLUMNS, state.get))) if state.exists else None
        )
        polls = stored
        for batch_pdf in batches:
            polls = _get_effective_polls(
                pd.concat([polls, batch_pdf[_POLL_COLUMNS]]), max_polls
            )
        state.update(tuple(polls[name].tolist() for name in _POLL_COLUMNS))

        new_polls = (
            polls if stored is None else polls[~polls.event_id.isin(stored.event_id)]
        )
        changed = polls[polls.execution_id.isin(new_polls.execution_id)]
        numbered = changed.assign(polls=changed.groupby("execution_id").cumcount() + 1)
        yield numbered.drop_duplicates("execution_id", keep="last")

    polls = outcomes.normalize_status(status_events).withColumn(
        "micros", unix_micros("ts")
    )
    polls = polls.select(*_POLL_COLUMNS)
    last_polls = (
        polls.mapInPandas(prune_polls, polls.schema)
        .withColumn("neighbours", shiftright("execution_id", _NEIGHBOUR_BITS))
        .groupBy("neighbours")
        .applyInPandasWithState(
            update_state,
            polls.withColumn("polls", lit(0)).schema,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    outcome = when(col("polls") > max_polls, POLL_LIMIT).otherwise(col("job_status"))
    decided_at = when(outcome != RUNNING, timestamp_micros("micros"))
    return last_polls.select(
        "execution_id",
        outcome.alias("outcome"),
        "polls",
        decided_at.alias("decided_at"),
    )


def outcome_table(out: Folder) -> KeyedTable:
    """Return the table holding the current outcome of each polled execution."""
    return KeyedTable(out / "outcomes", ["execution_id"])


def build_outcome_writer(
    status_events: DataFrame, out: Folder, max_polls: int = MAX_POLLS
) -> DataStreamWriter:
    """Build a writer that upserts changed outcomes into :func:`outcome_table`."""
    table = outcome_table(out)
    changes = poll_outcomes(status_events, max_polls)
    return for_each_batch(
        changes, out, lambda batch_df, _: table.upsert(batch_df)
    ).outputMode("update")


def stream_track_markers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match start markers to end markers as they arrive.

    Each STARTED marker is emitted once: with the first end marker in the next 15 minutes, or as
    TIMED_OUT. Markers that are more than ten minutes late go to ``late_events``.
    """
    out = resolve_output_folder(spark, "stream_track_markers", output)
    events = markers.filter_markers(replay(data_dir, "status_events", out))
    return EventTimeJob(marker_rule(), out).run_to_end(events)


def stream_poll_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each execution's current outcome in ``outcomes`` from the polls received so far.

    There is no lateness limit: an out-of-order poll causes the outcome to be recomputed.
    """
    out = resolve_output_folder(spark, "stream_poll_outcomes", output)
    run_available_now(build_outcome_writer(replay(data_dir, "status_events", out), out))
    return outcome_table(out).read()
