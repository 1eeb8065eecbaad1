"""Apply a batch rule to a stream in event-time order, emitting each event once.

Spark's keyed state sends all events for a key to one task and stores them in one state row, which
does not scale to hot keys. Instead, events that are still needed are carried between micro-batches
in a state table, and each micro-batch runs the same skew-resistant operator as the batch job.

Events must arrive in ``received_at`` order. An event that arrives more than the allowed delay after
its ``ts`` is late: it goes to a separate table and does not affect other events. The watermark is
the latest arrival time minus the allowed delay, so all on-time events older than the watermark have
been received and can be finalized (marked ``settled``).
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter

from tablesync.functions.times import micros
from tablesync.functions.values import is_true
from tablesync.session import run_concurrently
from tablesync.sources.folders import Folder, materialize_measured
from tablesync.sources.tables import AppendTable
from tablesync.streaming.replay import run_available_now, for_each_batch

log = logging.getLogger(__name__)

ALLOWED_DELAY = timedelta(minutes=10)

_FINAL_BATCH = "closing"
_STATE_COLUMNS = ("late", "settled", "settled_before", "carry", "matters_until")


def is_late(allowed_delay: timedelta = ALLOWED_DELAY) -> Column:
    """True for events that arrived more than ``allowed_delay`` after their event time."""
    return unix_micros("received_at") - unix_micros("ts") > micros(allowed_delay)


@dataclass(frozen=True)
class EventRule:
    """The transformations that an :class:`EventTimeJob` applies to events.

    ``decide`` adds derived columns to deduplicated on-time events, including ``matters_until``: the
    time in epoch microseconds until which an event can affect later ones, or null. ``report``
    converts finalized events, including those marked ``late``, into result rows. ``look_ahead`` is
    how long after an event later events can still affect its result.
    """

    decide: Callable[[DataFrame], DataFrame]
    report: Callable[[DataFrame], DataFrame]
    look_ahead: timedelta = timedelta(0)


class EventTimeJob:
    """Runs a rule on a stream, appending to the tables ``results`` and ``late_events``."""

    def __init__(
        self, rule: EventRule, out: Folder, allowed_delay: timedelta = ALLOWED_DELAY
    ):
        self.rule = rule
        self.out = out
        self.allowed_delay = allowed_delay
        self.results = AppendTable(out / "results")
        self.late_events = AppendTable(out / "late_events")
        self._own_states: list[Folder] = []

    def follow(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that finalizes events as the watermark advances."""
        return for_each_batch(stream, self.out, self._handle_batch)

    def close(self) -> None:
        """Mark the stream as permanently ended and flush all pending events."""
        if state_names := (self.out / "state").names():
            self._write(
                self._state(int(state_names[-1])).read().filter("not settled"),
                _FINAL_BATCH,
            )

    def run_to_end(self, stream: DataFrame) -> DataFrame:
        """Process a bounded stream to completion and return all results."""
        run_available_now(self.follow(stream))
        self.close()
        log.info("%d events were set aside as late", self.late_events.read().count())
        return self.results.read()

    def _state(self, batch_id: int) -> Folder:
        return self.out / f"state/{batch_id:012d}"

    def _handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. Writes are keyed by batch ID, so a retry only adds missing output.

        The first batch creates both tables. Later batches skip writes that are known to be empty,
        so a long-running stream does not accumulate empty folders.
        """
        if self.results.has_batch(_FINAL_BATCH):
            raise RuntimeError(
                f"the job in {self.out.path} was closed and takes no more events"
            )
        state, schema = self._state(batch_id), None
        due = col("settled") & ~col("settled_before")
        any_due = any_late = True
        if not state.exists():
            state_df = self._advance(batch_df, batch_id)
            metrics = Observation()
            counts = [
                count_if(due).alias("due"),
                count_if(due & col("late")).alias("late"),
            ]
            state.publish(state_df.observe(metrics, *counts))
            self._own_states.append(state)
            schema = state_df.schema
            if batch_id > 0:
                any_due = metrics.get["due"] > 0
                any_late = metrics.get["late"] > 0
        if any_due:
            self._write(state.read(schema).filter(due), batch_id, any_late)
        while len(self._own_states) > 2:
            self._own_states.pop(0).withdraw()

    def _advance(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Apply the rule to new and retained events, and add ``settled`` and ``carry`` flags."""
        events = batch_df.withColumn("settled", lit(False))
        if batch_id > 0:
            state_schema = events.withColumn("carry", lit(True)).schema
            previous_state = self._state(batch_id - 1).read(state_schema)
            events = events.union(previous_state.filter("carry").drop("carry"))
        deduped = events.groupBy(*batch_df.columns).agg(
            F.max("settled").alias("settled_before")
        )
        events, last_arrival = materialize_measured(
            deduped.withColumn("late", is_late(self.allowed_delay)),
            F.max(unix_micros("received_at")),
        )
        watermark = lit(last_arrival).cast("long") - micros(self.allowed_delay)

        # Late events also stay in state, based on arrival time, so their duplicates are detected.
        on_time_due_at = unix_micros("ts") + micros(self.rule.look_ahead)
        due_at = when(col("late"), unix_micros("received_at")).otherwise(on_time_due_at)
        settled = col("settled_before") | (due_at < watermark)
        keep_in_state = (due_at >= watermark) | is_true(
            col("matters_until") > watermark
        )
        evaluated = self.rule.decide(events.filter("not late"))
        all_events = evaluated.unionByName(
            events.filter("late"), allowMissingColumns=True
        )
        return all_events.withColumns({"settled": settled, "carry": keep_in_state})

    def _write(
        self, finalized: DataFrame, batch_id: int | str, any_late: bool = True
    ) -> None:
        writes = [lambda: self.results.append(self.rule.report(finalized), batch_id)]
        if any_late:
            late_events = finalized.filter("late").drop(*_STATE_COLUMNS)
            writes.append(lambda: self.late_events.append(late_events, batch_id))
        run_concurrently(self.out.spark, *writes)
