"""Streaming log jobs: a filtered tail and error rates per interval.

Records are deduplicated against the stored event IDs for the same event date. There is no
watermark, so out-of-order records are never dropped.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    pmod,
    timestamp_micros,
    try_divide,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from tablesync.functions.times import micros, to_utc_date
from tablesync.operators.logs import filter_logs
from tablesync.sources.folders import Folder, resolve_output_folder
from tablesync.sources.tables import AppendTable
from tablesync.streaming.event_time import ALLOWED_DELAY, is_late
from tablesync.streaming.replay import run_available_now, for_each_batch, replay

log = logging.getLogger(__name__)

TAIL_START = datetime(2024, 1, 1, 0, 10, tzinfo=timezone.utc)
TAIL_LOOK_BACK = timedelta(minutes=10)
RATE_INTERVAL = timedelta(minutes=5)

_DATE_COLUMN = "event_date"


def _append_new_events(table: AppendTable, events: DataFrame, batch_id: int) -> None:
    deduped = events.withColumn(
        _DATE_COLUMN, to_utc_date("ts").cast("string")
    ).dropDuplicates(["event_id"])
    table.append_new(deduped, [_DATE_COLUMN, "event_id"], batch_id)


def match_table(out: Folder) -> AppendTable:
    """Return the table of matching log records, partitioned by event date."""
    return AppendTable(out / "matches", partition_by=[_DATE_COLUMN])


def tail_logs(
    logs: DataFrame,
    out: Folder,
    pattern: str | None = None,
    since: datetime | None = None,
) -> DataStreamWriter:
    """Build a writer that filters by pattern and start time and appends to :func:`match_table`."""
    matches = filter_logs(logs, pattern, since)
    return for_each_batch(matches, out, partial(_append_new_events, match_table(out)))


def rate_table(out: Folder) -> AppendTable:
    """Return the table of partial line counts per log group, interval and micro-batch."""
    return AppendTable(out / "line_counts")


def build_error_rate_writer(
    logs: DataFrame,
    out: Folder,
    interval: timedelta = RATE_INTERVAL,
    allowed_delay: timedelta = ALLOWED_DELAY,
) -> DataStreamWriter:
    """Build a writer that updates :func:`rate_table`, including intervals that are still open.

    Each distinct line is counted once, either toward its interval's rate or as late. The ``lines``
    table stores the lines already counted, without their messages.
    """
    late = col("late")
    interval_start = unix_micros("ts") - pmod(unix_micros("ts"), lit(micros(interval)))
    is_error = col("message").contains("ERROR").alias("is_error")
    lines = logs.select(
        "event_id", "ts", "log_group", is_late(allowed_delay).alias("late"), is_error
    )
    lines_table = AppendTable(out / "lines", partition_by=[_DATE_COLUMN])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _append_new_events(lines_table, batch_df, batch_id)
        new_lines = lines_table.read_batch(batch_id, batch_df.schema)
        counts = new_lines.groupBy(
            "log_group", timestamp_micros(interval_start).alias("interval_start")
        ).agg(
            count_if(~late).alias("log_lines"),
            count_if(~late & col("is_error")).alias("error_lines"),
            count_if(late).alias("late_lines"),
        )
        rate_table(out).append(counts, batch_id)

    return for_each_batch(lines, out, process_batch)


def read_error_rates(out: Folder) -> DataFrame:
    """Return current line, error and late counts and the error rate per log group and interval."""
    totals = [
        F.sum(name).alias(name) for name in ("log_lines", "error_lines", "late_lines")
    ]
    rates = rate_table(out).read().groupBy("log_group", "interval_start").agg(*totals)
    return rates.withColumn("error_share", try_divide("error_lines", "log_lines"))


def stream_tail_logs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pattern: str = "ERROR",
    start: datetime = TAIL_START,
    look_back: timedelta = TAIL_LOOK_BACK,
) -> DataFrame:
    """Tail the logs for a pattern, beginning ``look_back`` before ``start``.

    Each matching record is appended to ``matches`` once, however late it arrives.
    """
    out = resolve_output_folder(spark, "stream_tail_logs", output)
    records = replay(data_dir, "log_events", out).drop("received_at")
    run_available_now(tail_logs(records, out, pattern, start - look_back))
    return match_table(out).read(records.schema)


def stream_error_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the error rate per log group over five-minute tumbling windows.

    Lines that are more than ten minutes late are excluded from the rates and counted separately.
    """
    out = resolve_output_folder(spark, "stream_error_rates", output)
    run_available_now(build_error_rate_writer(replay(data_dir, "log_events", out), out))
    rates = read_error_rates(out)
    log.info(
        "%d lines were left out as late",
        rates.agg(zeroifnull(F.sum("late_lines"))).first()[0],
    )
    return rates.filter("log_lines > 0").drop("late_lines")
