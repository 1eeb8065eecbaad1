"""Replay a stored table through a streaming job, as in a backfill."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tablesync.operators.joins import without_keys
from tablesync.session import cap_shuffle_partitions
from tablesync.sources.dataset import (
    MIN_TASK_BYTES,
    ROW_GROUP_BYTES,
    read_table,
    table_path,
)
from tablesync.sources.folders import Folder, materialize, temporary_steps

MIN_BATCHES = 3
FILES_PER_CORE = 8
PARTITIONS_PER_FILE = 4

_INPUT_BATCH_GLOB = "[0-9]*"

# Sort keys that define each table's arrival order. Rows with equal keys are duplicates.
ARRIVAL_ORDER = {
    "access_log": ["received_at", "request_id"],
    "alert_events": ["received_at", "alert_id"],
    "executions": ["started_at", "execution_id"],
    "feed_files": ["landed_at", "file_id"],
    "job_runs": ["last_updated_time", "run_id"],
    "log_events": ["received_at", "event_id"],
    "status_events": ["received_at", "event_id"],
}


def _stage_new_rows(data_dir: str, table: str, inbox: Folder) -> DataFrame:
    """Write rows that are not yet staged to a new inbox subfolder, range-partitioned by arrival."""
    spark = inbox.spark
    num_staged_batches = len(inbox.names())
    df = read_table(spark, data_dir, table)
    if num_staged_batches:
        staged_df = spark.read.schema(df.schema).parquet(
            f"{inbox.path}/{_INPUT_BATCH_GLOB}"
        )
        df = materialize(without_keys(df, staged_df, ARRIVAL_ORDER[table]))
    if not (num_staged_batches and df.isEmpty()):
        batch_bytes = Folder(spark, table_path(data_dir, table)).size() // MIN_BATCHES
        num_tasks = min(
            batch_bytes // MIN_TASK_BYTES, spark.sparkContext.defaultParallelism
        )
        num_files = max(batch_bytes // ROW_GROUP_BYTES, num_tasks, 1) * MIN_BATCHES
        (inbox / f"{num_staged_batches:08d}").publish(
            df.repartitionByRange(num_files, *ARRIVAL_ORDER[table])
        )
    return df


def replay(data_dir: str, table: str, out: Folder) -> DataFrame:
    """Stream a table's rows in arrival order, in several micro-batches sized for the cluster.

    Rows are staged in ``inbox``, and later calls stage only the rows added to the table since.
    Spark reads the oldest files first, so modification times are set to match arrival order.
    """
    inbox = out / "inbox"
    cores = out.spark.sparkContext.defaultParallelism
    df = _stage_new_rows(data_dir, table, inbox)
    files = [
        f"{subdir}/{name}"
        for subdir in inbox.names()
        for name in (inbox / subdir).names()
    ]
    inbox.date_in_order(files)
    files_per_trigger = max(1, min(len(files) // MIN_BATCHES, FILES_PER_CORE * cores))
    # State partitions are never coalesced, so even idle ones would write files in every batch.
    session = cap_shuffle_partitions(
        out.spark, max(cores, PARTITIONS_PER_FILE * files_per_trigger)
    )
    reader = session.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", files_per_trigger
    )
    return reader.parquet(f"{inbox.path}/{_INPUT_BATCH_GLOB}")


def build_checkpointed_writer(stream: DataFrame, out: Folder) -> DataStreamWriter:
    """Build a writer that checkpoints to the job's folder, so it can resume after a restart."""
    return stream.writeStream.option("checkpointLocation", f"{out.path}/checkpoint")


def for_each_batch(
    stream: DataFrame, out: Folder, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a checkpointed ``foreachBatch`` writer that cleans up each batch's temporary data."""
    return build_checkpointed_writer(stream, out).foreachBatch(
        temporary_steps()(process_batch)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
