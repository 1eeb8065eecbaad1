"""Streaming ingestion of feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tablesync.plans.ingestion import (
    RECORD_KEYS,
    parse_identifier_records,
    loaded,
    rejected,
)
from tablesync.session import run_concurrently
from tablesync.sources.dataset import IDENTIFIER_KEYS
from tablesync.sources.folders import Folder, materialize, resolve_output_folder
from tablesync.sources.tables import AppendTable, KeyedTable
from tablesync.streaming.replay import run_available_now, for_each_batch, replay


def identifier_table(out: Folder) -> KeyedTable:
    """Return the table holding the latest record per key. Stale updates are ignored."""
    return KeyedTable(
        out / "identifiers", IDENTIFIER_KEYS, ["changed_at", *RECORD_KEYS]
    )


def build_feed_writer(files: DataFrame, out: Folder) -> DataStreamWriter:
    """Build a writer to upsert valid rows into :func:`identifier_table` and quarantine the rest."""
    table = identifier_table(out)
    quarantine = AppendTable(out / "quarantine")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        records = materialize(parse_identifier_records(batch_df))
        run_concurrently(
            out.spark,
            lambda: table.upsert(loaded(records)),
            lambda: quarantine.append(rejected(records), batch_id),
        )

    return for_each_batch(files, out, process_batch)


def stream_merge_feeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert records from feed files into ``identifiers`` as the files land.

    The table starts empty and holds the latest record per key, regardless of file arrival order.
    Invalid files and records go to ``quarantine``.
    """
    out = resolve_output_folder(spark, "stream_merge_feeds", output)
    run_available_now(build_feed_writer(replay(data_dir, "feed_files", out), out))
    return identifier_table(out).read().drop("record_no")
