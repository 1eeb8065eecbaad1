"""Jobs that load landed feed files, ``feed_files``, into the identifier tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    format_string,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from tablesync.operators import ledger
from tablesync.operators.joins import with_keys, without_keys
from tablesync.operators.ledger import JOB
from tablesync.operators.versions import merge_newer
from tablesync.session import run_concurrently
from tablesync.sources import feeds
from tablesync.sources.dataset import (
    IDENTIFIER_COLUMNS,
    IDENTIFIER_KEYS,
    IDENTIFIER_SCHEMA,
    IDENTIFIER_VALUES,
    read_for_parsing,
    read_table,
)
from tablesync.sources.folders import Folder, materialize, resolve_output_folder
from tablesync.sources.history import HistoryTable
from tablesync.sources.loads import successive_loads
from tablesync.sources.tables import AppendTable, SnapshotTable

RECORD_KEYS = ["file_id", "record_no"]
HISTORY_VALUES = [name for name in IDENTIFIER_VALUES if name != "changed_at"]
MISSING_TIMESTAMP = "no_time"


def parse_identifier_records(files: DataFrame) -> DataFrame:
    """Parse feed files with the identifier schema, returning both valid and invalid records."""
    return feeds.parse_feeds(
        files.select("file_id", *JOB, "body"), IDENTIFIER_SCHEMA, required="item_id"
    )


def loaded(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the valid records with their file ID and record number."""
    valid_records = records.filter(col("outcome") == feeds.LOADED)
    return valid_records.select(*IDENTIFIER_COLUMNS, *RECORD_KEYS, *extra_cols)


def rejected(records: DataFrame) -> DataFrame:
    """Return the files and records to quarantine, with their rejection reason and raw text."""
    reason = col("outcome").alias("reason")
    return records.filter(col("outcome") != feeds.LOADED).select(
        *RECORD_KEYS, *JOB, reason, "raw_text"
    )


def deliver_records(records: DataFrame, targets: DataFrame, out: Folder) -> None:
    """Write records to ``tables``, one per job and configured output folder, or to ``quarantine``.

    Both writes append only new records. Folder names from configs become partition values, which
    Spark escapes, so a config cannot direct a write outside ``out``.
    """
    folders = targets.select(*JOB, explode("output_folders").alias("folder"))
    table_names = folders.select(
        *JOB, format_string("%s/%s.%s", "folder", *JOB).alias("table")
    )
    tables = AppendTable(
        out / "tables", partition_by=["table"], cluster_by=["table", *RECORD_KEYS]
    )
    run_concurrently(
        out.spark,
        lambda: tables.append_new(
            loaded(records, *JOB).join(table_names, JOB), [*JOB, *RECORD_KEYS]
        ),
        lambda: AppendTable(out / "quarantine").append_new(
            rejected(records), [*JOB, *RECORD_KEYS]
        ),
    )


def ingest_source(files: DataFrame, configs: DataFrame, out: Folder) -> DataFrame:
    """Parse files for jobs with an XML source and write the result via :func:`deliver_records`."""
    targets = materialize(feeds.get_feed_targets(configs))
    unconfigured_files = without_keys(files, targets, JOB).select(
        "file_id",
        *JOB,
        lit(0).alias("record_no"),
        lit(feeds.NOT_CONFIGURED).alias("outcome"),
        col("body").alias("raw_text"),
    )
    parsed = parse_identifier_records(with_keys(files, targets, JOB))
    records = materialize(
        parsed.unionByName(unconfigured_files, allowMissingColumns=True)
    )
    deliver_records(records, targets, out)
    return records


def merge_feeds(
    files: DataFrame, table: SnapshotTable, quarantine: AppendTable
) -> DataFrame:
    """Upsert feed records into a stored identifier table, keeping the latest change per key."""
    records = materialize(parse_identifier_records(files))
    merged = merge_newer(
        table.read(), loaded(records), IDENTIFIER_KEYS, "changed_at", RECORD_KEYS
    )
    stored, _ = run_concurrently(
        files.sparkSession,
        lambda: table.replace(merged.drop("record_no")),
        lambda: quarantine.append_new(rejected(records), RECORD_KEYS),
    )
    return stored


def ingest_xml_feeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw feed responses into typed rows, accounting for every file and record.

    Response bodies are first written to ``landing``, many per file, as a raw copy of the batch. The
    result has one row per record (loaded or bad_record) and a row with ``record_no`` 0 for each
    rejected file (bad_file or not_configured). See :func:`ingest_source` for the output tables.
    """
    out = resolve_output_folder(spark, "ingest_xml_feeds", output)
    files = read_for_parsing(spark, data_dir, "feed_files")
    configs = read_table(spark, data_dir, "job_configs")
    landed = SnapshotTable(out / "landing").replace(files)
    return ingest_source(landed, configs, out).select(
        *RECORD_KEYS, "outcome", *IDENTIFIER_COLUMNS
    )


def merge_feeds_into_silver(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert feed records into ``silver``, the curated identifier table.

    The table is initialized from ``alt_ids``. A key's latest record replaces its existing rows
    unless one of them is newer, and ``file_id`` identifies each row's source file. Invalid input is
    written to ``quarantine``.
    """
    out = resolve_output_folder(spark, "merge_feeds_into_silver", output)
    files = read_for_parsing(spark, data_dir, "feed_files")
    silver = SnapshotTable(out / "silver").starting_with(
        read_table(spark, data_dir, "alt_ids")
    )
    return merge_feeds(files, silver, AppendTable(out / "quarantine"))


def identifier_history(out: Folder) -> HistoryTable:
    """Return the identifier history table. Timestamp ties resolve to the last landed record."""
    tie_breakers = [*RECORD_KEYS, *HISTORY_VALUES]
    return HistoryTable(
        out / "history", IDENTIFIER_KEYS, "changed_at", HISTORY_VALUES, tie_breakers
    )


def extend_history(
    records: DataFrame, history: HistoryTable, quarantine: AppendTable
) -> None:
    """Add parsed records to ``history``, quarantining any that are invalid or lack a timestamp."""
    records = materialize(records)
    is_missing_timestamp = (col("outcome") == feeds.LOADED) & isnull("changed_at")
    validated = records.withColumns(
        {
            "outcome": when(is_missing_timestamp, MISSING_TIMESTAMP).otherwise(
                col("outcome")
            ),
            "raw_text": coalesce("raw_text", to_json(struct(*IDENTIFIER_COLUMNS))),
        }
    )
    run_concurrently(
        records.sparkSession,
        lambda: history.extend(loaded(validated)),
        lambda: quarantine.append_new(rejected(validated), RECORD_KEYS),
    )


def build_identifier_history(
    spark: SparkSession, data_dir: str, output: str | None = None, num_loads: int = 2
) -> DataFrame:
    """Build an SCD Type 2 history with a validity period for each identifier version.

    ``history`` is initialized from ``alt_ids``, then feed files are loaded incrementally. No-op
    changes create no version, and late-arriving changes revise the stored periods. ``valid_to`` is
    null for the current version. Records that are invalid or lack a timestamp go to ``quarantine``.
    """
    out = resolve_output_folder(spark, "build_identifier_history", output)
    history = identifier_history(out)
    quarantine = AppendTable(out / "quarantine")
    null_record_keys = {
        "file_id": lit(None).cast("long"),
        "record_no": lit(None).cast("int"),
    }
    initial = read_table(spark, data_dir, "alt_ids")
    invalid_rows = initial.filter(isnull("changed_at"))
    invalid_rows = invalid_rows.select(
        lit(MISSING_TIMESTAMP), to_json(struct("*"))
    ).toDF("reason", "raw_text")
    run_concurrently(
        spark,
        lambda: history.extend(
            initial.dropna(subset=["changed_at"]).withColumns(null_record_keys)
        ),
        lambda: quarantine.append_new(invalid_rows, invalid_rows.columns),
    )
    for files in successive_loads(
        read_for_parsing(spark, data_dir, "feed_files"), "file_id", num_loads
    ):
        extend_history(parse_identifier_records(files), history, quarantine)
    return history.read()


def changed_since_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out feed records already covered by a previous successful run.

    Each record is compared with the watermark of the job that fetched it. If the job has no
    watermark, all its records are kept.
    """
    files = read_for_parsing(spark, data_dir, "feed_files")
    records = loaded(parse_identifier_records(files), *JOB)
    watermarks = materialize(
        ledger.get_last_success_watermarks(read_table(spark, data_dir, "job_runs"))
    )
    changed = ledger.filter_changed_since(records, watermarks, "changed_at")
    return changed.select(*RECORD_KEYS, "item_id", "alt_id", "changed_at", "mark")
