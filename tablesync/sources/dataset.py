"""Schemas and readers for the input dataset, a directory of named Parquet tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tablesync.sources.folders import Folder

# Default ``now`` for jobs. They never read the system clock, so reruns are deterministic.
AS_OF = datetime(2024, 1, 31, tzinfo=timezone.utc)

# Minimum input size per task, and the typical size of a Parquet row group, which is not splittable.
MIN_TASK_BYTES = 128 * 1024
ROW_GROUP_BYTES = 128 * 1024 * 1024

# The identifier table: the alternate identifiers of traded items at their venues.
IDENTIFIER_SCHEMA = (
    "item_id bigint, alt_id_type string, venue_key bigint, alt_id string, venue_id bigint, "
    "view_flag string, changed_at timestamp_ntz, deleted_flag string, owner_id bigint"
)
IDENTIFIER_KEYS = ["item_id", "alt_id_type", "venue_key"]
IDENTIFIER_VALUES = [
    "alt_id",
    "venue_id",
    "view_flag",
    "changed_at",
    "deleted_flag",
    "owner_id",
]
IDENTIFIER_COLUMNS = [*IDENTIFIER_KEYS, *IDENTIFIER_VALUES]

# Tables with a fixed schema. The others, such as ``job_runs`` and ``job_configs``, are read with
# schema merging, so that new fields pass through the jobs.
SCHEMAS = {
    "alt_ids": IDENTIFIER_SCHEMA,
    "alt_ids_copy": IDENTIFIER_SCHEMA,
    "feed_files": (
        "file_id bigint, job_id string, job_type string, landed_at timestamp, body string"
    ),
    "side_configs": "table_name string, job_id string, job_type string, item string",
    "payload_puts": "put_id bigint, run_id string, payload string, ttl bigint",
    "executions": (
        "execution_id bigint, started_at timestamp, run_id string, last_updated_time string, "
        "launch struct<store_error: string, client_error: string, "
        "tasks: array<struct<task_arn: string, last_status: string>>, "
        "failures: array<struct<arn: string, reason: string>>>"
    ),
    "status_events": (
        "event_id bigint, ts timestamp, received_at timestamp, execution_id bigint, kind string, "
        "state string, result_state string, state_message string"
    ),
    "log_events": (
        "event_id bigint, ts timestamp, received_at timestamp, log_group string, "
        "log_stream string, message string"
    ),
    "alert_events": (
        "alert_id bigint, ts timestamp, received_at timestamp, throttle_key string, "
        "subject string, mail_enabled boolean, send_ok boolean, send_ms int"
    ),
    "access_log": (
        "request_id bigint, ts timestamp, received_at timestamp, http_method string, "
        "url_path string, token string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the dataset, using its fixed schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name), mergeSchema=True)


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for CPU-heavy parsing; repartition if it has too few splits to use all cores."""
    df = read_table(spark, data_dir, name)
    size_bytes = Folder(spark, table_path(data_dir, name)).size()
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES
    )
    too_few_splits = (
        num_partitions > 1 + size_bytes // ROW_GROUP_BYTES
        and num_partitions > len(df.inputFiles())
    )
    return df.repartition(num_partitions) if too_few_splits else df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_identifier_sides(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the identifier table and its copy."""
    return read_tables(spark, data_dir, "alt_ids", "alt_ids_copy")
