"""Writers for the run ledger, audit log and payload store."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, substring_index

from tablesync.functions.values import is_blank
from tablesync.operators.ledger import VERSION_KEY, versions
from tablesync.operators.payloads import build_payload_items
from tablesync.operators.records import is_expired, add_timestamps
from tablesync.operators.versions import get_earliest_versions
from tablesync.sources.folders import Folder
from tablesync.sources.tables import AppendTable, KeyedTable, SnapshotTable

log = logging.getLogger(__name__)

# Deduplication key: a request is audited once per stage and status, even if it is reprocessed.
REQUEST_AUDIT_KEY = ["execution_id", "stage", "status"]


def sync_ledger_copy(output_folder: Folder, ledger: DataFrame) -> AppendTable:
    """Create a job's writable copy of the read-only input ledger, or append new versions to it."""
    ledger_copy = AppendTable(output_folder / "ledger")
    ledger_copy.append_new(
        versions(ledger) if ledger_copy.exists() else ledger, VERSION_KEY
    )
    return ledger_copy


def append_versions(ledger: AppendTable, changes: DataFrame, now: datetime) -> None:
    """Append each change as a new version unless its version key already exists.

    Missing timestamps default to ``now``. On a key conflict, an explicitly timestamped change wins.
    """
    has_timestamp = "last_updated_time" in changes.columns
    flagged = changes.withColumn(
        "_stamped", is_blank("last_updated_time") if has_timestamp else lit(True)
    )
    timestamped = add_timestamps(flagged, "last_updated_time", now)
    ledger.append_new(
        get_earliest_versions(timestamped, VERSION_KEY, ["_stamped"]).drop("_stamped"),
        VERSION_KEY,
    )


def audit_log(output_folder: Folder) -> AppendTable:
    """Return the audit table, partitioned by day so that retention and queries scan few files."""
    return AppendTable(output_folder / "audit_log", partition_by=["log_date"])


def append_audit_log(
    output_folder: Folder,
    df: DataFrame,
    keys: Sequence[str] = (),
    batch: int | None = None,
) -> bool:
    """Append audit rows idempotently, by ``keys`` if given or else by ``batch`` number.

    Auditing must never fail the job, so errors only log a warning and return ``False``.
    """
    try:
        audit_rows = df.withColumn("log_date", substring_index("log_time", "T", 1))
        if keys:
            audit_log(output_folder).append_new(
                audit_rows, [*keys, "log_date"] if "log_time" in keys else keys
            )
        else:
            audit_log(output_folder).append(audit_rows, batch)
    except Exception:
        log.warning(
            "Could not write the audit log in %s; carrying on",
            output_folder.path,
            exc_info=True,
        )
        return False
    return True


def payload_store(output_folder: Folder, name: str = "payload_store") -> KeyedTable:
    """Return the payload table, keyed by ``run_id`` with last-write-wins semantics."""
    if not name:
        raise ValueError("the payload store needs a name")
    return KeyedTable(output_folder / name, ["run_id"])


def offload_payloads(runs: DataFrame, store: KeyedTable, now: datetime) -> DataFrame:
    """Upsert inline job parameters into the store and return the runs with a payload key instead.

    The store is written before this returns, so a launch can never reference a missing payload.
    """
    store.upsert(build_payload_items(runs, now).withColumn("offloaded", lit(True)))
    config = col("job_config").dropFields("job_param")
    return runs.withColumns({"job_config": config, "payload_key": col("run_id")})


def purge_expired_rows(
    table: SnapshotTable | AppendTable | KeyedTable, expiry_column: str, now: datetime
) -> int:
    """Delete expired rows from a table and return the number deleted.

    Old files are deleted only after the remaining rows are published. Superseded files from earlier
    runs are also excluded from the table, but are logged in a warning rather than deleted.
    """
    deleted_count = table.remove_rows(is_expired(expiry_column, now))
    log.info("Removed %d expired rows from %s", deleted_count, table.folder.path)
    if stale_paths := table.drop_superseded():
        log.warning(
            "Earlier runs left outdated folders that can now be deleted: %s",
            stale_paths,
        )
    return deleted_count
