"""An SCD Type 2 history table that supports out-of-order changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablesync.operators.joins import without_keys
from tablesync.operators.skew import salted_join
from tablesync.operators.versions import (
    get_key_history,
    get_latest_versions,
    build_validity_periods,
)
from tablesync.sources.folders import Folder, materialize, temporary_steps
from tablesync.sources.tables import AppendTable, SnapshotTable


class HistoryTable:
    """Stores ``versions`` with validity periods, and the ``changes`` they are derived from.

    All changes are retained, because a no-op change may start a version once an earlier change
    arrives. Among changes with the same key and timestamp, the highest ``tie_break`` wins.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        changed_at: str,
        values: Sequence[str],
        tie_break: Sequence[str],
    ):
        self.changes = AppendTable(folder / "changes")
        self.versions = SnapshotTable(folder / "versions")
        self.keys = list(keys)
        self.changed_at = changed_at
        self.values = list(values)
        self.tie_break = list(tie_break)

    def read(self) -> DataFrame:
        return self.versions.read()

    @temporary_steps()
    def extend(self, changes: DataFrame) -> None:
        """Ingest timestamped changes and rebuild the versions of the affected keys.

        The old versions stay readable until the new ones are complete. This is idempotent: a retry
        with the same changes completes an interrupted call and otherwise leaves the data unchanged.
        """
        new_changes = changes.distinct()
        if self.changes.exists():
            new_changes = without_keys(
                new_changes, self.changes.read(changes.schema), changes.columns
            )
        self.changes.append(new_changes)

        affected_keys = materialize(changes.select(*self.keys).distinct())
        key_history = get_key_history(
            self.changes.read(changes.schema), affected_keys, self.keys
        )
        deduplicated = materialize(
            get_latest_versions(
                key_history, [*self.keys, self.changed_at], self.tie_break
            )
        )
        versions = build_validity_periods(
            deduplicated, self.keys, self.changed_at, self.values
        )
        if self.versions.exists():
            existing = self.versions.read(versions.schema)
            versions = salted_join(
                without_keys, existing, affected_keys, self.keys
            ).unionByName(versions)
        self.versions.write(versions)
