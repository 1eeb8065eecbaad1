"""Snapshot, append and keyed Parquet tables that tolerate interruptions and retries.

Every write atomically publishes one new subfolder without modifying the others, so a reader sees
the table either before or after the write. Each table assumes a single writer at a time.

Superseded subfolders are never read again. ``drop_superseded`` deletes those written by this run
and returns the paths of those from earlier runs for external cleanup.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any, Self
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, collect_set, count
from pyspark.sql.types import StructType

from tablesync.functions.values import all_of
from tablesync.operators.versions import get_latest_versions
from tablesync.session import get_shuffle_partitions
from tablesync.sources.folders import (
    Folder,
    materialize_measured,
    rollback_owned_folders,
)


def _write_excluding(
    df: DataFrame, condition: Column, write: Callable[[DataFrame], Any]
) -> int:
    """Write the rows for which ``condition`` is false and return the number excluded."""
    input_metrics = Observation()
    output_metrics = Observation()
    row_count = count("*").alias("rows")
    write(
        df.observe(input_metrics, row_count)
        .filter(~condition)
        .observe(output_metrics, row_count)
    )
    return input_metrics.get["rows"] - output_metrics.get["rows"]


class SnapshotTable:
    """A table replaced in full on each write. The highest-numbered subfolder is current."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def exists(self) -> bool:
        return bool(self.folder.names())

    def current(self) -> Folder:
        """Return the subfolder of the current snapshot."""
        versions = self.folder.names()
        if not versions:
            raise FileNotFoundError(f"no table at {self.folder.path}")
        return self.folder / versions[-1]

    def read(self, schema: StructType | None = None) -> DataFrame:
        return self.current().read(schema)

    def write(self, df: DataFrame, **options: Any) -> Folder:
        """Publish ``df`` as the next version, passing ``options`` to :meth:`Folder.publish`."""
        next_version = max(map(int, self.folder.names()), default=0) + 1
        version_folder = self.folder / f"{next_version:08d}"
        version_folder.publish(df, **options)
        return version_folder

    def replace(self, df: DataFrame, **options: Any) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from it, and read it back."""
        return self.write(df, **options).read(df.schema)

    def starting_with(self, df: DataFrame) -> Self:
        """Initialize the table with ``df`` if it does not exist, and return ``self``."""
        if not self.exists():
            self.write(df)
        return self

    def remove_rows(self, condition: Column) -> int:
        """Publish a version without the rows matching ``condition``; return the number deleted."""
        return _write_excluding(self.read(), condition, self.write)

    def drop_superseded(self) -> list[str]:
        """Delete superseded versions written by this run; return the paths of the rest."""
        return rollback_owned_folders(
            self.folder / name for name in self.folder.names()[:-1]
        )


class AppendTable:
    """A table of appended batches. New batches may add columns to the schema.

    For tables with many partitions, set ``cluster_by`` to the partition columns followed by a
    finer-grained column. Each task then writes a few whole partitions, or part of a large one.
    """

    _BATCH = "append_batch"
    _REWRITE = f"{_BATCH}=rewrite-"

    def __init__(
        self,
        folder: Folder,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ):
        self.folder = folder
        self.partition_by = list(partition_by)
        self.cluster_by = list(cluster_by)

    def exists(self) -> bool:
        return bool(self.folder.names())

    def has_batch(self, batch: str | int) -> bool:
        name = self._batch_name(batch)
        return (self.folder / name).exists() or name in self._superseded()

    def read(self, schema: StructType | None = None) -> DataFrame:
        return self._read_batches(schema).drop(self._BATCH)

    def read_batch(self, batch: str | int, schema: StructType) -> DataFrame:
        """Read a single batch by ID."""
        return (self.folder / self._batch_name(batch)).read(schema)

    def append(self, df: DataFrame, batch: str | int | None = None) -> None:
        """Append ``df``. The write is idempotent if a ``batch`` ID is given."""
        if batch is None or not self.has_batch(batch):
            self._publish(
                df, self._batch_name(uuid.uuid4().hex if batch is None else batch)
            )

    def append_new(
        self, df: DataFrame, keys: Sequence[str], batch: str | int | None = None
    ) -> None:
        """Append rows not already in the table. ``keys`` must identify a row and be non-null.

        If the keys include partition columns, only the partitions of the incoming rows are scanned.
        """
        if self.exists():
            existing_keys = self.read(df.select(*keys).schema)
            if partition_keys := [name for name in self.partition_by if name in keys]:
                df, *values = materialize_measured(
                    df, *map(collect_set, partition_keys)
                )
                existing_keys = existing_keys.filter(
                    all_of(col(n).isin(v) for n, v in zip(partition_keys, values))
                )
            df = df.join(existing_keys.distinct(), list(keys), "left_anti").select(
                *df.columns
            )
        self.append(df, batch)

    def remove_rows(self, condition: Column) -> int:
        """Delete the rows matching ``condition`` and return the number deleted.

        Only batches with matching rows are rewritten. Their remaining rows form one new batch whose
        note lists all batches superseded so far, which makes the delete atomic.
        """
        if not self._read_batches(
            StructType.fromDDL(f"{self._BATCH} string")
        ).inputFiles():
            return 0
        batch_names = self.folder.names()
        df = self._read_batches(None)
        delete_counts = dict(
            df.filter(condition).groupBy(self._BATCH).count().collect()
        )
        if delete_counts:
            affected_batches = {
                name
                for name in batch_names
                if unquote(name.partition("=")[2]) in delete_counts
            }
            retained_rows = df.filter(
                col(self._BATCH).isin(*delete_counts) & ~condition
            ).drop(self._BATCH)
            superseded = sorted(self._superseded() | affected_batches)
            self._publish(
                retained_rows,
                f"{self._REWRITE}{len(superseded):012d}",
                "\n".join(superseded),
            )
        return sum(delete_counts.values())

    def drop_superseded(self) -> list[str]:
        """Delete superseded batches written by this run; return the paths of the rest."""
        stale_batches = sorted(self._superseded().intersection(self.folder.names()))
        return rollback_owned_folders(self.folder / name for name in stale_batches)

    def starting_with(self, df: DataFrame) -> Self:
        """Initialize the table with ``df`` if it does not exist, and return ``self``."""
        if not self.exists():
            self.append(df)
        return self

    def _batch_name(self, batch: str | int) -> str:
        return f"{self._BATCH}=b-{quote(str(batch), safe='')}"

    def _superseded(self) -> set[str]:
        rewrites = self.folder.names(f"{self._REWRITE}*")
        return (
            set((self.folder / rewrites[-1]).note().split("\n")) if rewrites else set()
        )

    def _read_batches(self, schema: StructType | None) -> DataFrame:
        if superseded := self._superseded():
            return self.folder.read(
                schema, sorted(set(self.folder.names()) - superseded)
            )
        return self.folder.read(schema)

    def _publish(self, df: DataFrame, name: str, note: str | None = None) -> None:
        if self.cluster_by:
            df = df.repartitionByRange(
                get_shuffle_partitions(df.sparkSession), *self.cluster_by
            )
        (self.folder / name).publish(df, self.partition_by, note=note)


class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert replaces the whole row.

    The highest ``order_by`` value wins, with ties going to the later write. An upsert stores only
    its own rows, so its cost is independent of table size; reads deduplicate by key. After
    ``max_writes`` upserts, they are compacted into the first write of a new generation. The previous
    generation is retained for active readers; anything older that this run wrote is deleted.
    """

    _WRITE = "write_no"

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
        max_writes: int = 64,
    ):
        self.folder = folder
        self.keys = list(keys)
        self.order_by = list(order_by)
        self.max_writes = max_writes

    def exists(self) -> bool:
        return self._generation() > 0

    def read(self) -> DataFrame:
        writes = (self.folder / f"{self._generation():08d}").read()
        return get_latest_versions(
            writes, self.keys, [*self.order_by, self._WRITE]
        ).drop(self._WRITE)

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. Without ``order_by``, keys in ``df`` must be unique."""
        updates = (
            get_latest_versions(df, self.keys, self.order_by) if self.order_by else df
        )
        generation = max(self._generation(), 1)
        write_count = len((self.folder / f"{generation:08d}").names())
        self._publish(updates, generation, write_count)
        if write_count >= self.max_writes:
            self._publish(self.read(), generation + 1, 0)
            rollback_owned_folders(self._writes_before(generation))

    def remove_rows(self, condition: Column) -> int:
        """Delete the keys whose current row matches ``condition`` and return the number deleted.

        The remaining current rows form a new generation, so overwritten rows cannot reappear.
        """
        write = partial(self._publish, generation=self._generation() + 1, write=0)
        return _write_excluding(self.read(), condition, write)

    def drop_superseded(self) -> list[str]:
        """Delete this run's writes in earlier generations; return the paths of the rest."""
        return rollback_owned_folders(self._writes_before(self._generation()))

    def starting_with(self, df: DataFrame) -> Self:
        """Initialize the table with ``df`` if it does not exist, and return ``self``."""
        if not self.exists():
            self.upsert(df)
        return self

    def _generation(self) -> int:
        """Return the latest generation with a committed write, or 0 if there is none."""
        newest_first = reversed(self.folder.names())
        return next(
            (int(name) for name in newest_first if (self.folder / name).names()), 0
        )

    def _writes_before(self, generation: int) -> list[Folder]:
        older_generations = [
            self.folder / name for name in self.folder.names() if int(name) < generation
        ]
        return [
            folder / name for folder in older_generations for name in folder.names()
        ]

    def _publish(self, df: DataFrame, generation: int, write: int) -> None:
        (self.folder / f"{generation:08d}/{self._WRITE}={write}").publish(df)
