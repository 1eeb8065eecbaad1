"""Folders on shared storage, and the working space under ``spark.checkpoint.dir``."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from typing import Any
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from tablesync.functions.values import named

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_NOTE = "_note"

_scoped_checkpoints: ContextVar[list[Folder] | None] = ContextVar(
    "steps_in_scope", default=None
)

# URIs of the folders published by this run. No other folder is ever deleted.
_published: set[str] = set()


def encode_folder_name(text: str) -> str:
    """Percent-encode a string as a single, non-hidden folder name."""
    return re.sub(
        r"\A[._]", lambda match: f"%{ord(match[0]):02X}", quote(text, safe="")
    )


class Folder:
    """A folder on any Spark-accessible file system that supports atomic folder renames."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike[str]):
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, for non-Spark readers."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def size(self) -> int:
        """Return the folder's total size in bytes."""
        return self._files.getContentSummary(self._location).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """List matching non-hidden entry names, sorted. A missing folder gives an empty list."""
        if not self.exists():
            return []
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        entries = self._files.listStatus(self._location, glob_filter)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def publish(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        note: str | None = None,
        **options: Any,
    ) -> None:
        """Atomically create this folder with ``df`` and an optional :meth:`note` sidecar file.

        Rows are written to a hidden staging folder that is renamed on completion, so the folder
        exists only if the write succeeded. An existing folder is never overwritten.
        """
        staging_path = (
            f"{self._location.getParent().toString()}/_staging-{uuid.uuid4().hex}"
        )
        try:
            df.write.format(file_format).options(**options).partitionBy(
                *partition_by
            ).save(staging_path)
            if note is not None:
                with closing(
                    self._files.create(self._hadoop_path(f"{staging_path}/{_NOTE}"))
                ) as file:
                    file.write(bytearray(note.encode()))
            if self.exists() or not self._files.rename(
                self._hadoop_path(staging_path), self._location
            ):
                raise FileExistsError(
                    f"{self.path} exists already or cannot be created"
                )
        except BaseException:
            self._files.delete(self._hadoop_path(staging_path), True)
            raise
        _published.add(self.uri())

    def note(self) -> str:
        """Read the sidecar note that was published with the data."""
        with closing(
            self._files.open(self._hadoop_path(f"{self.path}/{_NOTE}"))
        ) as file:
            return bytes(file.readAllBytes()).decode()

    def read(
        self, schema: StructType | None = None, partitions: Sequence[str] = ()
    ) -> DataFrame:
        """Read the folder as Parquet, using ``schema`` or else the merged schema of all files.

        ``partitions`` limits the read to the given partition folders.
        """
        reader = (
            self.spark.read.option("basePath", self.path)
            if partitions
            else self.spark.read
        )
        paths = [f"{self.path}/{name}" for name in partitions] or [self.path]
        if schema is None:
            return reader.option("mergeSchema", True).parquet(*paths)
        df = reader.schema(schema).parquet(*paths)
        columns_match = df.columns == schema.names
        return df if columns_match else df.select(*map(named, schema.names))

    def is_own(self) -> bool:
        """Return whether this run published the folder, through any ``Folder`` instance."""
        return self.uri() in _published

    def withdraw(self, at_exit: bool = False) -> None:
        """Delete a folder published by this run, immediately or on application exit."""
        if not self.is_own():
            raise PermissionError(f"{self.path} was not written by this run")
        if at_exit:
            self._files.deleteOnExit(self._location)
        else:
            self._files.delete(self._location, True)
        _published.discard(self.uri())

    def date_in_order(self, files: Sequence[str]) -> None:
        """Set increasing modification times, one second apart, on the given files in this folder."""
        paths = [self._hadoop_path(f"{self.path}/{name}") for name in files]
        if paths:
            base_mtime_ms = self._files.getFileStatus(paths[0]).getModificationTime()
            for index, path in enumerate(paths):
                self._files.setTimes(path, base_mtime_ms + 1000 * index, -1)

    def _hadoop_path(self, path: str) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(path)


def rollback_owned_folders(folders: Iterable[Folder]) -> list[str]:
    """Delete the given folders that this run published, and return the paths of the rest."""
    skipped_paths = []
    for folder in folders:
        if folder.is_own():
            folder.withdraw()
        else:
            skipped_paths.append(folder.path)
    return skipped_paths


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablesync-"))
    return sc.getCheckpointDir()


def new_temp_folder(spark: SparkSession, label: str) -> Folder:
    """Return a uniquely named folder under the shared checkpoint directory."""
    return Folder(
        spark,
        f"{_get_checkpoint_root(spark).rstrip('/')}/tablesync/{label}-{uuid.uuid4().hex}",
    )


def resolve_output_folder(spark: SparkSession, job: str, output: str | None) -> Folder:
    """Return the job's output folder, defaulting to a new temporary folder."""
    return new_temp_folder(spark, job) if output is None else Folder(spark, output)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate sizes.
    Files are deleted when the enclosing :func:`temporary_steps` exits, or else on application exit.
    """
    folder = new_temp_folder(df.sparkSession, "step")
    folder.publish(df)
    if (checkpoints := _scoped_checkpoints.get()) is None:
        folder.withdraw(at_exit=True)
    else:
        checkpoints.append(folder)
    return folder.read(df.schema)


def materialize_measured(df: DataFrame, *measures: Column) -> tuple[Any, ...]:
    """Return the result of :func:`materialize`, followed by metrics observed during the write."""
    observation = Observation()
    aliased_measures = [
        measure.alias(f"measure_{index}") for index, measure in enumerate(measures)
    ]
    materialized = materialize(df.observe(observation, *aliased_measures))
    return materialized, *(
        observation.get[f"measure_{index}"] for index in range(len(measures))
    )


@contextmanager
def temporary_steps() -> Iterator[None]:
    """Delete the block's checkpoints on exit, so long-running jobs do not accumulate them."""
    checkpoints: list[Folder] = []
    token = _scoped_checkpoints.set(checkpoints)
    try:
        yield
    finally:
        _scoped_checkpoints.reset(token)
        for checkpoint in checkpoints:
            checkpoint.withdraw()
