"""SparkSession configuration and session-level helpers."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

# These settings do not affect results. Adaptive query execution splits skewed join partitions, and
# RocksDB keeps streaming state off the heap. The rest reduce per-query overhead.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName("tablesync").config(
        map={**SETTINGS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def cap_shuffle_partitions(spark: SparkSession, max_partitions: int) -> SparkSession:
    """Return a session with at most ``max_partitions`` shuffle partitions, cloning it if needed."""
    if get_shuffle_partitions(spark) <= max_partitions:
        return spark
    capped_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - capped_session.conf.getAll.items():
        capped_session.conf.set(key, value)
    capped_session.conf.set("spark.sql.shuffle.partitions", max_partitions)
    return capped_session


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals, so that evaluating it needs no Python worker."""
    structs = [struct(*map(lit, row)).cast(f"struct<{schema}>") for row in rows]
    struct_array = array(*structs).cast(f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(struct_array))
