"""Streaming jobs that track new ledger versions and dispatch incoming run requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnotnull, isnull, lit, pmod, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tablesync.functions.values import first_match
from tablesync.operators import ledger, outcomes
from tablesync.operators.joins import lookup_exact, with_keys
from tablesync.operators.ledger import (
    FAILED,
    JOB,
    REQUESTED_VERSION_KEYS,
    SUCCESS,
    VERSION_KEY,
)
from tablesync.operators.skew import salted_join
from tablesync.session import run_concurrently, get_shuffle_partitions
from tablesync.sources import stores
from tablesync.sources.dataset import read_tables
from tablesync.sources.folders import (
    Folder,
    materialize,
    materialize_measured,
    resolve_output_folder,
)
from tablesync.sources.tables import AppendTable, KeyedTable, SnapshotTable
from tablesync.streaming.replay import run_available_now, for_each_batch, replay

MAX_BUCKETS = 4096


def state_table(out: Folder) -> KeyedTable:
    """Return the table holding the latest version of each run. Stale updates are ignored."""
    return KeyedTable(out / "current_state", ["run_id"], ["last_updated_time"])


def build_run_state_writer(versions: DataFrame, out: Folder) -> DataStreamWriter:
    """Build a writer that upserts ledger versions into :func:`state_table`."""
    table = state_table(out)
    return for_each_batch(versions, out, lambda batch_df, _: table.upsert(batch_df))


class BucketedLedger:
    """A static ledger, bucketed once so that small request batches benefit from partition pruning.

    The lookup result for every possible request is precomputed and partitioned by ``shelf``, a hash
    bucket of the run ID. Latest versions, which most requests ask for, have their own buckets.
    """

    def __init__(self, job_runs: DataFrame, table: SnapshotTable):
        num_buckets = min(get_shuffle_partitions(job_runs.sparkSession), MAX_BUCKETS)
        is_pinned = (col("requested_time") != "").cast("int")
        self._shelf = pmod(F.hash("run_id"), lit(num_buckets)) + num_buckets * is_pinned
        lookup_df = ledger.build_version_lookup(job_runs).withColumn(
            "shelf", self._shelf
        )
        self._offers = table.replace(
            lookup_df.hint("rebalance", "shelf"), partition_by=["shelf"]
        )
        table.drop_superseded()

    def find_versions(self, requests: DataFrame) -> DataFrame:
        """Like :func:`tablesync.operators.ledger.find_versions`, but read only required buckets."""
        keyed_requests = ledger.with_requested_time(requests)
        keyed_requests, buckets = materialize_measured(
            keyed_requests, collect_set(self._shelf)
        )
        lookup_df = self._offers.filter(col("shelf").isin(buckets)).drop("shelf")
        matched_versions = with_keys(lookup_df, keyed_requests, REQUESTED_VERSION_KEYS)
        return salted_join(
            lookup_exact, keyed_requests, matched_versions, REQUESTED_VERSION_KEYS
        )


def dispatch_requests(
    requests: DataFrame, versions: BucketedLedger, configs: DataFrame
) -> DataFrame:
    """Resolve and route a batch of requests; those that cannot run get a ``reason``."""
    resolved = ledger.resolve_configs(versions.find_versions(requests), configs)
    reasons = [
        (isnull("last_updated_time"), "no_version"),
        (isnull("job_config"), "no_config"),
        (col("route") == outcomes.ERROR_ROUTE, "unknown_runner"),
    ]
    return outcomes.route_runs(resolved).withColumn("reason", first_match(reasons))


def build_request_writer(
    requests: DataFrame, job_runs: DataFrame, configs: DataFrame, out: Folder
) -> DataStreamWriter:
    """Build a writer to append requests to ``queues`` (partitioned by route) or ``dead_letters``."""
    queues = AppendTable(out / "queues", ["route"])
    dead_letters = AppendTable(out / "dead_letters")
    versions = BucketedLedger(job_runs, SnapshotTable(out / "versions"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        routed = materialize(dispatch_requests(batch_df, versions, configs))
        status = when(isnull("reason"), SUCCESS).otherwise(FAILED)
        audit_rows = ledger.build_audit_rows(
            routed, ledger.RESOLVE_STAGE, status, col("started_at"), ["execution_id"]
        )
        run_concurrently(
            out.spark,
            lambda: queues.append(routed.filter(isnull("reason")), batch_id),
            lambda: dead_letters.append(routed.filter(isnotnull("reason")), batch_id),
            lambda: stores.append_audit_log(out, audit_rows, batch=batch_id),
        )

    return for_each_batch(requests, out, process_batch)


def stream_latest_run_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert ledger versions into ``current_state`` as they are appended.

    The latest version of each run is kept, regardless of arrival order.
    """
    out = resolve_output_folder(spark, "stream_latest_run_state", output)
    run_available_now(build_run_state_writer(replay(data_dir, "job_runs", out), out))
    return (
        state_table(out)
        .read()
        .select(
            *VERSION_KEY,
            *JOB,
            "status",
            "start_time",
            "end_time",
            "last_heartbeat_time",
        )
    )


def stream_dispatch_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route incoming run requests to their runners' queues.

    Requests without a version, a config or a known runner go to ``dead_letters`` with the reason.
    Every request is recorded in ``audit_log``.
    """
    out = resolve_output_folder(spark, "stream_dispatch_requests", output)
    job_runs, configs = read_tables(spark, data_dir, "job_runs", "job_configs")
    run_available_now(
        build_request_writer(
            replay(data_dir, "executions", out), job_runs, configs, out
        )
    )
    result_schema = StructType.fromDDL(
        "execution_id bigint, last_updated_time string, route string, reason string"
    )
    queued, dead_letters = (
        AppendTable(out / name).read(result_schema)
        for name in ("queues", "dead_letters")
    )
    return queued.union(dead_letters).withColumnRenamed(
        "last_updated_time", "version_time"
    )
