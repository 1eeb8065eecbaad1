"""Job dependency graphs built from ``next_jobs``, and run lineage built from parent runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from tablesync.functions.values import first_match
from tablesync.operators import graphs
from tablesync.operators.follow_ups import build_next_job_edges
from tablesync.operators.ledger import (
    FAILURE_STATUSES,
    JOB,
    SUCCESS_STATUSES,
    get_latest_runs,
    parent_run_id,
)
from tablesync.operators.versions import get_latest_versions


def build_job_edges(configs: DataFrame) -> DataFrame:
    """Build the edges between configured jobs; ``source`` and ``target`` are job key structs."""
    child = struct(col("child_id").alias("job_id"), col("child_type").alias("job_type"))
    edges = build_next_job_edges(configs).filter("configured")
    return edges.select(struct(*JOB).alias("source"), child.alias("target"))


def find_downstream_jobs(configs: DataFrame) -> DataFrame:
    """Find each job's direct and transitive downstream jobs, with the minimum ``hops`` to each."""
    downstream = [col("target")[key].alias(f"downstream_{key}") for key in JOB]
    return graphs.find_reachable(build_job_edges(configs)).select(
        "source.*", *downstream, "hops"
    )


def compute_execution_waves(configs: DataFrame) -> DataFrame:
    """Compute each job's ``wave`` in a full reload, or its ``placement`` on or after a cycle."""
    edges = build_job_edges(configs)
    depths = graphs.longest_paths(edges)
    unbounded = depths.filter(isnull("depth")).select(col("target").alias("source"))
    cycle_nodes = graphs.find_cycle_nodes(
        edges.join(unbounded, "source", "left_semi")
    ).toDF("target")

    jobs = configs.select(*JOB, struct(*JOB).alias("target"))
    jobs = jobs.join(depths.withColumn("linked", lit(True)), "target", "left")
    jobs = jobs.join(
        cycle_nodes.select("target", lit(True).alias("on_cycle")), "target", "left"
    )
    wave = when(col("linked"), col("depth")).otherwise(0)
    placements = [(col("on_cycle"), "on_cycle"), (wave.isNull(), "after_cycle")]
    return jobs.select(
        *JOB, first_match(placements, "ordered").alias("placement"), wave.alias("wave")
    )


def find_failing_jobs(ledger: DataFrame) -> DataFrame:
    """Find the jobs whose latest finished run failed."""
    runs = get_latest_runs(ledger, *JOB, "status")
    finished = runs.filter(col("status").isin(*SUCCESS_STATUSES, *FAILURE_STATUSES))
    latest = get_latest_versions(finished, JOB, ["last_updated_time", "run_id"])
    return latest.filter(col("status").isin(FAILURE_STATUSES)).select(*JOB)


def compute_failure_impact(ledger: DataFrame, configs: DataFrame) -> DataFrame:
    """Return each blocked job with its number of failing upstream jobs and the nearest one."""
    failing = find_failing_jobs(ledger).select(struct(*JOB).alias("source"))
    blocked = graphs.find_reachable(build_job_edges(configs), failing).filter(
        "source != target"
    )
    nearest = F.min(struct("hops", "source"))
    return blocked.groupBy("target.job_id", "target.job_type").agg(
        count("*").alias("failing_upstream"),
        *[nearest["source"][key].alias(f"cause_{key}") for key in JOB],
        nearest["hops"].alias("hops"),
    )


def trace_run_lineage(ledger: DataFrame) -> DataFrame:
    """Return each run's root, depth and ``lineage`` status: complete, parent_gone or cycle."""
    runs = get_latest_runs(ledger, parent_run_id().alias("parent")).withColumnRenamed(
        "run_id", "node"
    )
    lineage_cases = [(isnull("root"), "cycle"), (isnull("root_parent"), "complete")]
    return graphs.trace_roots(runs).select(
        col("node").alias("run_id"),
        col("parent").alias("parent_run_id"),
        col("root").alias("root_run_id"),
        col("depth").cast("int"),
        first_match(lineage_cases, "parent_gone").alias("lineage"),
    )
