"""Apply a job's configured enrichment steps before a run is launched.

Steps depend only on the job, so they are computed once per config and then joined to the runs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    struct,
)

from tablesync.functions import json
from tablesync.functions.values import first_match, if_blank
from tablesync.operators.joins import lookup_exact
from tablesync.operators.ledger import JOB, get_last_success_watermarks
from tablesync.operators.versions import get_latest_versions
from tablesync.sources.folders import materialize

# The JSON key that holds the step type, and the two built-in step types.
STEP_TAG = "pre_step_type"
WATERMARK_STEP = "change_since_append"
PULL_STEP = "ddb_config_pull"

# Takes the rows of ``explode_steps`` for one step type; returns at most one ``result`` per job.
StepHandler = Callable[[DataFrame], DataFrame]


def explode_steps(configs: DataFrame, type_key: str = STEP_TAG) -> DataFrame:
    """Explode ``pre_steps`` into one row per job and step, labelled known, unknown or invalid."""
    items = json.as_array(json.parse_strict("pre_steps"))
    steps = configs.select(*JOB, posexplode(items).alias("step_no", "step"))
    steps_with_type = steps.withColumn(
        "step_type", if_blank(json.get_string_at_path("step", type_key), None)
    )
    is_known = col("step_type").isin(WATERMARK_STEP, PULL_STEP)
    return steps_with_type.withColumn(
        "label", first_match([(is_known, "known"), (~is_known, "unknown")], "invalid")
    )


def get_requested_tables(steps: DataFrame) -> DataFrame:
    """Return one row per job and ``table_name`` from the job's last non-empty pull step."""
    pull_steps = steps.filter(col("step_type") == PULL_STEP)
    pull_steps = pull_steps.select(
        *JOB,
        "step_no",
        json.names(json.get_variant_at_path("step", "tables")).alias("tables"),
    )
    last_pull = get_latest_versions(
        pull_steps.filter(size("tables") > 0), JOB, ["step_no"]
    )
    return last_pull.select(*JOB, explode("tables").alias("table_name"))


def pull_configs(steps: DataFrame, side_configs: DataFrame) -> DataFrame:
    """Look up each job's row in its requested side tables.

    Returns ``table_name``, the row as ``item``, and an ``outcome`` of found, no_row or no_table.
    """
    requested_tables = get_requested_tables(steps)
    join_keys = ["table_name", *JOB]
    joined = lookup_exact(
        requested_tables,
        side_configs.select(*join_keys, "item"),
        join_keys,
        found="_has_row",
    )
    existing_tables = side_configs.select("table_name").distinct()
    joined = lookup_exact(joined, existing_tables, ["table_name"], found="_has_table")
    outcome = first_match(
        [(col("_has_row"), "found"), (col("_has_table"), "no_row")], "no_table"
    )
    return joined.select(*JOB, "table_name", outcome.alias("outcome"), "item")


def build_default_handlers(
    ledger: DataFrame, side_configs: DataFrame
) -> dict[str, StepHandler]:
    """Build handlers for the built-in last-success watermark and side table lookup steps."""

    def handle_watermark(steps: DataFrame) -> DataFrame:
        watermarks = lookup_exact(
            steps.select(*JOB).distinct(), get_last_success_watermarks(ledger), JOB
        )
        result = struct(col("mark").alias("last_successful_start_time"))
        return watermarks.select(*JOB, result.alias("result"))

    def handle_config_pull(steps: DataFrame) -> DataFrame:
        # The collected list is bounded by the number of tables in the job's config row.
        entries = sort_array(collect_list(struct("table_name", "item")))
        config_rows = pull_configs(steps, side_configs)
        return config_rows.groupBy(*JOB).agg(map_from_entries(entries).alias("result"))

    return {WATERMARK_STEP: handle_watermark, PULL_STEP: handle_config_pull}


def compute_step_results(
    configs: DataFrame, handlers: Mapping[str, StepHandler]
) -> DataFrame:
    """Compute the ``pre_steps_result`` struct for each job.

    The struct contains ``job_param`` and one field per handler, named after its step type. A field
    is null, and therefore omitted from serialized JSON, unless the step is configured and returns
    a result. Steps without a handler are ignored.
    """
    steps = explode_steps(configs)
    results = configs.select(*JOB, "job_param")
    for step_type, handler in handlers.items():
        step_results = handler(steps.filter(col("step_type") == step_type))
        results = results.join(
            step_results.withColumnRenamed("result", step_type), JOB, "left"
        )
    return results.select(
        *JOB, struct("job_param", *handlers).alias("pre_steps_result")
    )


def apply_pre_steps(
    runs: DataFrame, configs: DataFrame, handlers: Mapping[str, StepHandler]
) -> DataFrame:
    """Join the output of :func:`compute_step_results` to runs; runs without a config get null.

    Results are materialized first so that Spark knows their size and can avoid shuffling the runs.
    """
    return lookup_exact(runs, materialize(compute_step_results(configs, handlers)), JOB)
