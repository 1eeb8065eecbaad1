"""Approximate aggregations using fixed-size sketches, in a single pass with minimal shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from tablesync.functions.times import to_utc_date
from tablesync.functions.values import fast_hash
from tablesync.operators.reconcile import union_sides, total
from tablesync.operators.sides import AlignedTables

# Merge sketches in 2**6 shards so that no single task receives every partial sketch.
_SHARD_BITS = 6
# Each shard's theta sketch keeps 2**12 entries.
_THETA_BITS = 12
# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_HLL_BITS = 14
# The quantile rank error is at most 1 / accuracy of a group's row count.
_QUANTILE_ACCURACY = 1000


def _task_shard() -> Column:
    return spark_partition_id().bitwiseAND(2**_SHARD_BITS - 1).alias("_shard")


def estimate_drift(a: DataFrame, b: DataFrame) -> DataFrame:
    """Estimate the number of distinct rows only in A, only in B and in both.

    Both sketches sample rows by the same hash, so identical tables have a drift of exactly 0.
    """
    aligned = AlignedTables.of(a, b)
    combined = union_sides(aligned.a, aligned.b)
    hashed = combined.select(
        fast_hash(combined, aligned.values).alias("row"), "count_a", "count_b"
    )
    hashes_by_side = {
        side: when(col(f"count_{side}") == 1, col("row")) for side in "ab"
    }
    sketches = hashed.groupBy(shiftrightunsigned("row", 64 - _SHARD_BITS)).agg(
        *[
            theta_sketch_agg(hashes, _THETA_BITS).alias(side)
            for side, hashes in hashes_by_side.items()
        ]
    )
    subsets = {
        "only_a": theta_difference("a", "b"),
        "only_b": theta_difference("b", "a"),
        "both": theta_intersection("a", "b"),
    }
    estimates = sketches.agg(
        *[
            total(theta_sketch_estimate(subset)).alias(name)
            for name, subset in subsets.items()
        ]
    )
    return estimates.unpivot([], None, "side", "estimated_rows")


def estimate_distinct_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate the cardinality of each column and of the key, which is labeled ``(key)``."""
    hashes = {name: when(isnotnull(name), fast_hash(df, [name])) for name in df.columns}
    hashes["(key)"] = fast_hash(df, keys)
    sketches = array(*[hll_sketch_agg(hashed, _HLL_BITS) for hashed in hashes.values()])
    shards = df.groupBy(_task_shard()).agg(
        sketches.alias("sketches"), count("*").alias("rows")
    )

    def build_estimate_struct(position: int, name: str) -> Column:
        merged = hll_union_agg(col("sketches")[position])
        return struct(lit(name), total("rows"), hll_sketch_estimate(merged))

    estimates = shards.agg(
        array(*starmap(build_estimate_struct, enumerate(hashes))).alias("lines")
    )
    return estimates.select(
        inline("lines").alias("column_name", "total_rows", "distinct_estimate")
    )


def estimate_duration_percentiles(
    reports: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate duration percentiles per function and UTC day, with the exact count and maximum."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("duration_ms", quantiles, _QUANTILE_ACCURACY)
    return reports.groupBy("log_group", to_utc_date("ts").alias("day")).agg(
        count("*").alias("invocations"),
        F.max("duration_ms").alias("max_ms"),
        *[
            estimates[i].alias(f"p{percentile}_ms")
            for i, percentile in enumerate(percentiles)
        ],
    )


def find_frequent_values(
    df: DataFrame, column: str, min_support: float = 0.002
) -> DataFrame:
    """Find the values that occur in at least a ``min_support`` fraction of the non-null rows.

    Returns each value with its count ``estimate`` and the exact ``total`` of non-null rows.
    Values below half of ``min_support`` are never returned: the sketch is sized to keep its error
    below a quarter of ``min_support``, and the cutoff is midway, at 75% of ``min_support``.
    """
    k = math.ceil(2 / min_support)
    max_tracked = math.ceil(16 / min_support)
    sketch = call_function("approx_top_k_accumulate", col(column), lit(max_tracked))
    shards = df.filter(isnotnull(column)).groupBy(_task_shard())
    shards = shards.agg(sketch.alias("sketch"), count("*").alias("rows"))
    merged = call_function("approx_top_k_combine", col("sketch"), lit(max_tracked))
    top_k = call_function("approx_top_k_estimate", merged, lit(k))
    # Group by a constant so that empty input, which has no sketches to combine, returns no rows.
    aggregated = shards.groupBy(lit(True)).agg(
        top_k.alias("top"), F.sum("rows").alias("total")
    )
    candidates = aggregated.select(inline("top").alias(column, "estimate"), "total")
    return candidates.filter(col("estimate") >= 0.75 * min_support * col("total"))
