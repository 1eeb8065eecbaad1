"""Mitigate data skew by detecting hot keys and distributing their rows across tasks.

Adaptive query execution never splits a hot key in a window or a full outer join, and in other joins
only once its compressed size exceeds a threshold. These operators use a small sample to find hot
keys and their split points. The sample only affects partitioning: every row is processed, and
results do not depend on which rows are sampled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tablesync.functions.values import fast_hash, named, quote_identifier
from tablesync.operators.joins import join_null_safe
from tablesync.session import get_shuffle_partitions
from tablesync.sources.folders import materialize_measured

# Approximate minimum number of rows per slice when splitting a hot key.
SLICE_ROWS_SETTING = "spark.tablesync.sliceRows"
DEFAULT_SLICE_ROWS = 10_000

SLICE_COLUMN = "_slice"
HOT_KEY_COLUMN = "_hot"
COPY_INDEX_COLUMN = "_copy_no"

_MAX_SAMPLE_ROWS = 65_535
_MERGING_TASKS = 32
_LONG_MIN = -(2**63)


def _get_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def _get_sample_limit(spark: SparkSession) -> int:
    """Return the maximum sample size: about eight rows per shuffle partition, up to a fixed cap."""
    return min(8 * get_shuffle_partitions(spark) - 1, _MAX_SAMPLE_ROWS)


def _sample(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Take a bottom-k sample of ``columns`` by row hash: uniform, bounded and stable on retry."""
    spark = df.sparkSession
    hashed = df.select(*columns, fast_hash(df).alias("_ticket"))
    sampled = hashed.filter(
        col("_ticket") <= _LONG_MIN + (2**64 - 1) // _get_slice_rows(spark)
    )
    if get_shuffle_partitions(spark) > _MERGING_TASKS:
        # With many partitions, merge the lowest hashes in two stages rather than in a single task.
        sampled = sampled.repartition(_MERGING_TASKS, "_ticket")
    return (
        sampled.orderBy("_ticket", *columns)
        .limit(_get_sample_limit(spark))
        .drop("_ticket")
    )


def compute_split_points(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return one row per hot key, with its sorted split points in ``_cuts``."""
    positions = df.select(*keys, *order_by)
    split_points = sort_array(collect_list(struct(*order_by))).alias("_cuts")
    return (
        _sample(positions, positions.columns)
        .groupBy(*keys)
        .agg(split_points)
        .filter(size("_cuts") > 1)
    )


def with_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], split_points: DataFrame
) -> DataFrame:
    """Number each key's consecutive slices in ``_slice`` and flag hot keys in ``_hot``.

    ``split_points`` comes from :func:`compute_split_points`, so it is bounded and safe to
    broadcast. The slice is found by binary search, unrolled into one projection per bit to stay
    within whole-stage codegen.
    """
    sliced = join_null_safe(df, broadcast(split_points), keys, "left").withColumn(
        SLICE_COLUMN, lit(0)
    )
    sort_key = struct(*order_by)
    for bit in reversed(range(_get_sample_limit(df.sparkSession).bit_length())):
        candidate = col(SLICE_COLUMN) + 2**bit
        reached_split = try_element_at("_cuts", candidate) <= sort_key
        sliced = sliced.withColumn(
            SLICE_COLUMN, when(reached_split, candidate).otherwise(col(SLICE_COLUMN))
        )
    return sliced.withColumn(HOT_KEY_COLUMN, isnotnull("_cuts")).drop("_cuts")


def salted_join(
    join_fn: Callable[..., DataFrame],
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    **options,
) -> DataFrame:
    """Apply a join from ``operators.joins``, salting the hot keys of ``df`` to reduce skew.

    ``lookup_df`` must have one row per key. The key columns of ``df`` are scanned once, eagerly; if
    there are no hot keys, the join runs unsalted. Otherwise the salt is derived from row content
    and source partition ID, which also distributes identical rows and is stable on retry.
    """
    spark = df.sparkSession
    sampled = df.select(*map(named, keys)).sample(1 / _get_slice_rows(spark), seed=0)
    hot_keys = (
        sampled.groupBy(*map(named, keys))
        .agg(count("*").alias("_hits"))
        .filter("_hits > 1")
    )
    hot_keys = hot_keys.orderBy(desc("_hits")).limit(_get_sample_limit(spark))
    if hot_keys.isEmpty():
        return join_fn(df, lookup_df, keys, **options)

    hot_keys, total_hits = materialize_measured(hot_keys, F.sum("_hits"))
    salts_per_hit = min(1, _get_sample_limit(spark) / (total_hits or 1))
    num_salts = coalesce(ceil(col("_hits") * salts_per_hit), lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_hits = join_null_safe(side, broadcast(hot_keys), keys, "left")
        return with_hits.select(*map(named, side.columns), salt.alias("_salt"))

    salt_hash = xxhash64(fast_hash(df), spark_partition_id())
    left = with_salt(df, when(num_salts > 1, pmod(salt_hash, num_salts)).otherwise(0))
    right = with_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return join_fn(left, right, [*keys, "_salt"], **options).drop("_salt")


def salted_full_join(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a null-safe full outer join of two deduplicated tables, salting hot keys.

    Each hot key uses a 2D salt grid: each row of ``a`` is replicated across one grid row and each
    row of ``b`` across one grid column, so every pair joins exactly once. Other keys use one cell.
    """
    sampled = _sample(a, keys).withColumn("_in_a", lit(True))
    sampled = sampled.unionByName(_sample(b, keys).withColumn("_in_a", lit(False)))
    grid_sizes = sampled.groupBy(*keys).agg(
        count_if("_in_a").alias("_hits_a"), count_if(~col("_in_a")).alias("_hits_b")
    )
    grid_sizes = broadcast(grid_sizes.filter(greatest("_hits_a", "_hits_b") > 1))

    def with_grid_salts(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_salts, num_other_salts = (
            greatest(f"_hits_{side}", lit(1)) for side in (this_side, other_side)
        )
        return join_null_safe(df, grid_sizes, keys, "left").select(
            *df.columns,
            pmod(fast_hash(df), num_salts).alias(f"_salt_{this_side}"),
            explode(sequence(lit(0), num_other_salts - 1)).alias(f"_salt_{other_side}"),
            (num_other_salts > 1).alias(f"_copied_{this_side}"),
        )

    salt_columns = ["_salt_a", "_salt_b"]
    joined = join_null_safe(
        with_grid_salts(a, "a", "b"),
        with_grid_salts(b, "b", "a"),
        [*keys, *salt_columns],
        "full",
    )
    # A replicated row always matches in at least one cell, so drop its unmatched copies.
    is_matched = isnotnull("_copied_a") & isnotnull("_copied_b")
    filtered = joined.filter(is_matched | ~coalesce("_copied_a", "_copied_b"))
    return filtered.drop(*salt_columns, "_copied_a", "_copied_b")


def repeat_rows(
    df: DataFrame, count_column: str, max_copies: float = math.inf
) -> DataFrame:
    """Replicate each row by its positive ``count_column`` value, indexed from 0 in ``_copy_no``.

    Rows with few copies are exploded without a shuffle. The rest are split into a few index ranges
    per task and shuffled, so billions of copies of one row are generated in parallel. Each range is
    expanded in nested steps of bounded length. The partition count is explicit to stop Spark from
    coalescing the tiny partitions. A known upper bound, ``max_copies``, can avoid the scan for rows
    with large counts.
    """
    slice_rows = _get_slice_rows(df.sparkSession)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    columns = [quote_identifier(name) for name in df.columns if name != count_column]

    def split_ranges(ranges_df: DataFrame, stride: str) -> DataFrame:
        start_expr = f"explode(sequence({COPY_INDEX_COLUMN}, _last, {stride})) AS {COPY_INDEX_COLUMN}"
        end_expr = f"least({COPY_INDEX_COLUMN} + {stride} - 1, _last) AS _last"
        return ranges_df.selectExpr(*columns, "_last", start_expr).selectExpr(
            *columns, COPY_INDEX_COLUMN, end_expr
        )

    ranges = df.selectExpr(
        *columns, f"0L AS {COPY_INDEX_COLUMN}", f"{count_column} - 1L AS _last"
    )
    if max_copies <= slice_rows:
        return split_ranges(ranges, "1L").drop("_last")
    chunks = split_ranges(
        ranges.filter(f"_last >= {slice_rows}"),
        f"greatest({slice_rows}, _last div {8 * num_partitions})",
    )
    distributed = chunks.repartition(
        num_partitions, fast_hash(chunks), spark_partition_id()
    )
    for bits in (48, 32, 16, 0):
        # Whole-stage codegen buffers all output of an input row, so end the codegen stage each step.
        distributed = split_ranges(distributed, f"{2**bits}L").coalesce(num_partitions)
    return (
        split_ranges(ranges.filter(f"_last < {slice_rows}"), "1L")
        .union(distributed)
        .drop("_last")
    )
