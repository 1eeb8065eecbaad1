"""Equi-joins that tolerate skewed join keys.

All joins use null-safe equality. This makes Spark reshuffle both sides, even directly after an
aggregation on the same keys, giving the plan shape that adaptive query execution (AQE) needs to
split skewed partitions. The exception is an input that was itself just joined this way on the same
keys; materialize it first. No broadcast hints are used: Spark broadcasts based on size alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tablesync.functions.values import all_of, is_true, named


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping one copy of the join key columns."""
    right_aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    join_condition = all_of(
        named(key).eqNullSafe(named(alias)) for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), join_condition, how)
    if how == "full":
        coalesced_keys = {
            key: coalesce(named(key), alias) for key, alias in right_aliases.items()
        }
        joined = joined.withColumns(coalesced_keys)
    return joined.drop(*right_aliases.values())


def lookup_exact(
    requests: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    found: str | None = None,
    how: str = "left",
) -> DataFrame:
    """Join requests to a lookup table that has one row per key. Null keys never match.

    ``found`` names a boolean match column to add. ``how="inner"`` drops unmatched requests.
    """
    table = table.filter(all_of(named(key).isNotNull() for key in keys))
    if found is None:
        return join_null_safe(requests, table, keys, how)
    joined = join_null_safe(requests, table.withColumn(found, lit(True)), keys, how)
    return joined.withColumn(found, is_true(found))


def with_keys(df: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``wanted`` (left semi join)."""
    return join_null_safe(
        df, wanted.select(*map(named, keys)).distinct(), keys, "left_semi"
    )


def without_keys(df: DataFrame, unwanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``unwanted`` (left anti join)."""
    return join_null_safe(
        df, unwanted.select(*map(named, keys)).distinct(), keys, "left_anti"
    )
