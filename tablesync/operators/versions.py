"""Deduplication, upserts and history for tables with multiple versions per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, max_by, min_by, struct

from tablesync.functions.values import all_of, quote_identifier
from tablesync.operators.joins import join_null_safe, with_keys, without_keys
from tablesync.operators.ordered import with_preceding_aggregates, with_previous_row
from tablesync.operators.skew import salted_join
from tablesync.sources.folders import materialize


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_struct = struct(
        *[quote_identifier(name) for name in df.columns if name not in keys]
    )
    deduplicated = df.groupBy(*keys).agg(
        agg_func(value_struct, struct(*order_by)).alias("_row")
    )
    return deduplicated.selectExpr(
        *[
            name if name in keys else f"_row.{quote_identifier(name)}"
            for name in df.columns
        ]
    )


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key. Nulls sort lowest.

    This is an aggregation, so each task shuffles one row per key however many versions it reads.
    All columns of ``df`` are retained; select the required ones first.
    """
    return _deduplicate_by_key(df, keys, order_by, max_by)


def get_earliest_versions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each key."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def get_key_history(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Return all versions of the keys in ``keys_df``, optionally filtered by ``condition``."""
    filtered = df if condition is None else df.filter(condition)
    return salted_join(with_keys, filtered, keys_df.select(*keys).distinct(), keys)


def upsert_items(
    current: DataFrame, updates: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Upsert each key's latest update, replacing all its current rows. Fields are not merged."""
    latest = get_latest_versions(updates, keys, order_by)
    unchanged = salted_join(without_keys, current, latest.select(*keys), keys)
    return unchanged.unionByName(latest, allowMissingColumns=True)


def merge_newer(
    current: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    tie_breakers: Sequence[str],
) -> DataFrame:
    """Upsert like :func:`upsert_items`, but skip keys that have a strictly newer current row."""
    latest = get_latest_versions(updates, keys, [timestamp_col, *tie_breakers])
    update_times = latest.select(*keys, struct(timestamp_col).alias("_offered"))
    matched = salted_join(
        join_null_safe,
        current.select(*keys, timestamp_col),
        update_times,
        keys,
        how="inner",
    )
    stale_updates = matched.filter(struct(timestamp_col) > col("_offered"))
    upserts = materialize(without_keys(latest, stale_updates, keys))
    unchanged = salted_join(without_keys, current, upserts.select(*keys), keys)
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def build_validity_periods(
    changes: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Build SCD Type 2 versions from changes, given at most one change per key and timestamp.

    Changes that repeat the previous values are dropped. Each version spans ``valid_from`` to
    ``valid_to``, which is null for the latest version.
    """
    previous = struct(timestamp_col, *value_cols)
    ordered = with_preceding_aggregates(
        changes,
        keys,
        [timestamp_col],
        sums={"_countdown": lit(-1)},
        maxima={"previous": previous},
    )
    is_unchanged = all_of(
        col(name).eqNullSafe(col("previous")[name]) for name in value_cols
    )
    versions = materialize(
        ordered.filter(isnull("previous") | ~is_unchanged).drop("previous")
    )
    with_next_version = with_previous_row(
        versions, keys, ["_countdown"], [timestamp_col]
    )
    validity_cols = [
        col(timestamp_col).alias("valid_from"),
        col("previous")[timestamp_col].alias("valid_to"),
    ]
    return with_next_version.select(*keys, *validity_cols, *value_cols)
