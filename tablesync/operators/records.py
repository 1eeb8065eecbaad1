"""Generic row-level operators: timestamping, validation, routing, expiry and schema mapping."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, unix_seconds
from pyspark.sql.types import StructType

from tablesync.functions.times import to_epoch_seconds, timestamp_literal, format_utc
from tablesync.functions.values import first_match, if_blank, is_blank, is_true


def expiry_after(timestamp: Column, ttl: timedelta) -> Column:
    """Return the expiry time, ``timestamp`` plus ``ttl``, in epoch seconds."""
    return unix_seconds(timestamp) + ttl // timedelta(seconds=1)


def add_timestamps(
    df: DataFrame,
    time_column: str,
    now: datetime,
    precision: str = "seconds",
    ttl: timedelta | None = None,
    expiry_column: str = "delete_at",
) -> DataFrame:
    """Fill missing timestamps with ``now`` as a UTC string, and add an expiry if ``ttl`` is set."""
    timestamp = format_utc(timestamp_literal(now), precision)
    if time_column in df.columns:
        timestamp = if_blank(time_column, timestamp)
    timestamped = df.withColumn(time_column, timestamp)
    return (
        timestamped
        if ttl is None
        else timestamped.withColumn(
            expiry_column, expiry_after(timestamp_literal(now), ttl)
        )
    )


def is_expired(expiry_column: str, now: datetime) -> Column:
    """Check whether the expiry (epoch seconds) is before ``now``. Null and 0 never expire."""
    return is_true(
        (col(expiry_column) != 0) & (col(expiry_column) < to_epoch_seconds(now))
    )


def drop_expired_rows(df: DataFrame, expiry_column: str, now: datetime) -> DataFrame:
    """Return the rows that have not expired."""
    return df.filter(~is_expired(expiry_column, now))


def validate_required(
    df: DataFrame, columns: Sequence[str], failed_column: str = "failed_field"
) -> DataFrame:
    """Add the name of the first required column that is missing, null or ''; null if all pass."""

    def is_missing(name: str) -> Column:
        return is_blank(col(name).cast("string")) if name in df.columns else lit(True)

    first_missing = first_match((is_missing(name), name) for name in columns)
    return df.withColumn(failed_column, first_missing.cast("string"))


def route_rows(
    df: DataFrame, on: str, rules: Sequence[tuple[str, str]], default: str
) -> DataFrame:
    """Add ``route`` from the first ``(value, route)`` rule matching ``on``, else ``default``."""
    cases = [(col(on) == value, route) for value, route in rules]
    return df.withColumn("route", first_match(cases, default))


def map_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Map and cast source columns to the target schema by position."""
    if len(df.columns) != len(schema):
        raise ValueError(
            f"the source has {len(df.columns)} columns, the target {len(schema)}"
        )
    return _select_and_cast(df, range(len(schema)), schema)


def map_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Map and cast source columns to the target schema by name, ignoring case and order."""
    positions = []
    for field in schema:
        matches = [
            i for i, name in enumerate(df.columns) if name.lower() == field.name.lower()
        ]
        if len(matches) != 1:
            raise ValueError(
                f"source column {field.name!r} is {'ambiguous' if matches else 'missing'}"
            )
        positions += matches
    return _select_and_cast(df, positions, schema)


def _select_and_cast(
    df: DataFrame, positions: Sequence[int], schema: StructType
) -> DataFrame:
    positional_df = df.toDF(*[f"_{position}" for position in range(len(df.columns))])
    return positional_df.select(
        *[
            col(f"_{i}").cast(field.dataType).alias(field.name)
            for i, field in zip(positions, schema)
        ]
    )
