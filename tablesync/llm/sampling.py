"""Bounded-size sampling for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

_OVERSAMPLE_ROWS = 100


def sample_by_hash(
    df: DataFrame, row_hash: Column, sample_size: int, total_rows: int
) -> DataFrame:
    """Return the ``sample_size`` of ``total_rows`` rows with the lowest 64-bit hash, in hash order.

    A pre-filter keeps only about twice the sample size, which bounds the input to the final top-k
    task regardless of the number of partitions.
    """
    fraction = min(1.0, (2 * sample_size + _OVERSAMPLE_ROWS) / max(1, total_rows))
    return (
        df.filter(row_hash <= (2 * fraction - 1) * 2.0**63)
        .orderBy(row_hash)
        .limit(sample_size)
    )
