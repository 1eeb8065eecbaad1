"""Exact top-k search by inner product, pruned with segment statistics at several resolutions.

When two vectors are split into segments of l components, their squared distance is at least the
sum, over the segments, of l * ((difference of means)^2 + (difference of standard deviations)^2).
As the norms are known, this bounds the inner product from above by the sum of l * (product of
means + product of standard deviations). Finer segments give tighter bounds. Each resolution prunes
the pairs that cannot reach their query's current k-th best score, and the rest are scored exactly.

Queries and candidates are both partitioned into blocks of bounded size, and a task searches one
candidate block for one query block. Nothing is broadcast, so both sides may be of any size.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from tablesync.llm.vectors import as_matrix, is_finite, longest
from tablesync.session import run_concurrently
from tablesync.sources.folders import materialize_measured

_INT64_INFO = np.iinfo(np.int64)
# Integer sums below this limit are exact in double precision.
_DOUBLE_EXACT_LIMIT = 2.0**52
_ROUNDING_TOLERANCE = 1e-9
# If more than this fraction of pairs remains, a dense matrix product is cheaper than indexing them.
_DENSITY_THRESHOLD = 0.03
_QUERIES_AT_ONCE = 256
_CANDIDATES_AT_ONCE = 2048
_COMPONENTS_AT_ONCE = 500_000
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(["query", "query_id", "id", "score"], pa.int64())
)


class _VectorBlock(NamedTuple):
    """Quantized vectors, with their norms and their segment statistics from coarse to fine."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    levels: list[np.ndarray]

    def part(self, start: int, count: int) -> _VectorBlock:
        rows = slice(start, start + count)
        return _VectorBlock(
            *(field[rows] for field in self[:3]), [level[rows] for level in self.levels]
        )


def segment_statistics(values: np.ndarray, length: int) -> np.ndarray:
    """Return each row's segment means and standard deviations, scaled to bound inner products."""
    padded = np.pad(values, [(0, 0), (0, -values.shape[1] % length)])
    segments = padded.reshape(len(values), -1, length)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(length)


def _build_block(table: pa.Table, width: int, scale: float) -> _VectorBlock:
    values = np.floor(as_matrix(table["vector"], width) * scale)
    lengths = [
        2 * 4**n
        for n in reversed(range(max(1, (values.shape[1].bit_length() - 1) // 2)))
    ]
    levels = [segment_statistics(values, length) for length in lengths]
    return _VectorBlock(
        table["id"].to_numpy(), values, np.linalg.norm(values, axis=1), levels
    )


def _pairwise_inner_products(
    left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compute the row-wise inner products of ``left[a]`` and ``right[b]``."""
    chunk_size = max(1, _COMPONENTS_AT_ONCE // left.shape[1])
    products = np.empty(len(a))
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(a), chunk_size)
    ):
        products[chunk] = np.einsum("ij,ij->i", left[a[chunk]], right[b[chunk]])
    return products


def _exact_scores(
    queries: _VectorBlock, candidates: _VectorBlock, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    fits_double = queries.norms[a] * candidates.norms[b] < _DOUBLE_EXACT_LIMIT
    scores = np.zeros(len(a), np.int64)
    scores[fits_double] = _pairwise_inner_products(
        queries.values, candidates.values, a[fits_double], b[fits_double]
    )
    for pair in np.flatnonzero(~fits_double):
        terms = zip(queries.values[a[pair]], candidates.values[b[pair]])
        scores[pair] = min(
            max(sum(int(x) * int(y) for x, y in terms), -_INT64_INFO.max),
            _INT64_INFO.max,
        )
    return scores


def _prune_candidates(
    queries: _VectorBlock, candidates: _VectorBlock, min_scores: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the index pairs whose upper bounds reach ``min_scores`` at every resolution."""
    active = queries.ids[:, None] != candidates.ids
    thresholds = min_scores[:, None] - _ROUNDING_TOLERANCE * np.outer(
        queries.norms, candidates.norms
    )
    for left, right in zip(queries.levels, candidates.levels):
        if active.mean() > _DENSITY_THRESHOLD:
            active &= ~(left @ right.T < thresholds)
        else:
            a, b = np.nonzero(active)
            active[a, b] = ~(
                _pairwise_inner_products(left, right, a, b) < thresholds[a, b]
            )
    return np.nonzero(active)


def _find_top_k(queries: _VectorBlock, candidates: _VectorBlock, k: int) -> np.ndarray:
    """Return each query's top k matches as (query index, candidate id, score) rows."""
    top_k = np.zeros((0, 3), np.int64)
    min_scores = np.full(len(queries.ids), -np.inf)
    offset = 0
    while offset < len(candidates.ids):
        # Batches start small, because nothing can be pruned until a query has k scores.
        batch = candidates.part(offset, min(max(offset, 2 * k), _CANDIDATES_AT_ONCE))
        offset += len(batch.ids)
        a, b = _prune_candidates(queries, batch, min_scores)
        matches = np.column_stack(
            [a, batch.ids[b], _exact_scores(queries, batch, a, b)]
        )
        top_k = np.vstack([top_k, matches[matches[:, 2] >= min_scores[a]]])
        top_k = top_k[np.lexsort((top_k[:, 1], -top_k[:, 2], top_k[:, 0]))]
        rank = np.arange(len(top_k)) - np.searchsorted(top_k[:, 0], top_k[:, 0])
        min_scores[top_k[rank == k - 1, 0]] = top_k[rank == k - 1, 2]
        top_k = top_k[rank < k]
    return top_k


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, scale: float
) -> pa.Table:
    results = [_MATCH_SCHEMA.empty_table()]
    if len(queries) and len(candidates):
        width = max(longest(queries["vector"]), longest(candidates["vector"]))
        query_keys = queries["serial"].to_numpy()
        # Overflow is safe to ignore: a bound that overflows prunes nothing.
        with np.errstate(over="ignore", invalid="ignore"):
            query_block = _build_block(queries, width, scale)
            candidate_block = _build_block(candidates.sort_by("id"), width, scale)
            for start in range(0, len(queries), _QUERIES_AT_ONCE):
                query_idx, ids, scores = _find_top_k(
                    query_block.part(start, _QUERIES_AT_ONCE), candidate_block, k
                ).T
                columns = [
                    query_keys[start + query_idx],
                    query_block.ids[start + query_idx],
                    ids,
                    scores,
                ]
                results.append(pa.table(columns, schema=_MATCH_SCHEMA))
    return pa.concat_tables(results)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: float = 1024,
    block_bytes: int = 16 * 2**20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top k candidates: ``query_id``, 1-based ``rank``, the id and ``score``.

    Each component x is quantized to ``floor(scale * x)``, and the score is the exact inner product,
    clamped to the bigint range. Ties go to the smaller id, and candidates with the query's own id
    are skipped. Shorter vectors are zero-padded. Duplicate rows are separate queries and separate
    candidates. A row is dropped if its id or vector is null, or a component is null or not finite
    when scaled. ``block_bytes`` bounds the size of each side's vectors in a task. The result is
    empty if either input is empty. Other columns are ignored.
    """
    spark = queries.sparkSession

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        vectors = df.select(
            col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
        )
        scaled = transform("vector", lambda component: component.cast("double") * scale)
        return vectors.filter(isnotnull("id") & is_finite(scaled))

    size_expr = F.sum(size("vector") + 1)
    valid_candidates = select_valid_vectors(candidates)
    keyed_queries = select_valid_vectors(queries).withColumn(
        "serial", monotonically_increasing_id()
    )
    (valid_queries, query_size), (candidate_size,) = run_concurrently(
        spark,
        lambda: materialize_measured(keyed_queries, size_expr),
        valid_candidates.agg(size_expr).first,
    )
    grid_rows, grid_cols = (
        math.ceil(8 * (n or 1) / block_bytes) for n in (query_size, candidate_size)
    )
    num_blocks = {
        "row": grid_rows,
        "column": max(grid_cols, spark.sparkContext.defaultParallelism // grid_rows),
    }

    def group_by_tile(
        df: DataFrame, partition_axis: str, row_hash: Column, replica_axis: str
    ) -> GroupedData:
        assigned = df.withColumn(
            partition_axis, pmod(row_hash, lit(num_blocks[partition_axis])).cast("int")
        )
        replica_index = explode(sequence(lit(0), lit(num_blocks[replica_axis] - 1)))
        return assigned.withColumn(replica_axis, replica_index).groupBy("row", "column")

    tiles = group_by_tile(valid_queries, "row", xxhash64("serial"), "column")
    tiles = tiles.cogroup(
        group_by_tile(valid_candidates, "column", xxhash64("id", "vector"), "row")
    )
    matches = tiles.applyInArrow(
        lambda left, right: _search_tile(left, right, k, scale),
        ", ".join(f"{name} long" for name in _MATCH_SCHEMA.names),
    )
    rank = row_number().over(Window.partitionBy("query").orderBy(desc("score"), "id"))
    top_k = matches.withColumn("rank", rank).filter(col("rank") <= k)
    return top_k.select("query_id", "rank", col("id").alias(id_col), "score")
