"""Near-duplicate detection for embeddings using cosine similarity and a pivot-permutation index.

Each vector's signature is the ordered list of its nearest pivots, and the vector is added to the
inverted lists of the first few. Two vectors in a list form a candidate pair if their signatures
share enough pivots. Candidates are verified by exact cosine similarity, so there are no false
positives, but matches can be missed: with the defaults, recall is over 95% for pairs at a
similarity of exactly 0.9, and close to 100% for more similar pairs.

Pairs are never materialized as rows. Each pair is counted only in the first list containing both
vectors, and tasks return just link counts and star edges. Identical vectors are indexed once, and
long lists are split into tiles (pairs of blocks). A pivot's core is the set of vectors within half
the threshold angle of it, all of which match each other. Links within large cores are counted
without pairwise comparison, so even a huge cluster of near-duplicates takes linear time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from tablesync.llm.components import Edges, assign_component_ids, contract_to_stars
from tablesync.llm.sampling import sample_by_hash
from tablesync.llm.vectors import as_matrix, is_finite, normalize_rows
from tablesync.operators.ordered import preceding_rows_window
from tablesync.sources.folders import materialize, materialize_measured

_NO_CORE = -1
# Prevents rounding errors from placing two vectors just below the threshold in the same core.
_CORE_MARGIN = 1e-9
_MAX_PRODUCTS_PER_BATCH = 2_000_000
_STRIP_ROWS = 512


@dataclass(frozen=True)
class PivotSettings:
    """Configuration for the pivot-permutation index.

    A vector's signature holds its ``described_by`` nearest pivots, and it is indexed under the
    first ``listed_under``. Candidate pairs must share at least ``min_shared`` pivots. Pivots are
    hash-sampled from the n distinct vectors, with a sample size of ``listed_under * sqrt(n)``
    capped by ``max_pivots`` and ``max_pivot_bytes``. The block size is twice the average list
    length, so only long lists are split, with a minimum of ``min_block_rows`` vectors and a cap of
    ``max_block_bytes``.
    """

    described_by: int = 16
    listed_under: int = 8
    min_shared: int = 3
    max_pivots: int = 32_768
    max_pivot_bytes: int = 64 * 2**20
    min_block_rows: int = 512
    max_block_bytes: int = 32 * 2**20

    def pivot_count(self, num_vectors: int, vector_bytes: int) -> int:
        target = math.ceil(self.listed_under * math.sqrt(num_vectors))
        return max(
            1, min(target, self.max_pivots, self.max_pivot_bytes // vector_bytes)
        )

    def block_rows(self, num_vectors: int, vector_bytes: int, pivots: int) -> int:
        target = max(self.min_block_rows, 2 * self.listed_under * num_vectors // pivots)
        return max(1, min(target, self.max_block_bytes // vector_bytes))


def _choose_pivots(sample_df: DataFrame, threshold: float) -> np.ndarray:
    """Select unit-length pivots from a sample, far enough apart that no vector can match two.

    Nearly identical pivots would be ranked by noise, separating the near-duplicates around them.
    """
    unit_vectors = normalize_rows(as_matrix(sample_df.toArrow()["vector"]))
    max_similarity = 2 * threshold**2 - 1
    num_selected = 0
    for candidate in unit_vectors:
        if (
            not num_selected
            or (unit_vectors[:num_selected] @ candidate).max() < max_similarity
        ):
            unit_vectors[num_selected] = candidate
            num_selected += 1
    return unit_vectors[:num_selected]


def _assign_pivots(
    batches: Iterable[pa.RecordBatch],
    pivots: Broadcast,
    described_by: int,
    threshold: float,
) -> Iterator[pa.RecordBatch]:
    """Append each vector's nearest ``pivots``, closest first, and the ``core`` it belongs to."""
    num_pivots, dim = pivots.value.shape
    k = min(described_by, num_pivots)
    step = max(1, _MAX_PRODUCTS_PER_BATCH // max(1, num_pivots))
    core_threshold = math.sqrt((1 + threshold) / 2) + _CORE_MARGIN
    for chunk in (
        batch.slice(i, step) for batch in batches for i in range(0, len(batch), step)
    ):
        cosines = (
            normalize_rows(as_matrix(chunk["vector"], dim))[:, :dim] @ pivots.value.T
        )
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        order = np.argsort(
            -np.take_along_axis(cosines, nearest, axis=1), axis=1, kind="stable"
        )
        nearest = np.take_along_axis(nearest, order, axis=1).astype(np.int32)
        core = np.where(cosines.max(axis=1) >= core_threshold, nearest[:, 0], _NO_CORE)
        signatures = pa.FixedSizeListArray.from_arrays(nearest.ravel(), k).cast(
            pa.list_(pa.int32())
        )
        yield chunk.append_column("pivots", signatures).append_column(
            "core", pa.array(core)
        )


def _assign_tiles(
    indexed_df: DataFrame, lists_per_vector: int, block_rows: int
) -> DataFrame:
    """Replicate each vector to its tiles, keyed by ``pivot`` and block ids ``low`` and ``high``.

    Each core gets dedicated blocks, which are never paired with each other.
    """
    postings_df = indexed_df.withColumn(
        "pivot", explode(F.slice("pivots", 1, lists_per_vector))
    )
    num_blocks = ceil(count("*") / block_rows).alias("blocks")
    layout_df = (
        postings_df.groupBy("pivot", "core")
        .agg(num_blocks)
        .withColumns(
            {
                "first": zeroifnull(
                    F.sum("blocks").over(preceding_rows_window(["pivot"], ["core"]))
                ),
                "total": F.sum("blocks").over(Window.partitionBy("pivot")),
            }
        )
    )
    first_block = col("first")
    num_skipped = when(col("core") != _NO_CORE, col("blocks")).otherwise(0)
    blocks_df = postings_df.join(materialize(layout_df), ["pivot", "core"]).filter(
        col("total") > num_skipped
    )
    blocks_df = blocks_df.withColumn(
        "block", first_block + pmod(col("digest")[0], "blocks")
    )
    blocks_df = blocks_df.withColumn(
        "nth", explode(sequence(lit(0), col("total") - num_skipped - 1))
    )
    other_block = col("nth") + when(col("nth") >= first_block, num_skipped).otherwise(0)
    tile_keys = [
        least("block", other_block).alias("low"),
        greatest("block", other_block).alias("high"),
    ]
    return blocks_df.select(
        "pivot", *tile_keys, "block", "node", "copies", "vector", "pivots"
    )


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each pair of left and right rows, ignoring negative entries."""
    unique_pivots, indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    inverted_index = np.zeros((len(unique_pivots), len(right)), np.uint8)
    inverted_index[indices[len(left) :], np.arange(len(right))[:, None]] = right >= 0
    return sum(inverted_index[column] for column in indices[: len(left)].T)


def _find_similar_pairs(
    tile: pa.Table, threshold: float, settings: PivotSettings
) -> Iterator[Edges]:
    """Yield a tile's matching row pairs in bounded chunks, skipping pairs in an earlier list."""
    pivot, low, high = (tile[name][0].as_py() for name in ("pivot", "low", "high"))
    pivots = pc.list_flatten(tile["pivots"]).to_numpy().reshape(len(tile), -1)
    list_ids = pivots[:, : settings.listed_under]
    earlier_lists = np.where(list_ids < pivot, list_ids, -1)
    min_shared = min(settings.min_shared, pivots.shape[1])
    unit_vectors = normalize_rows(as_matrix(tile["vector"]))

    def split_block(block: int) -> list[np.ndarray]:
        rows = np.flatnonzero(tile["block"].to_numpy() == block)
        return [rows[i : i + _STRIP_ROWS] for i in range(0, len(rows), _STRIP_ROWS)]

    intra_block_pairs = combinations_with_replacement(split_block(low), 2)
    for left, right in (
        intra_block_pairs
        if low == high
        else product(split_block(low), split_block(high))
    ):
        is_candidate = _count_shared_pivots(pivots[left], pivots[right]) >= min_shared
        is_candidate &= (
            _count_shared_pivots(earlier_lists[left], earlier_lists[right]) == 0
        )
        if left is right:
            is_candidate = np.triu(is_candidate, 1)
        row_mask = is_candidate.any(axis=1)
        col_mask = is_candidate.any(axis=0)
        left = left[row_mask]
        right = right[col_mask]
        is_candidate = is_candidate[np.ix_(row_mask, col_mask)]
        left_idx, right_idx = np.nonzero(
            is_candidate & (unit_vectors[left] @ unit_vectors[right].T >= threshold)
        )
        yield left[left_idx], right[right_idx]


def _cluster_tile(
    tile: pa.Table, threshold: float, settings: PivotSettings
) -> pa.Table:
    """Return each matched ``node`` in a tile with its star ``centre`` and ``links`` count."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    members = centres = np.zeros(0, np.int64)
    for src, dst in _find_similar_pairs(tile, threshold, settings):
        if len(src):
            np.add.at(
                link_counts,
                np.concatenate([src, dst]),
                copies[np.concatenate([dst, src])],
            )
            members, centres = contract_to_stars(
                np.concatenate([members, src]), np.concatenate([centres, dst])
            )
    return pa.table(
        {
            "node": nodes[members],
            "centre": nodes[centres],
            "links": link_counts[members],
        }
    )


def _build_similarity_edges(
    nodes_df: DataFrame,
    pivots: np.ndarray,
    block_rows: int,
    threshold: float,
    settings: PivotSettings,
) -> DataFrame:
    """Build (``node``, ``centre``) edges with partial ``links`` counts to be summed per node."""
    broadcast_pivots = nodes_df.sparkSession.sparkContext.broadcast(pivots)
    assign_pivots = partial(
        _assign_pivots,
        pivots=broadcast_pivots,
        described_by=settings.described_by,
        threshold=threshold,
    )
    vectors_df = nodes_df.drop("first_id")
    schema = ", ".join(f"{name} {dtype}" for name, dtype in vectors_df.dtypes)
    indexed_df = materialize(
        vectors_df.mapInArrow(assign_pivots, f"{schema}, pivots array<int>, core int")
    )

    # At most one row per pivot. Vectors in small cores go through the normal pairwise comparison.
    cores_df = indexed_df.filter(col("core") != _NO_CORE).groupBy("core")
    cores_df = cores_df.agg(
        count("*").alias("n"),
        F.sum("copies").alias("all"),
        F.min("node").alias("centre"),
    )
    cores_df = broadcast(materialize(cores_df.filter(col("n") > block_rows)))
    core_edges_df = indexed_df.join(cores_df, "core").select(
        "node", "centre", col("all") - col("copies")
    )
    large_core_id = when(isnotnull("centre"), col("core")).otherwise(_NO_CORE)
    tagged_df = indexed_df.join(cores_df, "core", "left").withColumn(
        "core", large_core_id
    )
    tiles_df = _assign_tiles(tagged_df, settings.listed_under, block_rows)
    tile_edges_df = tiles_df.groupBy("pivot", "low", "high").applyInArrow(
        lambda tile: _cluster_tile(tile, threshold, settings),
        "node long, centre long, links long",
    )
    return materialize(tile_edges_df.union(core_edges_df))


def cluster_embeddings(
    embeddings_df: DataFrame,
    threshold: float = 0.9,
    settings: PivotSettings = PivotSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns one row per vector with its id, ``n_links`` and ``component_id``, the minimum id in its
    component.

    Two vectors are linked if their cosine similarity, computed in double precision, is at least
    ``threshold``. Shorter vectors are zero-padded. Vectors that are null, empty or all zeros, or
    contain a null or non-finite element, are never linked. Duplicate rows link to each other. A
    null id is never used as the ``component_id`` of a component that has a non-null id. Empty input
    produces empty output, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    vector = col("vector")
    is_valid = is_finite(vector) & exists(vector, lambda x: x != 0)
    digest = array(xxhash64(vector), xxhash64(size(vector), vector))
    vectors_df = embeddings_df.select(
        col(id_col).alias("id"), col(vector_col).alias("vector")
    )
    distinct_df = vectors_df.filter(is_valid).groupBy("vector")
    distinct_df = distinct_df.agg(
        count("*").alias("copies"), F.min("id").alias("first_id")
    )
    nodes_df, num_vectors, max_dim = materialize_measured(
        distinct_df.withColumns(
            {"digest": digest, "node": monotonically_increasing_id()}
        ),
        count("*"),
        F.max(size(vector)),
    )
    vector_bytes = 8 * (max_dim or 1)
    sample_size = settings.pivot_count(num_vectors, vector_bytes)
    pivots = _choose_pivots(
        sample_by_hash(nodes_df, col("digest")[0], sample_size, num_vectors), threshold
    )
    block_rows = settings.block_rows(num_vectors, vector_bytes, sample_size)

    edges_df = _build_similarity_edges(
        nodes_df, pivots, block_rows, threshold, settings
    )
    components_df = assign_component_ids(
        nodes_df.drop("vector"), edges_df.select("node", "centre")
    )
    link_counts_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = (zeroifnull("links") + col("copies") - 1).alias("n_links")
    clusters_df = components_df.join(link_counts_df, "node", "left").select(
        "digest", n_links, "component_id"
    )
    return (
        vectors_df.select("id", when(is_valid, digest).alias("digest"))
        .join(clusters_df, "digest", "left")
        .select(
            col("id").alias(id_col),
            zeroifnull("n_links").alias("n_links"),
            coalesce("component_id", "id").alias("component_id"),
        )
    )
