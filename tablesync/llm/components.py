"""Connected components of an undirected graph, using iterative star contraction.

In each iteration, every task contracts its local edges into stars. When stars from different tasks
share a node, their centres are connected in a smaller graph for the next iteration. Centres are
chosen by a reseeded hash each time, so even a long chain shrinks geometrically. A task emits a node
at most once per ``EDGE_BUFFER_SIZE`` edges, so high-degree nodes do not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, min_by

from tablesync.llm.batches import mix64
from tablesync.sources.folders import materialize_measured

# Number of edges a task buffers before contracting them.
EDGE_BUFFER_SIZE = 500_000

Edges = tuple[np.ndarray, np.ndarray]


def contract_to_stars(src: np.ndarray, dst: np.ndarray, seed: int = 0) -> Edges:
    """Return the distinct nodes in the edges and the centre of each node's connected component."""
    priorities, first_indices, endpoints = np.unique(
        mix64(nodes := np.concatenate([src, dst]), seed),
        return_index=True,
        return_inverse=True,
    )
    parent = np.arange(len(priorities))
    u = endpoints[: len(src)]
    v = endpoints[len(src) :]
    while len(u):
        np.minimum.at(parent, np.maximum(u, v), np.minimum(u, v))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged_mask = parent[u] != parent[v]
        u = parent[u[unmerged_mask]]
        v = parent[v[unmerged_mask]]
    return nodes[first_indices], nodes[first_indices][parent]


def contract_to_stars_buffered(
    edge_batches: Iterable[Edges], seed: int = 0
) -> Iterator[Edges]:
    """Contract a stream of edges into stars in bounded memory, preserving connectivity."""
    buffer: list[Edges] = []
    edge_count = 0
    for edges in edge_batches:
        if len(edges[0]):
            buffer.append(edges)
            edge_count += len(edges[0])
        if edge_count >= EDGE_BUFFER_SIZE:
            yield contract_to_stars(*map(np.concatenate, zip(*buffer)), seed)
            buffer, edge_count = [], 0
    if buffer:
        yield contract_to_stars(*map(np.concatenate, zip(*buffer)), seed)


def _merge_locally(
    batches: Iterable[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    edge_batches = ((batch[0].to_numpy(), batch[1].to_numpy()) for batch in batches)
    for nodes, centres in contract_to_stars_buffered(edge_batches, seed):
        yield pa.record_batch(
            {"node": nodes, "centre": centres, "priority": mix64(centres, seed)}
        )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in an edge list of two non-null bigint columns.

    Each component is identified by one of its nodes. Every iteration is materialized in the shared
    workspace.
    """
    parent_dfs: list[DataFrame] = []
    unmerged = True
    while unmerged:
        merge_fn = partial(_merge_locally, seed=len(parent_dfs))
        stars_df = edges_df.mapInArrow(
            merge_fn, "node long, centre long, priority long"
        )
        parent = min_by("centre", "priority").over(Window.partitionBy("node"))
        merged_df, unmerged = materialize_measured(
            stars_df.select("node", "centre", parent.alias("parent")),
            count_if(col("centre") != col("parent")),
        )
        parent_dfs.append(merged_df.select("node", "parent").distinct())
        edges_df = merged_df.filter("centre != parent").select("centre", "parent")

    labels_df = parent_dfs.pop().toDF("node", "component")
    for parent_df in reversed(parent_dfs):
        labels_df = parent_df.join(
            labels_df.toDF("parent", "component"), "parent", "left"
        )
        labels_df = labels_df.select(
            "node", coalesce("component", "parent").alias("component")
        )
    return labels_df


def assign_component_ids(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the component's minimum ``first_id``, to distinct ``node`` rows."""
    components_df = connected_components(edges_df)
    members_df = components_df.join(nodes_df.select("node", "first_id"), "node")
    min_ids_df = members_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labelled_df = nodes_df.join(
        components_df.join(min_ids_df, "component").drop("component"), "node", "left"
    )
    return labelled_df.withColumn("component_id", coalesce("component_id", "first_id"))
