"""Traversal of directed graphs represented as distinct ``(source, target)`` edges.

Each iteration doubles the hop length, so a path of n edges takes about log2(n) iterations. Depth is
unbounded and cycles are allowed. Every iteration is materialized in the shared working storage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from tablesync.operators.joins import lookup_exact
from tablesync.operators.skew import salted_join
from tablesync.session import run_concurrently
from tablesync.sources.folders import materialize, materialize_measured

# The k-hop edge table is capped at the larger of this row count and this multiple of the edges.
_GROWTH_EXEMPT_ROWS = 10_000_000
_MAX_GROWTH = 8


class _KHopEdges(NamedTuple):
    """The distinct node pairs connected by a walk of exactly ``length`` edges."""

    pairs: DataFrame
    rows: int
    length: int


def _extend_paths(paths: DataFrame, strides: _KHopEdges) -> DataFrame:
    """Extend each path along every k-hop edge that starts at its ``target``."""
    outgoing = strides.pairs.select(col("source").alias("_via"), "target")
    return paths.withColumnRenamed("target", "_via").join(outgoing, "_via").drop("_via")


def _double_hop_length(strides: _KHopEdges, max_rows: int) -> _KHopEdges:
    """Double the hop length, or return the input if the self-join would exceed ``max_rows``.

    Joining through a high-degree node pairs all its predecessors with all its successors, so the
    join size is computed first. If it is too large, the search just takes more iterations.
    """
    if strides.rows**2 > max_rows:
        endpoints = strides.pairs.unpivot([], ["source", "target"], "end", "node")
        degree_product = count_if(col("end") == "source") * count_if(
            col("end") == "target"
        )
        if (
            endpoints.groupBy("node")
            .agg(degree_product.alias("rows"))
            .agg(F.sum("rows"))
            .first()[0]
            > max_rows
        ):
            return strides
    doubled = _extend_paths(strides.pairs, strides).distinct()
    return _KHopEdges(
        *materialize_measured(doubled, count("*")), length=2 * strides.length
    )


def _search_paths(
    edges: DataFrame,
    start: Callable[[DataFrame], DataFrame],
    best: Callable[[str], Column],
    unfinished: Callable[[int, int], Column],
) -> tuple[DataFrame, int]:
    """Iteratively extend the paths from ``start``, aggregating duplicates' hops with ``best``.

    ``unfinished`` receives the search depth before and after each iteration, and the search
    continues while any path matches it. Returns the paths and the final search depth.
    """
    strides = _KHopEdges(*materialize_measured(edges, count("*")), length=1)
    max_rows = max(_GROWTH_EXEMPT_ROWS, _MAX_GROWTH * strides.rows)
    first_hops = start(strides.pairs)
    paths = first_hops.withColumn("hops", lit(1))
    depth = 1
    while True:
        frontier = paths.filter(col("hops") > depth - strides.length)
        extended = _extend_paths(frontier, strides).withColumn(
            "hops", col("hops") + strides.length
        )
        merged = paths.unionByName(extended).groupBy(*first_hops.columns)
        unfinished_count_expr = count_if(unfinished(depth, depth + strides.length))
        depth += strides.length
        (paths, unfinished_count), strides = run_concurrently(
            edges.sparkSession,
            partial(
                materialize_measured,
                merged.agg(best("hops").alias("hops")),
                unfinished_count_expr,
            ),
            partial(_double_hop_length, strides, max_rows),
        )
        if not unfinished_count:
            return paths, depth


def find_reachable(edges: DataFrame, sources: DataFrame | None = None) -> DataFrame:
    """Return the transitive closure as ``(source, target)`` pairs with their minimum ``hops``.

    If ``sources`` is given, paths start only from the nodes in its ``source`` column.
    """
    paths, _ = _search_paths(
        edges,
        start=lambda pairs: (
            pairs if sources is None else pairs.join(sources, "source", "semi")
        ),
        best=F.min,
        unfinished=lambda _, depth: col("hops") == depth,
    )
    return paths


def longest_paths(edges: DataFrame) -> DataFrame:
    """Return the longest-path ``depth`` of each ``target``; null if it is reachable from a cycle.

    Finite depths are contiguous, so once an iteration finds none in its range, all greater depths
    are unbounded.
    """
    depths, search_depth = _search_paths(
        edges,
        start=lambda pairs: pairs.select("target").distinct(),
        best=F.max,
        unfinished=lambda previous_depth, depth: col("hops").between(
            previous_depth, depth - 1
        ),
    )
    return depths.select(
        "target", when(col("hops") < search_depth, col("hops")).alias("depth")
    )


def _label_by_min_ancestor(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node (``target``) with the minimum-hash node among itself and its ancestors.

    Nodes are structs of a direction and a ``node``; only ``node`` is hashed.
    """
    one_hop = strides = _KHopEdges(*materialize_measured(edges, count("*")), length=1)
    max_rows = max(_GROWTH_EXEMPT_ROWS, _MAX_GROWTH * one_hop.rows)
    nodes = one_hop.pairs.select(
        explode(array("source", "target")).alias("target")
    ).distinct()
    initial_label = struct(
        xxhash64(lit(seed), "target.node").alias("hash"), "target.node"
    )
    labels = nodes.withColumn("label", initial_label)
    changed = True
    while changed:
        propagated = _extend_paths(labels, one_hop).union(
            _extend_paths(labels, strides)
        )
        merged = labels.withColumn("old", col("label")).unionByName(
            propagated, allowMissingColumns=True
        )
        min_labels = merged.groupBy("target").agg(
            F.min("label").alias("label"), F.min("old").alias("old")
        )
        (labels, changed), strides = run_concurrently(
            edges.sparkSession,
            partial(
                materialize_measured, min_labels, count_if(col("label") != col("old"))
            ),
            partial(_double_hop_length, strides, max_rows),
        )
        labels = labels.drop("old")
    return labels


def find_cycle_nodes(edges: DataFrame) -> DataFrame:
    """Return every ``node`` on a cycle, without computing the transitive closure.

    Nodes in a strongly connected component share the same minimum-hash ancestor and descendant,
    and when those two are equal, the component is complete. Edges between nodes with different
    labels are dropped, and the unresolved edges are searched again with a new hash seed.
    """

    def directed_node(forward: bool, endpoint: str) -> Column:
        return struct(lit(forward).alias("forward"), col(endpoint).alias("node"))

    edges, unresolved_count = materialize_measured(edges, count("*"))
    cycle_edges = [edges.filter(lit(False))]
    while unresolved_count:
        bidirectional = edges.select(
            directed_node(True, "source"), directed_node(True, "target")
        ).union(
            edges.select(directed_node(False, "target"), directed_node(False, "source"))
        )
        labels = _label_by_min_ancestor(
            bidirectional.toDF("source", "target"), seed=len(cycle_edges)
        )
        min_ancestor, min_descendant = (
            F.max(when(col("target.forward") == forward, col("label")))
            for forward in (True, False)
        )
        bounds = labels.groupBy("target.node").agg(array(min_ancestor, min_descendant))
        labelled_edges = edges.join(bounds.toDF("source", "bounds"), "source")
        internal_edges = labelled_edges.join(
            bounds.toDF("target", "bounds"), ["target", "bounds"]
        )
        is_complete = (col("bounds")[0] == col("bounds")[1]).alias("complete")
        internal_edges, unresolved_count = materialize_measured(
            internal_edges.select("source", "target", is_complete),
            count_if(~col("complete")),
        )
        cycle_edges.append(internal_edges.filter("complete").drop("complete"))
        edges = internal_edges.filter("not complete").drop("complete")
    return (
        reduce(DataFrame.unionByName, cycle_edges)
        .select(col("source").alias("node"))
        .distinct()
    )


def trace_roots(nodes: DataFrame) -> DataFrame:
    """Find each node's root, given distinct ``node`` rows with at most one ``parent`` each.

    Adds ``root``, the ``depth`` below it, and ``root_parent``: the root's dangling parent
    reference, if any. All three are null for a node that is on a cycle or leads into one.
    """
    nodes = materialize(nodes.select("node", "parent"))
    parents = nodes.select(col("node").alias("parent"))
    flagged = salted_join(lookup_exact, nodes, parents, ["parent"], found="open")
    # While a row is unresolved (``open``), ``root`` is only the furthest ancestor found so far.
    state = flagged.select(
        "node",
        "parent",
        "open",
        when(col("open"), col("parent")).otherwise(col("node")).alias("root"),
        col("open").cast("long").alias("depth"),
        when(~col("open"), col("parent")).alias("root_parent"),
    )
    state, unresolved_count = materialize_measured(state, count_if("open"))
    # If an iteration resolves no rows, the remaining ones are on a cycle or lead into one.
    previous_count = None
    while unresolved_count and unresolved_count != previous_count:
        ancestors = state.select(col("node").alias("root"), struct("*").alias("up"))
        depth = (col("depth") + col("up.depth")).alias("depth")
        updated = salted_join(
            lookup_exact, state.filter("open"), ancestors, ["root"], how="inner"
        )
        updated = updated.select(
            "node", "parent", "up.open", "up.root", depth, "up.root_parent"
        )
        previous_count = unresolved_count
        state, unresolved_count = materialize_measured(
            state.filter("not open").unionByName(updated), count_if("open")
        )
    resolved_columns = {
        name: when(~col("open"), col(name)) for name in ("root", "depth")
    }
    return state.withColumns(resolved_columns).drop("open")
