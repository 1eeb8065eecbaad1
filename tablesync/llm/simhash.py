"""Near-duplicate detection with SimHash, matched through deletion-variant signatures.

Two fingerprints that differ in at most k bits, split into k // 2 + 1 segments, have a segment that
differs in at most one bit. So each fingerprint is indexed under 64 variants: for every bit, its
segment with that bit as a wildcard. Fingerprints that share a variant are candidate pairs, which
are verified by Hamming distance. There are no false negatives.

Fingerprints are deduplicated before indexing. The equi-join is a sort-merge whose matches are
verified and contracted to star graphs inside the task, so pairs are never materialized as rows. A
skewed variant is salted into blocks, and each pair of blocks gets its own bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tablesync.llm.batches import rebatch_by_key
from tablesync.llm.components import (
    Edges,
    contract_to_stars_buffered,
    assign_component_ids,
)
from tablesync.sources.folders import materialize

BITS = 64
HASH_SEED = 42

_BIT_MASKS = np.int64(1) << np.arange(BITS)
_SHINGLES_PER_BATCH = 50_000


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Return the SimHash of UTF-8 text as a signed 64-bit integer, or 0 if it has no words.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with too few words is one
    shingle. A bit is set if it is set in more than half of the shingles' XXH64 hashes.
    """
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return 0
    boundaries = np.flatnonzero(
        np.frombuffer(b" " + normalized + b" ", np.uint8) == ord(" ")
    )
    width = min(shingle_words, len(boundaries) - 1)
    starts = boundaries[:-width]
    stops = boundaries[width:] - 1
    bit_counts = np.zeros(BITS, np.int64)
    for offset in range(0, len(starts), _SHINGLES_PER_BATCH):
        batch = slice(offset, offset + _SHINGLES_PER_BATCH)
        spans = zip(starts[batch].tolist(), stops[batch].tolist())
        hashes = np.array(
            [xxh64_intdigest(normalized[a:b], HASH_SEED) for a, b in spans], "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > len(starts)).view("<i8")[0])


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Apply :func:`fingerprint` to a text column, treating nulls as empty strings."""

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(t.as_py() or b"", shingle_words) for t in texts], pa.int64()
        )

    return fingerprints(text.cast("binary"))


def _segment_masks(max_distance: int) -> list[tuple[int, list[int]]]:
    """Return each segment's bitmask and its single-bit wildcard masks, as signed integers."""
    segments = np.array_split(_BIT_MASKS, max_distance // 2 + 1)
    return [
        (int(segment.sum()), (segment.sum() ^ segment).tolist()) for segment in segments
    ]


def _bucket_by_variant(
    nodes: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Return ``(bucket, node)`` rows where any two nodes with a common variant share a bucket."""
    masks, wildcards = zip(*_segment_masks(max_distance))
    values = array(*[col("node").bitwiseAND(mask) for mask in masks])
    segments = nodes.select("node", posexplode(values).alias("segment", "value"))

    def explode_variants(df: DataFrame, keep_col: str) -> DataFrame:
        mask_lookup = array(
            *[lit(variant_masks).cast("array<long>") for variant_masks in wildcards]
        )
        masked = df.withColumn("mask", explode(mask_lookup[col("segment")]))
        variant = xxhash64("mask", col("value").bitwiseAND(col("mask")))
        return masked.select(keep_col, variant.alias("variant"))

    # A variant covers two segment values, so it can only be skewed if one of them is.
    skewed_segments = (
        segments.groupBy("segment", "value").count().filter(col("count") > block_rows)
    )
    block_counts = explode_variants(skewed_segments, "count").groupBy("variant")
    block_counts = materialize(
        block_counts.agg(ceil(F.sum("count") / block_rows).alias("blocks"))
    )

    num_blocks = coalesce("blocks", lit(1))
    salted = explode_variants(segments, "node").join(block_counts, "variant", "left")
    salted = salted.withColumn("own", pmod(xxhash64("node"), num_blocks))
    salted = salted.withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
    bucket = xxhash64("variant", least("own", "other"), greatest("own", "other"))
    return salted.select(bucket.alias("bucket"), "node")


def _iter_pairs_within_groups(
    groups: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs with equal values in a sorted array, one offset at a time."""
    ends = np.searchsorted(groups, groups, side="right")
    rows, offset = np.arange(len(groups)), 1
    while len(rows := rows[rows + offset < ends[rows]]):
        yield rows, rows + offset
        offset += 1


def _find_close_pairs(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[Edges]:
    """Yield the pairs within ``max_distance`` in each sorted bucket, possibly with duplicates.

    Buckets grow with the corpus, so an all-pairs comparison is avoided. The bits are split into
    k + 1 interleaved bands: two fingerprints that differ in at most k bits must match on a band.
    """
    band_masks = [
        _BIT_MASKS[band :: max_distance + 1].sum() for band in range(max_distance + 1)
    ]
    for table in rebatch_by_key(batches, "bucket"):
        buckets = table["bucket"].to_numpy()
        nodes = table["node"].to_numpy()
        matches_next = np.append(buckets[:-1] == buckets[1:], False)
        shares_bucket = matches_next | np.roll(matches_next, 1)
        buckets = buckets[shares_bucket]
        nodes = nodes[shares_bucket]
        for band_mask in band_masks:
            sorted_nodes = nodes[np.lexsort((nodes & band_mask, buckets))]
            changes = np.diff(buckets, prepend=0) | np.diff(
                sorted_nodes & band_mask, prepend=0
            )
            for a, b in _iter_pairs_within_groups(np.cumsum(changes != 0)):
                is_match = (
                    np.bitwise_count(
                        (sorted_nodes[a] ^ sorted_nodes[b]).view(np.uint64)
                    )
                    <= max_distance
                )
                yield sorted_nodes[a[is_match]], sorted_nodes[b[is_match]]


def _build_verified_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for node, centre in contract_to_stars_buffered(
        _find_close_pairs(batches, max_distance)
    ):
        yield pa.record_batch({"node": node, "centre": centre}).filter(node != centre)


def fingerprint_components(
    fingerprints: DataFrame, max_distance: int = 4, block_rows: int = 32_768
) -> DataFrame:
    """Label each distinct ``fingerprint`` with ``component_id``, its component's minimum ``id``.

    Fingerprints are connected if at most ``max_distance`` bits differ. ``block_rows`` bounds the
    size of the buckets that a task holds in memory and has no effect on the result.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    nodes = fingerprints.groupBy(col("fingerprint").alias("node"))
    nodes = materialize(nodes.agg(F.min("id").alias("first_id")))
    buckets = _bucket_by_variant(nodes, max_distance, block_rows)
    sorted_buckets = buckets.repartition("bucket").sortWithinPartitions("bucket")
    verify = partial(_build_verified_edges, max_distance=max_distance)
    edges = materialize(sorted_buckets.mapInArrow(verify, "node long, centre long"))
    labelled = assign_component_ids(nodes, edges)
    return labelled.select(col("node").alias("fingerprint"), "component_id")


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, ``fingerprint`` and ``component_id``, its cluster's minimum id.

    Null, empty and blank texts have fingerprint 0 and are clustered normally. Texts are not
    truncated, and duplicate rows are preserved. ``component_id`` is null only if every id in the
    cluster is null. Empty input gives an empty result. Other columns are ignored.
    """
    fingerprint_col = simhash(col(text_col), shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(col(id_col).alias("id"), fingerprint_col))
    # Materialize so that the join shuffles both sides and Spark can split skewed fingerprints.
    components = materialize(fingerprint_components(fingerprints, max_distance))
    clustered = fingerprints.join(components, "fingerprint")
    return clustered.select(col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per :func:`cluster_by_simhash` cluster: the one with the minimum id.

    Null ids sort last. Ties on id are broken by a hash of the text, and duplicate rows are reduced
    to one. The documents keep all their columns and are shuffled once, by id.
    """
    # Cast the key to the type it has when read from storage, so the join reuses the window's shuffle.
    [(_, id_type)] = docs.select(id_col).dtypes
    dedup_key = struct(isnull(id_col), id_col, xxhash64(text_col))
    dedup_key = dedup_key.cast(
        f"struct<unnamed: boolean, name: {id_type}, text: long>"
    ).alias("id")
    fingerprints = docs.select(
        dedup_key, simhash(col(text_col), shingle_words).alias("fingerprint")
    )
    components = fingerprint_components(fingerprints, max_distance)
    canonical_keys = components.select(col("component_id").alias("id")).distinct()
    keyed_docs = docs.select(dedup_key, struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("id").orderBy("id"))
    deduplicated = keyed_docs.withColumn("repeat", row_number).filter("repeat = 1")
    return deduplicated.join(canonical_keys, "id", "semi").select("row.*")
