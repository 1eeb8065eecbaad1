"""Exact, distributed n-gram counting and scoring over a corpus.

Each text is a row with a ``serial`` id and its ``symbols``, packed as ``SYMBOL_DTYPE`` and
terminated by ``END``, which also serves as the start-of-text marker. Each token has a window that
starts one symbol before it, and the n-grams are the prefixes of these windows.

Windows are hash-partitioned into buckets by their shortest non-hot prefix and batched into
compressed rows. All occurrences of an n-gram therefore land in one bucket, except for hot n-grams,
which are spread across many. Only hot n-grams are broadcast. The choice of hot n-grams affects how
work is distributed, but never the results.

A long text has windows in many buckets. Its subtotals are merged by multi-level aggregation, where
each group reads and writes a bounded number of rows per level. The intermediate row count thus
scales with the number of buckets rather than with buckets times texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from tablesync.llm.batches import to_flat_bytes, mix64, slice_batches_by_bytes
from tablesync.sources.folders import materialize

END = 0
SYMBOL_DTYPE = np.dtype("<i4")
BUCKET_WINDOWS = 2**19

# Pads a window past the end of its text, and an n-gram to the window length.
_NO_SYMBOL = -1
_SLICE_BYTES = 2**21
# Number of groups whose subtotals are merged at each aggregation level.
_FAN_IN = 64
_SERIAL_DTYPE = np.dtype("<i8")
_WEIGHT_DTYPE = np.dtype("<f8")
_COUNTS_SCHEMA = "gram array<int>, count long"
_SUBTOTALS_SCHEMA = "lot long, block long, size long, serials binary, weights binary"


def _build_windows(batch: pa.RecordBatch, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one column per token window, and the serial of each window's text."""
    data, offsets = to_flat_bytes(batch["symbols"])
    windows = np.stack(
        [np.roll(data.view(SYMBOL_DTYPE), 1 - position) for position in range(order)]
    )
    for position in range(2, order):
        windows[position, windows[position - 1] <= END] = _NO_SYMBOL
    return windows, np.repeat(
        batch["serial"].to_numpy(), np.diff(offsets) // SYMBOL_DTYPE.itemsize
    )


def _pad_ngrams(ngrams: pa.Array | pa.ChunkedArray, order: int) -> np.ndarray:
    matrix = np.full((len(ngrams), order), _NO_SYMBOL, SYMBOL_DTYPE)
    has_symbol = np.arange(order) < pc.list_value_length(ngrams).to_numpy()[:, None]
    matrix[has_symbol] = pc.list_flatten(ngrams).to_numpy()
    return matrix.T


def _build_trie(ngrams: np.ndarray) -> list[np.ndarray]:
    """Build a trie as sorted codes per prefix length, each packing a parent index and a symbol."""
    levels = []
    indices = np.arange(ngrams.shape[1])
    nodes = np.zeros(ngrams.shape[1], np.int64)
    for symbols in ngrams:
        has_symbol = symbols[indices] != _NO_SYMBOL
        indices = indices[has_symbol]
        codes, nodes = np.unique(
            nodes[has_symbol] << 32 | symbols[indices], return_inverse=True
        )
        levels.append(codes)
    return levels


def _walk_trie(
    windows: np.ndarray, trie: list[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each prefix length, yield the indices of the matching windows and of their trie nodes."""
    indices = np.arange(windows.shape[1])
    nodes = np.zeros(windows.shape[1], np.int64)
    for symbols, codes in zip(windows, trie):
        matches = pc.index_in(nodes << 32 | symbols[indices], pa.array(codes))
        nodes = matches.fill_null(-1).to_numpy().astype(np.int64)
        indices = indices[nodes >= 0]
        nodes = nodes[nodes >= 0]
        yield indices, nodes


def _count_frequent_ngrams(
    windows: np.ndarray, min_count: float, hot: list[np.ndarray]
) -> pa.Table:
    """Count the window prefixes that are hot or occur at least ``min_count`` times."""
    tables = []
    indices = np.arange(windows.shape[1])
    nodes = np.zeros(windows.shape[1], np.int64)
    for length, symbols in enumerate(windows, 1):
        has_symbol = symbols[indices] != _NO_SYMBOL
        indices = indices[has_symbol]
        codes, nodes = np.unique(
            nodes[has_symbol] << 32 | symbols[indices], return_inverse=True
        )
        counts = np.bincount(nodes)
        representatives = np.zeros(len(codes), np.int64)
        representatives[nodes] = indices
        ngrams = windows[:length, representatives]
        keep_mask = counts >= min_count
        if hot:
            *_, (hot_indices, _) = _walk_trie(ngrams, hot)
            keep_mask[hot_indices] = True
        offsets = np.arange(keep_mask.sum() + 1, dtype=np.int32) * length
        ngram_array = pa.ListArray.from_arrays(offsets, ngrams[:, keep_mask].T.ravel())
        tables.append(pa.table({"gram": ngram_array, "count": counts[keep_mask]}))
        indices = indices[keep_mask[nodes]]
        nodes = nodes[keep_mask[nodes]]
    return pa.concat_tables(tables)


def _assign_buckets(
    windows: np.ndarray, hot: list[np.ndarray], buckets: int
) -> np.ndarray:
    """Bucket each window by its shortest non-hot prefix, salting the key if all prefixes are hot."""
    keys = mix64(windows[0].astype(np.int64))
    for length, (indices, _) in enumerate(_walk_trie(windows, hot), 1):
        next_symbols = windows[length, indices] if length < len(windows) else _NO_SYMBOL
        keys[indices] = mix64(
            keys[indices] + np.where(next_symbols == _NO_SYMBOL, indices, next_symbols),
            length,
        )
    return (keys >> 32) % buckets


def _byte_shuffle(values: np.ndarray) -> bytes:
    """Compress values with zstd, first grouping bytes by significance for a much better ratio."""
    planes = values.ravel().view(np.uint8).reshape(-1, values.itemsize).T
    return pa.compress(planes.ravel(), "zstd", asbytes=True)


def _byte_unshuffle(
    chunks: pa.Table, column: str, kind: np.dtype, rows: int
) -> np.ndarray:
    arrays = [np.zeros((rows, 0), kind)]
    for compressed, size in zip(chunks[column], chunks["size"].to_pylist()):
        data = pa.decompress(
            compressed.as_buffer(), rows * size * kind.itemsize, "zstd"
        )
        planes = np.frombuffer(data, np.uint8).reshape(kind.itemsize, -1)
        arrays.append(np.stack(planes, axis=1).view(kind).reshape(rows, size))
    return np.hstack(arrays)


def _delta_encode_serials(serials: np.ndarray) -> bytes:
    """Delta-encode and compress serials. Ascending serials produce small deltas."""
    return _byte_shuffle(np.diff(serials, prepend=0))


def _delta_decode_serials(chunks: pa.Table) -> np.ndarray:
    [deltas] = _byte_unshuffle(chunks, "serials", _SERIAL_DTYPE, 1)
    runs = np.split(deltas, np.cumsum(chunks["size"].to_numpy()))
    return np.concatenate([run.cumsum() for run in runs])


def _group_indices_by_key(
    keys: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return distinct keys with their counts and sorted indices. Keys must be below ``limit``."""
    unique_keys, counts = np.unique(keys, return_counts=True)
    sorted_indices = np.argsort(keys.astype(np.min_scalar_type(limit)), kind="stable")
    return unique_keys, counts, np.split(sorted_indices, np.cumsum(counts))[:-1]


def _sum_by_serial(
    serials: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    serials, text_indices = np.unique(serials, return_inverse=True)
    return serials, np.bincount(text_indices, weights).astype(_WEIGHT_DTYPE)


def _build_subtotals(
    serials: np.ndarray, weights: np.ndarray, lot: int, blocks: int
) -> pa.Table:
    """Sum weights by serial, hash the serials into blocks, and pack one row per non-empty block."""
    serials, sums = _sum_by_serial(serials, weights)
    block_ids, sizes, index_groups = _group_indices_by_key(
        (mix64(serials) >> 32) % blocks, blocks
    )
    encoded_columns = {
        "serials": pa.array(
            [_delta_encode_serials(serials[indices]) for indices in index_groups],
            pa.binary(),
        ),
        "weights": pa.array(
            [_byte_shuffle(sums[indices]) for indices in index_groups], pa.binary()
        ),
    }
    return pa.table(
        {
            "lot": np.full(len(block_ids), lot),
            "block": block_ids,
            "size": sizes,
            **encoded_columns,
        }
    )


def _unpack_subtotals(subtotals: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (
        _delta_decode_serials(subtotals),
        _byte_unshuffle(subtotals, "weights", _WEIGHT_DTYPE, 1)[0],
    )


def _next_aggregation_level(bucket_groups: int, blocks: int) -> tuple[int, int]:
    """Scale bucket groups down and text blocks up by the same factor, so group sizes do not grow."""
    return math.ceil(bucket_groups / _FAN_IN), blocks * min(bucket_groups, _FAN_IN)


def _aggregate_subtotals(
    subtotals: DataFrame, bucket_groups: int, blocks: int
) -> DataFrame:
    """Sum each serial's ``weight`` from subtotals keyed by bucket group (``lot``) and ``block``."""
    next_bucket_groups, next_blocks = _next_aggregation_level(bucket_groups, blocks)

    def merge_subtotals(group: pa.Table) -> pa.Table:
        return _build_subtotals(
            *_unpack_subtotals(group),
            group["lot"][0].as_py() % next_bucket_groups,
            next_blocks,
        )

    def finalize_totals(group: pa.Table) -> pa.Table:
        return pa.table(
            _sum_by_serial(*_unpack_subtotals(group)), names=["serial", "weight"]
        )

    groups = subtotals.groupBy("lot", "block")
    if bucket_groups == 1:
        return groups.applyInArrow(finalize_totals, "serial long, weight double")
    return _aggregate_subtotals(
        groups.applyInArrow(merge_subtotals, _SUBTOTALS_SCHEMA),
        next_bucket_groups,
        next_blocks,
    )


class NgramPartitioner(NamedTuple):
    """Skew-aware partitioner that buckets a corpus's n-grams of up to ``order`` symbols."""

    order: int
    buckets: int
    hot: DataFrame
    hot_trie: Broadcast

    @classmethod
    def of(cls, texts: DataFrame, num_tokens: int, order: int) -> NgramPartitioner:
        """Build a partitioner whose hot n-grams include all that would fill 1/16 of a bucket."""
        sc = texts.sparkSession.sparkContext
        buckets = max(sc.defaultParallelism, num_tokens // BUCKET_WINDOWS + 1)
        hot_fraction = 1 / (32 * buckets)

        def count_hot_candidates(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches_by_bytes(batches, "symbols", _SLICE_BYTES):
                windows, serials = _build_windows(batch, order)
                yield from _count_frequent_ngrams(
                    windows, max(2, hot_fraction * len(serials)), []
                ).to_batches()

        counts = (
            texts.mapInArrow(count_hot_candidates, _COUNTS_SCHEMA)
            .groupBy("gram")
            .sum("count")
        )
        hot = materialize(
            counts.filter(col("sum(count)") >= hot_fraction * num_tokens).select("gram")
        )
        trie = _build_trie(_pad_ngrams(hot.toArrow()["gram"], order))
        return cls(order, buckets, hot, sc.broadcast(trie))

    def _parcels(self, texts: DataFrame) -> DataFrame:
        partition_fn = partial(
            _partition_windows,
            order=self.order,
            buckets=self.buckets,
            hot=self.hot_trie,
        )
        return texts.mapInArrow(
            partition_fn, "bucket long, size long, windows binary, serials binary"
        )

    def counts(self, texts: DataFrame, min_count: int) -> DataFrame:
        """Return each ``gram`` that occurs at least ``min_count`` times, with its ``count``."""
        hot_trie = self.hot_trie
        order = self.order

        def count_bucket_ngrams(chunks: pa.Table) -> pa.Table:
            return _count_frequent_ngrams(
                _byte_unshuffle(chunks, "windows", SYMBOL_DTYPE, order),
                min_count,
                hot_trie.value,
            )

        counts = (
            self._parcels(texts)
            .drop("serials")
            .groupBy("bucket")
            .applyInArrow(count_bucket_ngrams, _COUNTS_SCHEMA)
        )
        counts = counts.groupBy("gram").agg(F.sum("count").alias("count"))
        return counts.filter(col("count") >= min_count)

    def totals(self, texts: DataFrame, weights: DataFrame) -> DataFrame:
        """Sum the ``weight`` of all ``gram`` occurrences by ``serial``, omitting unmatched texts."""
        order, buckets, hot_ngrams, hot_trie = self
        bucket_groups, blocks = _next_aggregation_level(buckets, 1)
        hot_weights = weights.join(hot_ngrams, "gram", "semi").toArrow()
        hot_weights = texts.sparkSession.sparkContext.broadcast(
            (_pad_ngrams(hot_weights["gram"], order), hot_weights["weight"].to_numpy())
        )

        @arrow_udf("long")
        def assign_bucket(ngrams: pa.Array) -> pa.Array:
            return pa.array(
                _assign_buckets(_pad_ngrams(ngrams, order), hot_trie.value, buckets)
            )

        def score_bucket(
            key: tuple[pa.Scalar], chunks: pa.Table, bucket_weights: pa.Table
        ) -> pa.Table:
            windows = _byte_unshuffle(chunks, "windows", SYMBOL_DTYPE, order)
            ngrams = np.hstack(
                [hot_weights.value[0], _pad_ngrams(bucket_weights["gram"], order)]
            )
            scores = _score_windows(
                windows,
                ngrams,
                np.append(hot_weights.value[1], bucket_weights["weight"].to_numpy()),
            )
            serials = _delta_decode_serials(chunks)[scores != 0]
            return _build_subtotals(
                serials, scores[scores != 0], key[0].as_py() % bucket_groups, blocks
            )

        cold_weights = weights.join(hot_ngrams, "gram", "anti").withColumn(
            "bucket", assign_bucket("gram")
        )
        cogrouped = (
            self._parcels(texts)
            .groupBy("bucket")
            .cogroup(cold_weights.groupBy("bucket"))
        )
        return _aggregate_subtotals(
            cogrouped.applyInArrow(score_bucket, _SUBTOTALS_SCHEMA),
            bucket_groups,
            blocks,
        )


def _partition_windows(
    batches: Iterable[pa.RecordBatch], order: int, buckets: int, hot: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Partition each batch slice's windows into one compressed row per non-empty bucket."""
    for batch in slice_batches_by_bytes(batches, "symbols", _SLICE_BYTES):
        windows, serials = _build_windows(batch, order)
        bucket_ids, sizes, index_groups = _group_indices_by_key(
            _assign_buckets(windows, hot.value, buckets), buckets
        )
        encoded_columns = {
            "windows": [
                _byte_shuffle(windows.take(indices, axis=1)) for indices in index_groups
            ],
            "serials": [
                _delta_encode_serials(serials[indices]) for indices in index_groups
            ],
        }
        yield pa.record_batch({"bucket": bucket_ids, "size": sizes, **encoded_columns})


def _score_windows(
    windows: np.ndarray, ngrams: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Score each window by summing the weights of the n-grams that are prefixes of it."""
    trie = _build_trie(ngrams)
    lengths = (ngrams != _NO_SYMBOL).sum(axis=0)
    scores = np.zeros(windows.shape[1])
    traversals = zip(_walk_trie(ngrams, trie), _walk_trie(windows, trie))
    for length, (
        (ngram_indices, ngram_nodes),
        (window_indices, window_nodes),
    ) in enumerate(traversals, 1):
        scores[window_indices] += np.bincount(
            ngram_nodes, weights[ngram_indices] * (lengths[ngram_indices] == length)
        )[window_nodes]
    return scores
