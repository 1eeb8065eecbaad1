"""Helpers for the Arrow batches and numpy arrays that tasks work on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 * 2**20


def split_ranges_by_size(sizes: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Consecutive ``(start, stop)`` ranges of items that pass the budget by one item at most."""
    slots = (np.cumsum(sizes) - sizes) // budget
    starts = np.flatnonzero(np.diff(slots, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, budget: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices that hold about ``budget`` bytes of a text or binary column."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in split_ranges_by_size(sizes, budget):
            yield batch.slice(start, stop - start)


def slice_array_by_bytes(texts: pa.Array, budget: int = SLICE_BYTES) -> list[pa.Array]:
    """A text or binary array in slices of about ``budget`` bytes; an empty one is one slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return [
        texts[start:stop] for start, stop in split_ranges_by_size(sizes, budget)
    ] or [texts]


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by an integer key so that no key spans two of them."""
    pending = None
    for batch in filter(len, batches):
        table = pa.Table.from_batches([batch])
        table = table if pending is None else pa.concat_tables([pending, table])
        keys = table[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group:
            yield table.slice(0, last_group)
        pending = table.slice(last_group)
    if pending is not None:
        yield pending


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary array end to end, and its n + 1 offsets; nulls are empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The inverse of :func:`flat_bytes`, for a large text or binary type, without copying."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def mix64(numbers: np.ndarray, seed: int = 0) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers, with the multipliers of SplitMix64."""
    mixed = numbers.view(np.uint64) + np.uint64(seed)
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(multiplier)
    return mixed.view(np.int64)


def find_sorted_indices(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key stands in a sorted table; -1 if it is absent."""
    if not len(table):
        return np.full(len(keys), -1)
    found = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[found] == keys, found, -1)
