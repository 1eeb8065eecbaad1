"""Convert texts to sets of hashed terms: lowercased words and their stems.

A word is a run of Unicode letters, marks and digits. Each character is hashed together with its
position in the word, and a term's hash is derived from the sum over its characters. A single prefix
sum therefore gives the hashes of all words and stems, without allocating any substrings.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tablesync.llm.batches import mix64, slice_array_by_bytes

# Word prefixes of these lengths are also terms, so that inflected forms share features.
STEM_LENGTHS = (4, 6)

# Texts are hashed in chunks of about this size, split on whitespace.
CHUNK_BYTES = 2**16

_CHUNK_PATTERN = re.compile(rb"(?s).{1,%d}\S*" % CHUNK_BYTES)


def _chunk_texts(texts: pa.Array) -> Iterator[list[tuple[int, str]]]:
    """Yield chunks of (row index, text fragment), batching short texts and splitting long ones."""
    chunk, buffered_bytes = [], 0
    for row, text in enumerate(texts):
        for match in _CHUNK_PATTERN.finditer(text.as_py() or b""):
            chunk.append((row, match[0].decode(errors="replace")))
            buffered_bytes += len(match[0])
            if buffered_bytes >= CHUNK_BYTES:
                yield chunk
                chunk, buffered_bytes = [], 0
    if chunk:
        yield chunk


def _normalize_code_points(text: str) -> np.ndarray:
    """Return the lowercased code point of each character, or 0 for non-word characters."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
    lookup = np.bincount(code_points)
    for code_point in np.flatnonzero(lookup).tolist():
        is_word_char = unicodedata.category(chr(code_point))[0] in "LMN"
        lookup[code_point] = ord(chr(code_point).lower()[0]) if is_word_char else 0
    return lookup[code_points]


def _hash_words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return word start offsets and unsigned 32-bit hashes, with one hash row per kind of term."""
    code_points = _normalize_code_points(text)
    is_word_char = code_points > 0
    boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False, append=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    offsets = np.cumsum(lengths) - lengths
    positions = np.arange(lengths.sum()) - np.repeat(offsets, lengths)
    prefix_sums = np.append(
        0, np.cumsum(mix64(positions << 21 | code_points[is_word_char]))
    )
    term_lengths = [
        lengths,
        *(np.minimum(lengths, stem_length) for stem_length in STEM_LENGTHS),
    ]
    hashes = [
        mix64(prefix_sums[offsets + n] - prefix_sums[offsets], kind)
        for kind, n in enumerate(term_lengths)
    ]
    return starts, np.stack(hashes) >> 32 & 0xFFFFFFFF


def _deduplicate_sorted(sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values[np.diff(sorted_values, prepend=-1) != 0]


def extract_term_sets(texts: pa.Array) -> pa.ListArray:
    """Return the distinct hashed terms of each text in a binary array; nulls give empty lists.

    Invalid UTF-8 bytes are treated as word separators.
    """
    chunk_entries = [np.zeros(0, np.int64)]
    for chunk in _chunk_texts(texts):
        rows, fragments = zip(*chunk)
        starts, hashes = _hash_words(" ".join(fragments))
        cumulative_words = np.searchsorted(
            starts, np.cumsum([len(fragment) + 1 for fragment in fragments])
        )
        word_rows = np.repeat(rows, np.diff(cumulative_words, prepend=0))
        chunk_entries.append(
            _deduplicate_sorted(np.sort(word_rows << 32 | hashes, axis=None))
        )
    # Entries are already sorted except for texts that span chunks, which the stable sort exploits.
    entries = _deduplicate_sorted(np.sort(np.concatenate(chunk_entries), kind="stable"))
    offsets = np.searchsorted(entries, np.arange(len(texts) + 1) << 32)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), entries.astype(np.int32))


def hashed_terms(text: Column) -> Column:
    """Apply :func:`extract_term_sets` to a text column."""

    @arrow_udf("array<int>")
    def terms(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [extract_term_sets(chunk) for chunk in slice_array_by_bytes(texts)]
        )

    return terms(text.cast("binary"))
