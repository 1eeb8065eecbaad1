"""Tokenize documents and split their token ids into pieces of bounded length."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer, pre_tokenizers

from tablesync.llm.batches import to_flat_bytes, from_flat_bytes, slice_batches_by_bytes

# Token ids are stored contiguously as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# The pattern that byte-level BPE uses to split text before applying merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Plain words are short words that tokenize identically when concatenated in any order.
_PLAIN_WORD_PATTERN = r"(?s)\A[ \n].*[!-~]\z"
_MAX_PLAIN_WORD_BYTES = 200


def _extract_merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ranks for standard byte-level BPE with ids in merge order, else None."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    is_supported = (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or definition.get("normalizer"))
        and not (model.get("dropout") or model.get("ignore_merges"))
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in definition.get("added_tokens", [])
        )
        and [model["vocab"].get("".join(pair)) for pair in model["merges"]]
        == list(range(256, len(model["vocab"])))
    )
    if not is_supported:
        return None
    # Printable bytes map to themselves, and the rest to characters starting at U+0100.
    alphabet = sorted(map(ord, pre_tokenizers.ByteLevel.alphabet()))
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(alphabet)), start=256))
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
    }


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split n texts into words, returning the words and the texts' n + 1 offsets into them.

    Splits occur where a space or newline follows a visible ASCII character, which no token spans.
    """
    data, text_starts = to_flat_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[:-1] > 32) & (data[:-1] < 127) & ((data[1:] == 32) | (data[1:] == 10))
    )
    is_boundary[text_starts] = True
    starts = np.flatnonzero(is_boundary)
    return from_flat_bytes(data, starts, pa.large_string()), np.searchsorted(
        starts, text_starts
    )


class Encoder:
    """Encode texts to the same ids as ``tokenizers``, without truncating or adding special tokens.

    For byte-level BPE it is several times faster: each distinct word of a batch is encoded once,
    and plain words are encoded by ``tiktoken`` with the same vocabulary.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = None
        if ranks := _extract_merge_ranks(json.loads(definition)):
            self._merger = tiktoken.Encoding(
                "words",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.array(
                [len(token) for token in sorted(ranks, key=ranks.get)]
            )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's serialized token ids, treating nulls as empty strings."""
        if self._merger is None:
            return self._encode_each(texts).to_pylist()
        words, text_offsets = _split_words(texts)
        dict_array = words.dictionary_encode()
        ids, word_starts = to_flat_bytes(
            self._encode_words(dict_array.dictionary).take(dict_array.indices)
        )
        return [
            ids[start:stop].tobytes()
            for start, stop in pairwise(word_starts[text_offsets])
        ]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = np.asarray(pc.match_substring_regex(words, _PLAIN_WORD_PATTERN))
        is_plain = is_plain & (
            pc.binary_length(words).to_numpy() <= _MAX_PLAIN_WORD_BYTES
        )
        for token in self._tokenizer.get_added_tokens_decoder().values():
            is_plain &= ~np.asarray(pc.match_substring(words, token.content))
        encoded = [
            self._encode_each(words.filter(~is_plain)),
            self._encode_joined(words.filter(is_plain)),
        ]
        indices = (
            np.where(
                is_plain, len(encoded[0]) + np.cumsum(is_plain), np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(encoded).take(indices)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        encoded = [
            np.array(encode(text.as_py() or "").ids, TOKEN_ID_DTYPE).tobytes()
            for text in texts
        ]
        return pa.array(encoded, pa.large_binary())

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        data, starts = to_flat_bytes(words)
        ids = self._merger.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), starts, side="right"
        )
        return from_flat_bytes(
            ids.astype(TOKEN_ID_DTYPE),
            offsets * TOKEN_ID_DTYPE.itemsize,
            pa.large_binary(),
        )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], definition: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    eos_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
    for batch in slice_batches_by_bytes(batches, "text"):
        encoder = encoder or Encoder(definition.value)
        pieces = []
        for row, encoded in enumerate(encoder.encode(batch["text"])):
            ids = np.frombuffer(encoded + eos_bytes, TOKEN_ID_DTYPE)
            stops = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
            for piece_idx, (start, stop) in enumerate(pairwise([0, *stops])):
                pieces.append(
                    (row, piece_idx, start, stop - start, ids[start:stop].tobytes())
                )
        rows, piece_indices, starts, lengths, serialized_ids = zip(*pieces)
        yield pa.record_batch(
            {
                "id": batch["id"].take(pa.array(rows)),
                "piece": pa.array(piece_indices, pa.int32()),
                "start": pa.array(starts, pa.int64()),
                "length": pa.array(lengths, pa.int64()),
                "ids": pa.array(serialized_ids, pa.binary()),
            }
        )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize whole documents, append ``end_id`` and split those longer than ``capacity``.

    Returns the id, 0-based ``piece``, ``start``, ``length`` and ``ids`` as ``TOKEN_ID_DTYPE`` bytes.
    Only a document's first piece can be shorter than ``capacity``. A null or empty text gives one
    piece containing ``end_id``. Duplicate rows and rows with null ids are tokenized normally. The
    tokenizer file is read on the driver and broadcast to the executors. Empty input gives an empty
    result. Other columns are ignored.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    definition_bc = docs.sparkSession.sparkContext.broadcast(definition)
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    schema = f"id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary"
    tokenize = partial(
        _tokenize_batches, definition=definition_bc, capacity=capacity, end_id=end_id
    )
    return texts.mapInArrow(tokenize, schema).withColumnRenamed("id", id_col)
