"""Check that pieces preserve token IDs and packed sequences are contiguous and nearly full."""

import json
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablesync.llm import patterns, queries
from tablesync.llm.packing import assemble_sequences, pack_pieces
from tablesync.llm.tokens import TOKEN_ID_DTYPE, Encoder, tokenize_into_pieces
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_by_key, create_df, sort_nulls_first, rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\x85",
    "'s",
    "'",
    "a",
    "é",
    "7",
    ".",
    "<|endoftext|>",
]


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_pieces(tokenizer, content, capacity):
    for doc_id, text, _ in content:
        ids = [*reference_token_ids(tokenizer, text), 0]
        boundaries = [0, *reversed(range(len(ids) - capacity, 0, -capacity)), len(ids)]
        for piece_index, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, piece_index, start, stop - start, np.array(
                ids[start:stop], TOKEN_ID_DTYPE
            ).tobytes()


@pytest.fixture(scope="module", params=["byte-level", "lower-casing"])
def encoders(request, tokenizer_file):
    tokenizer_config = json.loads(tokenizer_file.read_text(encoding="utf-8"))
    if request.param == "lower-casing":
        tokenizer_config["normalizer"] = {"type": "Lowercase"}
    return Encoder(json.dumps(tokenizer_config)), Tokenizer.from_str(
        json.dumps(tokenizer_config)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS) | st.text()).map("".join))
)
def test_per_word_encoding_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    actual = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert [np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in actual] == [
        reference_token_ids(tokenizer, t) for t in texts
    ]


def test_packed_sequences_preserve_every_piece(spark, tokenizer_file):
    rng = random.Random(5)
    content = [
        (n, generate_text(rng, rng.randrange(150)), "s") for n in range(400)
    ] + EDGE_CASE_DOCUMENTS
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, content), tokenizer_file, 128), 128
    )
    expected = sort_nulls_first(
        reference_pieces(Tokenizer.from_file(str(tokenizer_file)), content, 128)
    )
    packed_rows = rows(packed_df)
    assert [row[:5] for row in packed_rows] == expected

    sequences = collect_by_key(assemble_sequences(packed_df), "sequence_id", "ids")
    for *_, length, ids, sequence_id, offset in packed_rows:
        assert sequences[sequence_id][4 * offset : 4 * (offset + length)] == ids
    assert max(map(len, sequences.values())) == 4 * 128
    assert len(sequences) <= 1.005 * sum(row[3] for row in expected) / 128


def test_packing_job_reports_token_id_checksums(spark, tokenizer_file):
    pieces = reference_pieces(
        Tokenizer.from_file(str(tokenizer_file)), EDGE_CASE_DOCUMENTS, 2048
    )
    actual = rows(
        queries.pack_documents(documents(spark, EDGE_CASE_DOCUMENTS)).drop(
            "sequence_id", "offset"
        )
    )
    assert actual == sort_nulls_first(
        (*piece, zlib.crc32(ids)) for *piece, ids in pieces
    )


def test_handles_skewed_lengths_and_conflicting_column_names(spark):
    pieces_df = with_conflicting_columns(
        create_df(
            spark,
            [(7, 1)] * 3000 + [(n, 1) for n in range(1, 101)],
            "length long, offset int",
        )
    )
    spans_by_sequence = defaultdict(list)
    for sequence_id, offset, length in rows(
        pack_pieces(pieces_df, 100), "sequence_id", "offset", "length"
    ):
        spans_by_sequence[sequence_id].append((offset, length))
    for spans in spans_by_sequence.values():
        *offsets, end = accumulate((length for _, length in spans), initial=0)
        assert offsets == [offset for offset, _ in spans] and end <= 100
    assert sum(map(len, spans_by_sequence.values())) == 3100


def test_accepts_empty_input_and_rejects_invalid_lengths(spark, tokenizer_file):
    assert pack_pieces(
        tokenize_into_pieces(documents(spark, []), tokenizer_file)
    ).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(create_df(spark, [(None,), (0,), (9,), (8,)], "length long"), 8)


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 5, 1000, 10**10]), min_size=1, max_size=40)
)
def test_patterns_cover_length_histogram_exactly(counts):
    packed_counts = Counter()
    for runs, repeats in patterns.plan_patterns(np.array([0, *counts])):
        assert repeats > 0 and sum(
            length * piece_count for length, piece_count in runs
        ) <= len(counts)
        for length, piece_count in runs:
            packed_counts[length] += piece_count * repeats
    assert packed_counts == Counter(dict(enumerate(counts, 1)))


def test_fit_repeats_satisfies_nonnegative_least_squares_kkt_conditions():
    rng = np.random.default_rng(1)
    candidate_patterns = rng.integers(30, size=(40, 3))
    demand = rng.integers(99, size=30)
    repeats = patterns.fit_repeats(candidate_patterns, demand, np.ones(30))
    matrix = np.array([np.bincount(row, minlength=30) for row in candidate_patterns]).T
    gradient = matrix.T @ (matrix @ repeats - demand)
    assert (repeats >= 0).all() and (gradient > -1e-6).all()
    assert gradient[repeats > 0] == pytest.approx(0, abs=1e-6)


@pytest.mark.parametrize("median", [60, 300, 700])
def test_packing_is_near_optimal_for_large_corpus(median):
    lengths = (
        np.random.default_rng(1).lognormal(np.log(median), 1, 200_000).astype(int)
        % 2048
        + 1
    )
    plan = patterns.plan_patterns(np.bincount(lengths, minlength=2049))
    assert sum(repeats for _, repeats in plan) < 1.002 * lengths.sum() / 2048
