"""Check that pruned top-k inner product search exactly matches brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tablesync.llm import search
from tablesync.llm.search import top_inner_products
from tests.llm.support import INVALID_VECTORS, create_vectors_df
from tests.support import rows


def reference_search(queries, candidates, k):
    def quantized_dot(a, b):
        return sum(math.floor(1024 * x) * math.floor(1024 * y) for x, y in zip(a, b))

    results = []
    for query_id, query in queries:
        ranked = sorted(
            (-quantized_dot(query, v), vec_id)
            for vec_id, v in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    ("width", "block_bytes"), [(1, 2**24), (37, 2**24), (64, 6000)]
)
def test_matches_brute_force_with_ties_and_small_blocks(spark, width, block_bytes):
    rng = np.random.default_rng(width)
    matrix = rng.normal(size=(300, width)) * rng.lognormal(size=(300, 1))
    content = list(
        enumerate(np.vstack([matrix, matrix[:200]]).astype(np.float32).tolist(), -50)
    )
    df = create_vectors_df(spark, content)
    top_k_df = top_inner_products(
        df.filter("vec_id % 25 = 0"), df, block_bytes=block_bytes
    )
    assert rows(top_k_df) == reference_search(content[::25], content, 10)


def test_handles_edge_case_vectors_and_skips_invalid_rows(spark):
    valid_rows = [
        (1, [2.0**21 + 0.25, -0.5]),
        (2, [2.0**21 + 0.75]),
        (3, []),
        *[(4, [-1.0, 1.0, 5.0])] * 2,
    ]
    df = create_vectors_df(
        spark, [*valid_rows, *enumerate(INVALID_VECTORS, 10), (None, [1.0])]
    )
    assert rows(top_inner_products(df, df)) == reference_search(
        valid_rows, valid_rows, 10
    )


def test_clamps_scores_on_int64_overflow(spark):
    df = create_vectors_df(spark, [(1, [3e38]), (2, [-3e38]), (3, [1e30])])
    actual = rows(top_inner_products(df.filter("vec_id = 1"), df), "vec_id", "score")
    assert actual == [(2, 1 - 2**63), (3, 2**63 - 1)]


def test_returns_no_rows_without_queries_or_other_candidates(spark):
    empty_df = create_vectors_df(spark, [])
    single_df = create_vectors_df(spark, [(1, [1.0])])
    assert all(
        top_inner_products(*inputs).isEmpty()
        for inputs in [
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        ]
    )


def test_upper_bounds_hold_and_tighten_from_coarse_to_fine():
    vectors = np.random.default_rng(1).normal(size=(50, 30))
    levels = [search.segment_statistics(vectors, length) for length in (32, 8, 2)] + [
        vectors
    ]
    bounds = [level @ level.T for level in levels]
    assert all(
        (coarse >= fine - 1e-9).all() for coarse, fine in zip(bounds, bounds[1:])
    )


def test_prunes_most_smooth_vectors_before_exact_scoring(monkeypatch):
    scored_counts = []
    original_exact_scores = search._exact_scores
    monkeypatch.setattr(
        search,
        "_exact_scores",
        lambda *args: scored_counts.append(len(args[2]))
        or original_exact_scores(*args),
    )
    random_walks = np.random.default_rng(1).normal(size=(20_000, 64)).cumsum(axis=1)
    table = pa.table(
        {"id": range(20_000), "serial": range(20_000), "vector": list(random_walks)}
    )
    assert len(search._search_tile(table.slice(0, 20), table, k=10, scale=1024)) == 200
    assert sum(scored_counts) < 0.02 * 20 * 20_000
