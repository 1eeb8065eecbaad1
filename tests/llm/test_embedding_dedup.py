"""Check embedding links and clusters against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from tablesync.llm import embedding_dedup
from tablesync.llm.embedding_dedup import PivotSettings, cluster_embeddings
from tablesync.llm.vectors import normalize_rows
from tests.llm.support import INVALID_VECTORS, groups, create_vectors_df
from tests.support import rows


def make_vectors_at_cosine(rng, unit_vectors, cosine):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def create_indexed_vectors_df(spark, matrix):
    return create_vectors_df(spark, list(enumerate(matrix.tolist())))


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(1)
    above, below = (
        normalize_rows(rng.normal(size=(size, 64))) for size in (4000, 1000)
    )
    other_vectors = [
        make_vectors_at_cosine(rng, above, 0.9001),
        below,
        make_vectors_at_cosine(rng, below, 0.8999),
    ]
    actual = np.array(
        rows(
            cluster_embeddings(
                create_indexed_vectors_df(spark, np.vstack([above, *other_vectors]))
            )
        )
    )
    assert actual[:8000, 1].max() == 1
    assert actual[:8000, 1].mean() > 0.95
    assert not actual[8000:, 1].any()


@pytest.mark.parametrize(
    "settings", [PivotSettings(), PivotSettings(max_block_bytes=16 * 32 * 8)]
)
def test_dense_clusters_match_brute_force(spark, settings, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_STRIP_ROWS", 12)
    rng = np.random.default_rng(2)
    background = normalize_rows(rng.normal(size=(400, 32)))
    duplicates = np.repeat(background[:1], 200, axis=0)
    parts = [
        background,
        make_vectors_at_cosine(rng, duplicates, 0.998),
        make_vectors_at_cosine(rng, duplicates[:30], 0.93),
    ]
    matrix = np.vstack([*parts, duplicates[:40], 7 * background[1:9]]).astype(
        np.float32
    )

    unit_vectors = normalize_rows(matrix.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = map(min, groups(len(unit_vectors), zip(*np.nonzero(adjacency))))
    clusters_df = cluster_embeddings(
        create_indexed_vectors_df(spark, matrix), settings=settings
    )
    assert rows(clusters_df) == list(
        zip(range(len(unit_vectors)), adjacency.sum(axis=1), component_ids)
    )


def test_invalid_and_zero_vectors_are_singletons_and_duplicates_are_linked(spark):
    singletons = list(enumerate([*INVALID_VECTORS, [], [0.0, -0.0]] * 2, start=100))
    content = [
        (7, [1.0, 0.0]),
        (7, [1.0, 0.0]),
        (None, [3e38]),
        (3, [1e-40, -0.0, 0.0]),
        (1, [0.0, 1.0]),
    ]
    assert rows(cluster_embeddings(create_vectors_df(spark, content + singletons))) == [
        (None, 3, 3),
        (1, 0, 1),
        (3, 3, 3),
        (7, 3, 3),
        (7, 3, 3),
        *[(vec_id, 0, vec_id) for vec_id, _ in singletons],
    ]


@pytest.mark.parametrize("content", [[], [(1, None)]])
def test_handles_input_without_valid_vectors(spark, content):
    assert rows(cluster_embeddings(create_vectors_df(spark, content))) == [
        (1, 0, 1)
    ] * len(content)
