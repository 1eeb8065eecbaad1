"""Check fingerprints and clusters against a reference SimHash and pairwise Hamming distances."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tablesync.llm import simhash
from tablesync.llm.components import connected_components
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    groups,
    min_non_null,
    generate_text,
    split_on_whitespace,
)
from tests.support import (
    collect_by_key,
    get_final_plan,
    create_df,
    sort_nulls_first,
    rows,
    settings,
)

MANY_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
}


def reference_fingerprint(text):
    words = split_on_whitespace(text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3)) if words
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(value):
    return value - 2**64 * (value >= 2**63)


def reference_clusters(fingerprints, max_distance):
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return groups(len(fingerprints), edges)


@pytest.fixture(scope="module")
def corpus():
    rng, texts = random.Random(3), []
    for _ in range(15):
        words = generate_text(rng, 400).split()
        for _ in range(rng.randrange(1, 12)):
            words[rng.randrange(400)] = "changed"
            texts += [" ".join(words)] * rng.choice([1, 1, 3])
    rng.shuffle(texts)
    return [
        (doc_id, text, "s") for doc_id, text in enumerate(texts)
    ] + EDGE_CASE_DOCUMENTS


def test_assigns_fingerprint_and_min_doc_id_of_component(spark, corpus):
    fingerprints = [reference_fingerprint(text) for _, text, _ in corpus]
    expected = [
        (doc_id, signed(value), min_non_null(corpus[member][0] for member in cluster))
        for (doc_id, *_), value, cluster in zip(
            corpus, fingerprints, reference_clusters(fingerprints, 4)
        )
    ]
    assert rows(
        simhash.cluster_by_simhash(documents(spark, corpus))
    ) == sort_nulls_first(expected)


def test_deduplication_keeps_one_row_per_cluster(spark, corpus):
    docs_df = documents(spark, corpus)
    clusters = set(
        map(
            frozenset,
            reference_clusters([reference_fingerprint(row[1]) for row in corpus], 4),
        )
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert rows(deduplicated_df, "doc_id") == sort_nulls_first(
        (min_non_null(corpus[n][0] for n in cluster),) for cluster in clusters
    )


def test_deduplication_shuffles_documents_once(spark, corpus):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(simhash.drop_near_duplicates(documents(spark, corpus)))
    assert plan.partition("Scan")[0].count("Exchange") == 1


@pytest.mark.parametrize(
    ("max_distance", "block_rows"), [(0, 99), (3, 4096), (4, 4096), (4, 8)]
)
def test_components_match_brute_force_regardless_of_which_bits_differ(
    spark, max_distance, block_rows
):
    rng, fingerprints = random.Random(4), set()
    for _ in range(250):
        value = rng.getrandbits(64)
        flipped_bits = rng.sample(range(64), rng.randint(3, 5))
        fingerprints |= {value, value ^ sum(1 << bit for bit in flipped_bits)}
    fingerprints = sorted(
        fingerprints | {rng.getrandbits(18) << 34 for _ in range(120)}
    )
    df = create_df(
        spark, list(enumerate(map(signed, fingerprints))), "id long, fingerprint long"
    )
    with settings(spark, MANY_TASKS_CONF):
        components_df = simhash.fingerprint_components(df, max_distance, block_rows)
        actual = collect_by_key(components_df, "fingerprint", "component_id")
    assert actual == dict(
        zip(
            map(signed, fingerprints),
            map(min, reference_clusters(fingerprints, max_distance)),
        )
    )


def test_connected_components_converges_quickly_on_chain_and_star_graphs(
    spark, stored_plans
):
    chain_df = spark.range(20_000).selectExpr("id", "id + 1")
    star_df = spark.range(2, 20_000).selectExpr("-id", "-1L")
    with settings(spark, MANY_TASKS_CONF):
        components_df = connected_components(chain_df.union(star_df).repartition(8))
        assert rows(components_df.groupBy("component").count(), "count") == [
            (19_999,),
            (20_001,),
        ]
    assert len(stored_plans) < 25


def test_empty_input_returns_no_rows(spark):
    assert simhash.cluster_by_simhash(documents(spark, [])).isEmpty()
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
