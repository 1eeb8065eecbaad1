"""Check source mixing against a pure-Python reference that sorts each source by sampling key."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when

from tablesync.llm import mixing
from tablesync.operators.skew import SLICE_ROWS_SETTING
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    split_on_whitespace,
)
from tests.support import collect_by_key, rows, settings


def reference_mixing_targets(sizes, weights, budget, max_epochs):
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = budget - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        sources_over_cap = [
            source
            for source in uncapped_weights
            if targets[source] > max_epochs * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | targets
        capped_targets |= {
            source: max_epochs * sizes[source] for source in sources_over_cap
        }


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["a", "b", "Z", "é", None]
    random_docs = [
        (n, generate_text(rng, rng.randrange(200)), rng.choice(sources))
        for n in range(900)
    ]
    return random_docs + EDGE_CASE_DOCUMENTS


@pytest.mark.parametrize("share", [0.3, 1.0, 5.0])
def test_plan_selects_full_epochs_then_lowest_sampling_keys(spark, corpus, share):
    keyed_df = mixing.assign_sampling_keys(documents(spark, corpus))
    plan_df = mixing.plan_mix(keyed_df, mixing.cyclic_weights([1, 2, 3]), share)

    sizes = Counter()
    for _, text, source in corpus:
        sizes[source] += len(split_on_whitespace(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + index % 3 for index, source in enumerate(sorted_sources)}
    targets = reference_mixing_targets(sizes, weights, share * sizes.total(), 3)
    per_source_df = plan_df.select("source", "source_size", "target").distinct()
    assert collect_by_key(per_source_df, "source", "source_size") == dict(sizes)
    assert collect_by_key(per_source_df, "source", "target") == pytest.approx(targets)

    expected = Counter()
    cumulative_sizes = defaultdict(int)
    for _, doc_id, source, size in rows(keyed_df, "key", "id", "source", "size"):
        epochs, remainder = divmod(targets[source], sizes[source] or 1)
        expected[
            doc_id,
            source,
            size * (epochs + (cumulative_sizes[source] + size / 2 <= remainder)),
        ] += 1
        cumulative_sizes[source] += size
    assert Counter(rows(plan_df, "id", "source", expr("size * copies"))) == expected


def test_mix_matches_plan_regardless_of_partitioning(spark, corpus):
    docs_df = documents(spark, corpus)
    weight = mixing.cyclic_weights([1, 2, 3])
    planned_copies = Counter()
    for doc_id, copies in rows(
        mixing.plan_mix(mixing.assign_sampling_keys(docs_df), weight), "id", "copies"
    ):
        planned_copies[doc_id] += copies
    mixed_df = mixing.mix(mixing.assign_sampling_keys(docs_df.repartition(5)), weight)
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(doc_id for (doc_id,) in rows(mixed_df, "doc_id")) == planned_copies


def test_samples_documents_in_proportion_to_quality(spark):
    docs_df = documents(spark, [(doc_id, "two words", "s") for doc_id in range(6000)])
    keyed_df = mixing.assign_sampling_keys(
        docs_df, when(col("doc_id") % 2 == 0, 0.8).otherwise(0.2)
    )
    sampled = rows(mixing.mix(keyed_df, lit(1), share=0.05), col("doc_id") % 2)
    assert len(sampled) == 300
    assert sampled.count((0,)) == pytest.approx(240, abs=25)


def test_budget_cutoff_can_fall_between_duplicate_rows(spark):
    docs_df = documents(
        spark, [(1, "same row", "s")] * 100 + [(2, "left out", "other")]
    )
    mixed_df = mixing.mix(
        mixing.assign_sampling_keys(docs_df), mixing.named_weights({"s": 1}), share=0.37
    )
    assert rows(mixed_df, "doc_id") == [(1,)] * 37


def test_heavily_duplicated_row_is_spread_across_partitions(spark):
    docs_df = documents(spark, [(None, "same row", "s")] * 4000)
    small_tasks_conf = {
        SLICE_ROWS_SETTING: "50",
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, small_tasks_conf):
        mixed_df = mixing.mix(mixing.assign_sampling_keys(docs_df), lit(1), share=0.75)
        rows_per_partition = Counter(rows(mixed_df, spark_partition_id()))
    assert rows_per_partition.total() == 3000
    assert max(rows_per_partition.values()) < 1500


@pytest.mark.parametrize("content", [[], [(1, None, None), (2, " ", "s")]])
def test_samples_nothing_when_corpus_has_no_words(spark, content):
    plan_df = mixing.plan_mix(
        mixing.assign_sampling_keys(documents(spark, content)), lit(1)
    )
    assert rows(plan_df, "target", "copies") == [(0.0, 0)] * len(content)
