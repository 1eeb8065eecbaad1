"""Check that the factorization machine learns term interactions and is accurate on held-out data."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tablesync.llm import queries, toxicity
from tablesync.llm.factorization import FeatureSets, FactorizationMachine
from tablesync.sources.dataset import read_table
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    capture_row_counts,
)
from tests.support import create_df, rows

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic (insult, group) pairs. Each insult is toxic only when it co-occurs with its target
# group, an interaction that a linear bag-of-words model cannot represent.
TOXIC_PAIRS = [("blorp", "zorgs"), ("frell", "quuns")]
HARMLESS_PAIRS = [("blorp", "quuns"), ("frell", "zorgs"), ("", "")]


def generate_labelled_texts(count, seed):
    rng = random.Random(seed)
    pairs = rng.choices(TOXIC_PAIRS + HARMLESS_PAIRS, [1, 1, 1, 1, 4], k=count)
    texts = [f"{a.upper()}! {generate_text(rng, 20)} {b}." for a, b in pairs]
    return [
        (n, text, int(pair in TOXIC_PAIRS))
        for n, (text, pair) in enumerate(zip(texts, pairs))
    ]


def fitted(spark, examples, **options):
    docs_df = documents(
        spark, [(n, text, "s") for n, text, _ in examples] + EDGE_CASE_DOCUMENTS
    )
    labels = [(n, label) for n, _, label in examples] + [
        (None, 1),
        (9001, 0),
        (9002, None),
        (9007, 0),
    ]
    return toxicity.fit_toxicity(
        docs_df, create_df(spark, labels * 2, LABELS_SCHEMA), **options
    )


def compute_accuracy(spark, model):
    held_out_df = create_df(
        spark,
        generate_labelled_texts(400, seed=2),
        "doc_id long, text string, toxic int",
    )
    predicted = (model.score(col("text")) >= toxicity.TOXICITY_THRESHOLD).cast("int")
    return np.mean(rows(held_out_df, predicted == col("toxic")))


@pytest.fixture(scope="module")
def model(spark):
    return fitted(spark, generate_labelled_texts(1500, seed=1))


def test_learns_interactions_that_linear_model_cannot(spark, model):
    assert compute_accuracy(spark, model) == 1
    assert (
        compute_accuracy(
            spark, fitted(spark, generate_labelled_texts(1500, seed=1), rank=0)
        )
        < 0.9
    )


def test_learns_interaction_for_term_with_no_marginal_effect(spark):
    # Synthetic terms. The group term "zorgs" appears in half of the texts in each class.
    cases = [
        ("blorp zorgs", 1),
        ("frell", 1),
        ("blorp", 0),
        *[("zorgs", 0)] * 3,
        *[("", 0)] * 2,
    ]
    rng = random.Random(4)
    examples = [
        (n, f"{words} {generate_text(rng, 20)}", label)
        for n, (words, label) in enumerate(cases * 220)
    ]
    held_out_df = create_df(
        spark, examples[1600:], "doc_id long, text string, toxic int"
    )
    non_toxic_df = toxicity.drop_toxic(held_out_df, fitted(spark, examples[:1600]))
    assert rows(non_toxic_df) == rows(held_out_df.filter("toxic = 0"))


def test_pair_search_intermediate_row_count_scales_linearly(spark, model, monkeypatch):
    monkeypatch.setattr(toxicity, "_EXAMPLES_PER_PART", 10)
    row_counts = capture_row_counts(monkeypatch, type(spark.range(0)), "mapInArrow")
    _, partitioned_model = (
        fitted(spark, generate_labelled_texts(count, seed=1)) for count in (300, 1500)
    )
    small_count, large_count = row_counts
    assert large_count <= 5 * small_count
    assert np.array_equal(partitioned_model.terms, model.terms)
    assert np.array_equal(partitioned_model.machine.weights, model.machine.weights)


def test_save_and_load_preserves_scores(spark, model, out):
    docs_df = create_df(
        spark,
        generate_labelled_texts(50, seed=3),
        "doc_id long, text string, toxic int",
    )
    bias_only_machine = FactorizationMachine(np.ones(1), np.zeros(0), np.zeros((4, 0)))
    models = {
        "fitted": model,
        "bare": toxicity.ToxicityModel(model.terms[:0], bias_only_machine),
    }
    for name, original in models.items():
        original.save(out / name)
        loaded = toxicity.ToxicityModel.load(out / name)
        assert rows(docs_df, loaded.score(col("text"))) == rows(
            docs_df, original.score(col("text"))
        )


def test_drops_long_toxic_document_and_keeps_edge_case_documents(spark, model):
    docs_df = documents(
        spark, [(1, f"zorgs {LONG_TEXT} blorp", "s"), *EDGE_CASE_DOCUMENTS]
    )
    assert rows(toxicity.drop_toxic(docs_df, model)) == rows(
        documents(spark, EDGE_CASE_DOCUMENTS)
    )


def test_training_respects_size_limits_and_is_deterministic(spark, monkeypatch):
    training_sets = []
    original_fit = toxicity.fit_machine
    monkeypatch.setattr(
        toxicity,
        "fit_machine",
        lambda features, *args: training_sets.append(features)
        or original_fit(features, *args),
    )
    examples = generate_labelled_texts(1500, seed=1)
    first_model, second_model = (
        fitted(spark, ordered_examples, max_examples=600, max_terms=3)
        for ordered_examples in (examples, examples[::-1])
    )
    fitted(spark, examples, max_occurrences=400)
    assert (training_sets[0].rows, len(first_model.terms)) == (600, 3)
    assert np.array_equal(first_model.machine.weights, second_model.machine.weights)
    assert 0 < len(training_sets[2].feature) <= 400


@pytest.mark.parametrize("content", [[], EDGE_CASE_DOCUMENTS])
def test_all_scores_are_one_half_without_labels(spark, content):
    docs_df = documents(spark, content)
    model = toxicity.fit_toxicity(docs_df, create_df(spark, [], LABELS_SCHEMA))
    assert rows(docs_df, model.score(col("text"))) == [(0.5,)] * len(content)


def test_forward_matches_pairwise_sum_and_gradient_matches_finite_difference():
    rng = np.random.default_rng(1)
    machine = FactorizationMachine(
        *(rng.normal(0, 0.5, shape) for shape in (1, 5, (3, 5)))
    )
    active_indices = [0, 2, 3]
    features = FeatureSets(np.zeros(3, int), np.array(active_indices), 1)
    pairwise_sum = sum(
        machine.factors[:, i] @ machine.factors[:, j]
        for i, j in combinations(active_indices, 2)
    )
    probability = 1 / (
        1
        + np.exp(-(machine.bias + machine.weights[active_indices].sum() + pairwise_sum))
    )
    assert machine.forward(features)[0] == pytest.approx(probability)

    gradient = machine.gradient(features, np.ones(1)).factors[1, 2]
    machine.factors[1, 2] += 1e-6
    assert np.log(probability / machine.forward(features)[0]) / 1e-6 == pytest.approx(
        gradient, rel=1e-3
    )


def test_recall_and_false_positive_rate_on_held_out_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scored_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    positive_rate_by_label = dict(
        rows(labelled_df.groupBy("toxic").agg(avg("predicted")))
    )
    assert positive_rate_by_label[1] > 0.82
    assert positive_rate_by_label[0] < 0.005
