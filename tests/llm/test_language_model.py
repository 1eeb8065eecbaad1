"""Check language model scores against a reference context tree and a unigram baseline."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat, when

from tablesync.llm import queries
from tablesync.llm.language_model import TreeSettings, score_texts
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, split_on_whitespace
from tests.support import sort_nulls_first, rows

END, RARE = "", None
SETTINGS = TreeSettings(context_count=15, follower_count=3)


class ReferenceContextTree:
    """Pure-Python reference model that computes each context's distribution by definition."""

    def __init__(self, texts):
        self.counts = Counter(
            token for text in texts for token in [*split_on_whitespace(text), END]
        )
        self.mass = self.counts.total() + 0.5 * (len(self.counts) + 1)
        self.symbols = {END} | {
            w for w, n in self.counts.items() if n >= SETTINGS.context_count
        }
        followers = defaultdict(Counter)
        for context, symbol, _ in (step for text in texts for step in self.steps(text)):
            for start in range(len(context)):
                followers[context[start:]][symbol] += 1
        self.followers = {
            c: n for c, n in followers.items() if n.total() >= SETTINGS.context_count
        }
        self.distribution = cache(self.distribution)
        self.nodes = {
            c[n:] for c in self.followers if self.diverges(c) for n in range(len(c))
        }

    def steps(self, text):
        context = (END,)
        for token in [*split_on_whitespace(text), END]:
            symbol = token if token in self.symbols else RARE
            yield context, symbol, token
            context = (*context, symbol)[-SETTINGS.max_depth :]

    def base(self, token):
        return (self.counts[token] + 0.5) / self.mass

    def listed(self, context):
        return {
            s: n
            for s, n in self.followers[context].items()
            if n >= SETTINGS.follower_count
        }

    def distribution(self, context):
        if not context:
            unigram_probs = {symbol: self.base(symbol) for symbol in self.symbols}
            return unigram_probs | {RARE: 1 - sum(unigram_probs.values())}
        parent_probs = self.distribution(context[1:])
        frequent_counts = self.listed(context)
        total = self.followers[context].total()
        backoff_scale = (total - sum(frequent_counts.values())) / sum(
            p for s, p in parent_probs.items() if s not in frequent_counts
        )
        adjusted_counts = {
            s: (
                frequent_counts[s] - SETTINGS.discount
                if s in frequent_counts
                else backoff_scale * p
            )
            for s, p in parent_probs.items()
        }
        return {
            s: (adjusted_counts[s] + SETTINGS.discount * len(frequent_counts) * p)
            / total
            for s, p in parent_probs.items()
        }

    def diverges(self, context):
        probs = self.distribution(context)
        parent_probs = self.distribution(context[1:])
        assert sum(probs.values()) == pytest.approx(1)
        log_likelihood_gain = sum(
            n * math.log(probs[s] / parent_probs[s])
            for s, n in self.followers[context].items()
        )
        return 2 * log_likelihood_gain > 2 * len(self.listed(context)) + 10.83

    def score(self, text):
        log_prob = 0
        for context, symbol, token in self.steps(text):
            while context and context not in self.nodes:
                context = context[1:]
            emission_prob = self.base(token) / self.distribution(())[symbol]
            log_prob += math.log10(self.distribution(context)[symbol] * emission_prob)
        return log_prob


def generate_sentence(rng):
    """Generate a synthetic sentence whose object depends on the subject three words earlier."""
    subject, obj = rng.choice([("Cats", "fish"), ("dogs", "bones"), ("bees", "clover")])
    return f"{subject} really like {obj} w{int(rng.paretovariate(0.4))}"


@pytest.mark.parametrize("broadcast", [{}, {"common_share": 0.01}, {"common_share": 1}])
def test_scores_match_reference_model(spark, broadcast):
    rng = random.Random(6)
    texts = [
        " ".join(generate_sentence(rng) for _ in range(rng.randrange(6)))
        for _ in range(700)
    ]
    content = [(n, text, "s") for n, text in enumerate(texts)] + EDGE_CASE_DOCUMENTS
    held_out_ids = {
        doc_id for doc_id, *_ in content if doc_id is not None and doc_id % 5 == 1
    }
    tree = ReferenceContextTree(
        [text for doc_id, text, _ in content if doc_id not in held_out_ids]
    )
    assert ("cats", "really", "like") in tree.nodes
    assert ("cats", "really") in tree.followers.keys() - tree.nodes

    expected = []
    for doc_id, text, _ in content:
        tokens = [*split_on_whitespace(text), END]
        counts = (
            len(tokens),
            sum(token in tree.counts for token in tokens),
            tree.counts.total(),
        )
        base_score = sum(math.log10(tree.base(token)) for token in tokens)
        expected.append(
            (doc_id, doc_id in held_out_ids, *counts, base_score, tree.score(text))
        )
    settings = replace(SETTINGS, **broadcast)
    actual = rows(
        score_texts(documents(spark, content), col("doc_id") % 5 == 1, settings)
    )
    assert actual == [pytest.approx(row) for row in sort_nulls_first(expected)]


def test_learns_repeated_phrase_despite_large_corpus_and_long_words(spark):
    # The synthetic phrase occurs 20 times among five million other training words.
    phrase = f"blorp {'zorg' * 20} frell quuns"
    text = when(col("id") <= 20, phrase).otherwise(repeat(lit("a b "), 1000))
    docs_df = spark.range(2521).select(col("id").alias("doc_id"), text.alias("text"))
    held_out_df = score_texts(docs_df, col("doc_id") == 0).filter("held_out")
    [(base_score, score)] = rows(held_out_df, "base_score", "score")
    assert base_score < -20
    assert score == pytest.approx(math.log10(20 / 2520), abs=0.2)


def test_context_tree_outperforms_unigram_baseline_on_held_out_documents(
    spark, data_dir
):
    held_out_df = queries.language_model_scores(spark, data_dir).filter("held_out")
    [(base_score, score, max_score)] = rows(
        held_out_df.agg(F.sum("base_score"), F.sum("score"), F.max("score"))
    )
    assert base_score < score and max_score < 0


@pytest.mark.parametrize("content", [[], EDGE_CASE_DOCUMENTS])
def test_all_tokens_are_unknown_without_training_data(spark, content):
    scored_df = score_texts(documents(spark, content), lit(True))
    actual = rows(scored_df, "n_known", "train_tokens", "base_score", "score")
    assert actual == [(0, 0, 0.0, 0.0)] * len(content)
