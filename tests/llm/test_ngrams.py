"""Check that n-gram totals are exact for any bucket count and intermediate rows scale linearly."""

import numpy as np
import pytest
from pyspark.sql import PandasCogroupedOps

from tablesync.llm import ngrams
from tests.llm.support import capture_row_counts
from tests.support import create_df, rows

TEXTS_SCHEMA = "serial long, symbols binary"
WEIGHTS_SCHEMA = "gram array<int>, weight double"


def random_texts(count):
    symbols = np.random.default_rng(count).integers(1, 2000, (count, 399)).tolist()
    return {(n % 3 << 33) + n: [*text, ngrams.END] for n, text in enumerate(symbols)}


def totals(spark, texts, weights):
    encoded_rows = [
        (serial, np.array(text, ngrams.SYMBOL_DTYPE).tobytes())
        for serial, text in texts.items()
    ]
    corpus_df = create_df(spark, encoded_rows, TEXTS_SCHEMA).coalesce(1)
    weights_df = create_df(
        spark,
        [(list(ngram), weight) for ngram, weight in weights.items()],
        WEIGHTS_SCHEMA,
    )
    return rows(
        ngrams.NgramPartitioner.of(corpus_df, sum(map(len, texts.values())), 2).totals(
            corpus_df, weights_df
        )
    )


def reference_total_weight(text, weights):
    bigrams = zip([ngrams.END, *text], text)
    return sum(
        weights.get(bigram[:1], 0) + weights.get(bigram, 0) for bigram in bigrams
    )


def test_intermediate_row_count_scales_linearly_with_corpus_size(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "BUCKET_WINDOWS", 1024)
    row_counts = capture_row_counts(monkeypatch, PandasCogroupedOps, "applyInArrow")
    weights = {(a,): 1 / (a + 1) for a in range(2000)}
    weights |= {(a, b): -0.25 for a in range(60) for b in range(60)}
    for texts in map(random_texts, (200, 800)):
        expected = [
            (n, pytest.approx(reference_total_weight(texts[n], weights)))
            for n in sorted(texts)
        ]
        assert totals(spark, texts, weights) == expected
    small_count, large_count = row_counts
    assert large_count < 4.5 * small_count


def test_omits_texts_without_weighted_ngrams(spark):
    texts = {1: [5, 6, 5, 6, ngrams.END], 2: [7, ngrams.END], 3: [ngrams.END]}
    unused_weights = {(symbol,): 1.0 for symbol in range(100, 200)}
    assert totals(spark, texts, {(5, 6): 0.5, **unused_weights}) == [(1, 1.0)]
