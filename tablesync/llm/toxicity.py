"""Toxicity scoring with a factorization machine over hashed terms.

A text is represented as the set of its words and their stems, so that an insult has the same weight
regardless of text length. Besides a weight per term, the model learns pairwise interactions, such
as a derogatory word co-occurring with the name of a group.

The model is fitted on a bounded sample of labelled documents. Spark counts the sample's terms and
selects those associated with the label, either marginally or conditional on another selected term;
only their occurrences are collected to the driver. Terms with weaker associations are regularized
more strongly. Scoring is a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log,
    xxhash64,
)

from tablesync.llm.batches import (
    find_sorted_indices,
    split_ranges_by_size,
    slice_array_by_bytes,
)
from tablesync.llm.factorization import (
    FeatureSets,
    FactorizationMachine,
    RegularizationPenalties,
    fit_machine,
)
from tablesync.llm.sampling import sample_by_hash
from tablesync.llm.terms import hashed_terms, extract_term_sets
from tablesync.sources.folders import (
    Folder,
    materialize,
    materialize_measured,
    temporary_steps,
)

TOXICITY_THRESHOLD = 0.7

# Critical value of the G statistic at p = 0.001 with one degree of freedom.
_CHI2_CRITICAL_VALUE = 10.83
_PREFILTER_MASK = 2**20 - 1
# Each task that tests term pairs holds roughly this many examples' worth of terms.
_EXAMPLES_PER_PART = 2000
_OCCURRENCES_PER_SORT = 2**21
_MODEL_SCHEMA = "terms array<int>, bias array<double>, weights array<double>, factors array<array<double>>"


def _build_feature_sets(
    term_lists: pa.Array | pa.ChunkedArray, vocabulary: np.ndarray
) -> FeatureSets:
    """Map terms to vocabulary indices. A low-bit prefilter skips most out-of-vocabulary lookups."""
    terms = pc.list_flatten(term_lists).to_numpy()
    prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
    prefilter[vocabulary & _PREFILTER_MASK] = True
    candidate_idx = np.flatnonzero(prefilter[terms & _PREFILTER_MASK])
    feature = find_sorted_indices(vocabulary, terms[candidate_idx])
    ends = np.cumsum(pc.list_value_length(term_lists).to_numpy())
    row = np.searchsorted(ends, candidate_idx[feature >= 0], side="right")
    return FeatureSets(row, feature[feature >= 0], len(term_lists))


class ToxicityModel(NamedTuple):
    """A sorted vocabulary of term hashes and the factorization machine fitted on it."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null or empty text uses only the bias."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            batches = (
                _build_feature_sets(extract_term_sets(chunk), self.terms)
                for chunk in slice_array_by_bytes(texts)
            )
            return pa.array(
                np.concatenate(
                    [self.machine.forward(features)[0] for features in batches]
                )
            )

        return toxicity(text.cast("binary"))

    def save(self, folder: Folder) -> None:
        """Write the model to a new folder as one Parquet row, so later jobs need no labels."""
        params = {"terms": self.terms, **self.machine._asdict()}
        row = {name: values.tolist() for name, values in params.items()}
        folder.publish(folder.spark.createDataFrame([row], _MODEL_SCHEMA).coalesce(1))

    @classmethod
    def load(cls, folder: Folder) -> ToxicityModel:
        """Load a model written by :meth:`save`; it gives exactly the same scores."""
        row = folder.read().first()
        machine = FactorizationMachine(
            *(np.array(row[name], float) for name in FactorizationMachine._fields)
        )
        return cls(np.array(row["terms"], np.int32), machine)


def _g_statistic(cells: list[list[Column]]) -> Column:
    """Compute the likelihood-ratio (G) statistic for independence in a 2x2 contingency table."""

    def sum_xlogx(*counts: Column) -> Column:
        return sum(count * log(greatest(count, lit(1))) for count in counts)

    (a, b), (c, d) = cells
    return 2 * (
        sum_xlogx(a, b, c, d, a + b + c + d) - sum_xlogx(a + b, c + d, a + c, b + d)
    )


def _compute_adaptive_penalties(
    occurrences: np.ndarray, g_scores: np.ndarray
) -> RegularizationPenalties:
    """Compute per-term penalties, as in the adaptive elastic net (Zou and Zhang, 2009).

    Terms that are frequent relative to their G statistic are penalized heavily, so the common words
    of a long text cannot outweigh an insult. Highly predictive terms get mostly an L2 penalty, so
    co-occurring ones share the weight, and each still contributes when it appears alone.
    """
    penalty_scale = occurrences / g_scores
    return RegularizationPenalties(
        weight_l1=0.03 * penalty_scale,
        weight_l2=3 * penalty_scale / g_scores,
        factor_l2=4 + penalty_scale,
    )


def _score_marginal_terms(examples: DataFrame, rows: int, toxic_rows: int) -> DataFrame:
    """Return each ``term`` associated with the label, with its count ``n`` and G statistic ``g``."""
    counts = examples.select(explode("terms").alias("term"), "toxic").groupBy("term")
    counts = counts.agg(F.count("*").alias("n"), count_if("toxic").alias("toxic"))
    toxic = col("toxic")
    non_toxic = col("n") - col("toxic")
    g_score = _g_statistic(
        [[toxic, non_toxic], [toxic_rows - toxic, rows - toxic_rows - non_toxic]]
    )
    return counts.select("term", "n", g_score.alias("g")).filter(
        col("g") >= _CHI2_CRITICAL_VALUE
    )


def _max_g_within_groups(
    features: FeatureSets, labels: np.ndarray, groups: list[np.ndarray]
) -> np.ndarray:
    """Return each feature's maximum G statistic against the labels across the groups of rows."""
    packed = (2 * features.feature + labels[features.row]).astype(np.uint32)[
        np.argsort(features.row)
    ]
    packed_by_row = pa.LargeListArray.from_arrays(
        np.append(0, np.cumsum(np.bincount(features.row, minlength=features.rows))),
        packed,
    )
    xlogx = np.arange(features.rows + 1) * np.log(np.arange(features.rows + 1).clip(1))
    max_g = np.zeros(features.feature.max(initial=-1) + 1)
    for group in groups:
        entries = np.sort(packed_by_row.take(group).flatten().to_numpy())
        if not len(entries):
            continue
        starts = np.flatnonzero(np.append(True, (entries[1:] ^ entries[:-1]) > 1))
        n = np.diff(starts, append=len(entries))
        a = np.add.reduceat(entries & 1, starts, dtype=int)
        size = len(group)
        positives = int(labels[group].sum())
        c, d = positives - a, size - positives - n + a
        cells = xlogx[a] + xlogx[n - a] + xlogx[c] + xlogx[d] + xlogx[size]
        margins = (
            xlogx[n] + xlogx[size - n] + (xlogx[positives] + xlogx[size - positives])
        )
        np.maximum.at(max_g, entries[starts] >> 1, 2 * (cells - margins))
    return max_g


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate pairs of 32-bit integers; ``second`` must be non-negative."""
    pairs = np.sort(first.astype(np.int64) << 32 | second)
    pairs = np.append(pairs[:1], pairs[1:][pairs[1:] != pairs[:-1]])
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32)


def _score_conditional_terms(
    examples: DataFrame, training: pa.Table, selected_terms: np.ndarray
) -> DataFrame:
    """Score terms like :func:`_score_marginal_terms`, within examples containing a selected term.

    Every term is tested conditional on every selected term, so the G statistic is corrected for
    multiple comparisons. Terms are hash-partitioned across tasks, and term pairs are never
    materialized as rows: a batch of examples emits one posting list per term, regardless of the
    number of tasks.
    """
    sc = examples.sparkSession.sparkContext
    features = _build_feature_sets(training["terms"], selected_terms)
    labels = training["toxic"].to_numpy()
    rows_by_term = np.split(
        features.row[np.argsort(features.feature)],
        np.cumsum(np.bincount(features.feature)),
    )
    # Skip single-class groups, where a second term adds no information.
    mixed_groups = [
        rows.astype(np.int32)
        for rows in rows_by_term
        if 0 < labels[rows].sum() < len(rows)
    ]
    training_bc = sc.broadcast((training["ticket"].to_numpy(), labels, mixed_groups))
    num_partitions = max(sc.defaultParallelism, len(labels) // _EXAMPLES_PER_PART)

    def build_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        example_keys, _, _ = training_bc.value
        for batch in batches:
            rows = find_sorted_indices(example_keys, batch["ticket"].to_numpy())
            rows, term_lists = rows[rows >= 0], batch["terms"].filter(rows >= 0)
            sizes = pc.list_value_length(term_lists).to_numpy()
            for start, stop in split_ranges_by_size(sizes, _OCCURRENCES_PER_SORT):
                chunk = slice(start, stop)
                term, row = _distinct_pairs(
                    term_lists[chunk].flatten().to_numpy(),
                    rows[chunk].repeat(sizes[chunk]),
                )
                terms, starts = np.unique(term, return_index=True)
                postings = pa.ListArray.from_arrays(np.append(starts, len(row)), row)
                yield pa.record_batch(
                    {"part": terms % num_partitions, "term": terms, "holders": postings}
                )

    def score_partition(partition: pa.Table) -> pa.Table:
        example_keys, is_toxic, groups = training_bc.value
        terms, feature = np.unique(partition["term"].to_numpy(), return_inverse=True)
        feature = feature.repeat(pc.list_value_length(partition["holders"]).to_numpy())
        row, feature = _distinct_pairs(
            pc.list_flatten(partition["holders"]).to_numpy(), feature
        )
        g = _max_g_within_groups(
            FeatureSets(row, feature, len(example_keys)), is_toxic, groups
        )
        g -= 2 * np.log(max(len(groups), 1))
        term_scores = pa.table({"term": terms, "n": np.bincount(feature), "g": g})
        return term_scores.filter(pa.array(g >= _CHI2_CRITICAL_VALUE))

    inverted_index = examples.mapInArrow(
        build_postings, "part int, term int, holders array<int>"
    )
    return inverted_index.groupBy("part").applyInArrow(
        score_partition, "term int, n long, g double"
    )


def _collect_training_set(
    examples: DataFrame, terms: np.ndarray, max_examples: int
) -> pa.Table:
    """Collect distinct examples, sorted by their ``ticket`` hash and restricted to ``terms``."""

    @arrow_udf("array<int>")
    def filter_to_vocabulary(term_lists: pa.Array) -> pa.Array:
        features = _build_feature_sets(term_lists, terms)
        offsets = np.searchsorted(features.row, np.arange(features.rows + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, terms[features.feature])

    deduplicated = examples.select(
        "ticket", "toxic", filter_to_vocabulary("terms").alias("terms")
    ).distinct()
    return deduplicated.orderBy("ticket").limit(max_examples).toArrow()


def _select_informative_terms(
    term_scores: DataFrame, max_terms: int, max_occurrences: int
) -> tuple[np.ndarray, RegularizationPenalties]:
    """Select the top-scoring terms within the limits and return them sorted, with their penalties.

    Terms with the highest G statistic per occurrence take priority, so a common word that is only
    slightly more frequent under one label never displaces a rare, highly predictive one.
    """
    max_scores = term_scores.groupBy("term").agg(
        F.max("n").alias("n"), F.max("g").alias("g")
    )
    top_terms = max_scores.orderBy(desc("g"), "term").limit(max_terms).toArrow()
    terms, occurrences, g = (column.to_numpy() for column in top_terms.columns)
    order = np.argsort(-g / occurrences, kind="stable")
    selected = order[np.cumsum(occurrences[order]) <= max_occurrences]
    selected = selected[np.argsort(terms[selected])]
    return terms[selected], _compute_adaptive_penalties(
        occurrences[selected], g[selected]
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 32_768,
    max_occurrences: int = 2_000_000,
    rank: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the texts of at most ``max_examples`` labelled ids, sampled by hash.

    The vocabulary has at most ``max_terms`` terms, each with ``rank`` factors, which together occur
    at most ``max_occurrences`` times in the examples.

    Null ids and null labels are ignored. An id with conflicting labels counts as toxic. Duplicate
    rows count once when fitting the factorization machine. With no examples, every text scores 0.5.
    """
    doc_labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("boolean").alias("toxic")
    )
    doc_labels = doc_labels.dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
    sample = broadcast(
        sample_by_hash(doc_labels, xxhash64("id"), max_examples, doc_labels.count())
    )
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text")).join(
        sample, "id"
    )
    hashed = texts.select(
        xxhash64("text", "id").alias("ticket"),
        "toxic",
        hashed_terms(col("text")).alias("terms"),
    )
    with temporary_steps():
        examples, rows, toxic_rows = materialize_measured(
            hashed, F.count("*"), count_if("toxic")
        )
        marginal_scores = materialize(_score_marginal_terms(examples, rows, toxic_rows))
        terms, _ = _select_informative_terms(
            marginal_scores, max_terms, max_occurrences
        )
        conditional_scores = _score_conditional_terms(
            examples, _collect_training_set(examples, terms, max_examples), terms
        )
        terms, penalties = _select_informative_terms(
            marginal_scores.union(conditional_scores), max_terms, max_occurrences
        )
        training = _collect_training_set(examples, terms, max_examples)
    features = _build_feature_sets(training["terms"], terms)
    return ToxicityModel(
        terms, fit_machine(features, training["toxic"].to_numpy(), penalties, rank)
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that score below the threshold, with all their columns.

    Documents scoring exactly the threshold are dropped. Scores depend only on the text, so
    duplicate rows are kept or dropped together, and nulls in other columns have no effect. Empty
    input gives an empty result.
    """
    return docs.filter(model.score(col(text_col)) < threshold)
