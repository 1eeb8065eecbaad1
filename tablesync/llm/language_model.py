"""Text scoring with a word-level probabilistic suffix tree trained on the corpus itself.

The root is a unigram model over the full training vocabulary, with additive smoothing of 0.5. The
vocabulary grows with the corpus and stays distributed. Deeper nodes are frequent contexts whose
next-word distribution diverges from that of their suffix (:mod:`tablesync.llm.suffix_tree`). These
nodes map all rare words to a single symbol, whose probability is split using the unigram model.

The count thresholds for words and contexts are independent of corpus size, so the tree also grows
with the corpus. It is stored as a table and joined to the texts' n-grams
(:mod:`tablesync.llm.ngrams`). Only hot keys (common words and n-grams) are broadcast; the rest are
looked up with joins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    shiftright,
    size,
    struct,
    when,
    zeroifnull,
)

from tablesync.llm import suffix_tree
from tablesync.llm.batches import to_flat_bytes, from_flat_bytes, slice_batches_by_bytes
from tablesync.llm.ngrams import SYMBOL_DTYPE, NgramPartitioner
from tablesync.sources.folders import materialize, materialize_measured, temporary_steps

PSEUDO_COUNT = 0.5

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""
# Longer words are always looked up with a join, which bounds the broadcast size.
_MAX_COMMON_WORD_BYTES = 48
_CODE_DTYPE = np.dtype("<u4")
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class TreeSettings:
    """Depth, frequency and smoothing settings for the suffix tree.

    A context has up to ``max_depth`` tokens and must occur at least ``context_count`` times; words
    below that count are treated as rare. A next token is stored if it follows the context at least
    ``follower_count`` times, and ``discount`` is subtracted from its count. Words making up at
    least ``common_share`` of all tokens are broadcast, which does not affect scores.
    """

    max_depth: int = 3
    context_count: int = 20
    follower_count: int = 4
    discount: float = 0.9
    common_share: float = 1e-6

    def __post_init__(self) -> None:
        if self.follower_count > self.context_count:
            raise ValueError("a follower must qualify no later than a context")
        if not 0 < self.discount < self.follower_count or self.common_share <= 0:
            raise ValueError(
                "common_share must be positive, and discount below follower_count"
            )


def _materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and have Spark clean up its shuffle files before the next step."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def _materialization_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete intermediate results on exit, except those materialized by the yielded function."""
    materialize_output = partial(copy_context().run, _materialize)
    with temporary_steps():
        yield materialize_output


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split texts into ASCII-lowercased words, appending a space to produce the empty end token."""
    lowercased = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
    terminated = pc.binary_join_element_wise(lowercased, _END_TOKEN, " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_bytes(batches, "text"):
        word_counts = pc.value_counts(_tokenize(batch["text"]).flatten())
        yield pa.record_batch(word_counts.flatten(), names=["word", "count"])


def _encode(
    batches: Iterable[pa.RecordBatch], common: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its token ``codes`` and a list of its uncommon words."""
    for batch in slice_batches_by_bytes(batches, "text"):
        tokens = _tokenize(batch["text"])
        offsets = tokens.offsets.to_numpy().astype(np.int64)
        codes = (
            pc.index_in(tokens.values, common.value)
            .fill_null(len(common.value))
            .to_numpy()
        )
        packed = from_flat_bytes(
            codes.astype(_CODE_DTYPE), offsets * _CODE_DTYPE.itemsize, pa.large_binary()
        )
        uncommon_idx = np.flatnonzero(codes == len(common.value))
        uncommon = pa.ListArray.from_arrays(
            np.searchsorted(uncommon_idx, offsets), tokens.values.take(uncommon_idx)
        )
        encoded = batch.drop_columns("text").append_column(
            "codes", packed.cast(pa.binary())
        )
        yield encoded.append_column("others", uncommon)


def _unpack_codes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_flat_bytes(batch["codes"])
    return data.view(_CODE_DTYPE).astype(np.int64), offsets // _CODE_DTYPE.itemsize


def _sum_common_log_counts(
    batches: Iterable[pa.RecordBatch], log_counts: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Count each text's total and common tokens, and sum the common tokens' log counts."""
    for batch in slice_batches_by_bytes(batches, "codes"):
        codes, offsets = _unpack_codes(batch)
        token_metrics = {
            "n_tokens": np.ones_like(codes),
            "n_common": (codes < len(log_counts.value) - 1).astype(np.int64),
            "log_common": log_counts.value[codes],
        }
        scored = batch.drop_columns("codes")
        for name, values in token_metrics.items():
            scored = scored.append_column(
                name, pa.array(np.add.reduceat(values, offsets[:-1]))
            )
        yield scored


def _collect_common_words(vocab_df: DataFrame, is_common: Column) -> pa.Table:
    """Collect the common words and their counts, end token first, then by descending count."""
    common = (
        vocab_df.filter(is_common)
        .withColumn("is_end", F.col("word") == _END_TOKEN)
        .toArrow()
    )
    return common.sort_by(
        [(name, "descending") for name in ("is_end", "count", "word")]
    )


def _codes_to_symbols(
    batches: Iterable[pa.RecordBatch], other: int, rare: int
) -> Iterator[pa.RecordBatch]:
    """Convert token codes to symbols, filling in uncommon words from the ``joined`` column."""
    for batch in slice_batches_by_bytes(batches, "codes"):
        codes, offsets = _unpack_codes(batch)
        symbols = np.minimum(codes, rare).astype(SYMBOL_DTYPE)
        uncommon_idx = np.flatnonzero(codes == other)
        sizes = pc.list_value_length(batch["joined"]).fill_null(0).to_numpy()
        positions, joined_symbols = (
            field.to_numpy() for field in batch["joined"].flatten().flatten()
        )
        symbols[
            uncommon_idx[
                np.repeat(np.searchsorted(uncommon_idx, offsets[:-1]), sizes)
                + positions
            ]
        ] = joined_symbols
        packed = from_flat_bytes(
            symbols, offsets * SYMBOL_DTYPE.itemsize, pa.large_binary()
        )
        yield batch.select(["serial", "held_out"]).append_column(
            "symbols", packed.cast("binary")
        )


def _assign_symbols(words_df: DataFrame, first_symbol: int) -> DataFrame:
    """Assign each word a unique ``symbol``, starting from ``first_symbol``."""
    indexed_df = materialize(
        words_df.withColumn("symbol", monotonically_increasing_id())
    )
    # The low 33 bits hold the row number and the rest the partition id. Interleave for compact ids.
    partition = shiftright("symbol", 33)
    row = F.col("symbol") % 2**33
    num_partitions, max_rows = indexed_df.agg(
        *(zeroifnull(F.max(col)) + 1 for col in (partition, row))
    ).first()
    if first_symbol + num_partitions * max_rows > np.iinfo(SYMBOL_DTYPE).max:
        raise OverflowError("there are more frequent words than symbols")
    return indexed_df.withColumn(
        "symbol", (first_symbol + row * num_partitions + partition).cast("int")
    )


def _compute_log_ratios(
    texts_df: DataFrame, num_tokens: int, unigram_prob: Column, settings: TreeSettings
) -> DataFrame:
    """Fit the tree and return each text's ``weight``: log10(tree prob / unigram prob)."""
    if settings.max_depth < 1:
        return texts_df.select("serial", lit(0.0).alias("weight"))
    ngrams = NgramPartitioner.of(texts_df, num_tokens, settings.max_depth + 1)
    smoothing = (settings.context_count, settings.discount)
    with _materialization_scope() as materialize_output:
        counts_df = _materialize(
            ngrams.counts(texts_df.filter("not held_out"), settings.follower_count)
        )
        levels = [
            counts_df.filter(size("gram") == 1).withColumn("probability", unigram_prob)
        ]
        for depth in range(1, settings.max_depth + 1):
            levels.append(
                _materialize(
                    suffix_tree.fit_level(levels[-1], counts_df, depth, *smoothing)
                )
            )
        weights_df = materialize_output(suffix_tree.compute_pruned_weights(levels[1:]))
    return ngrams.totals(texts_df, weights_df)


def _lookup_uncommon_words(encoded_df: DataFrame, vocab_df: DataFrame) -> DataFrame:
    """Return the count, summed log counts and symbols of in-vocabulary uncommon words per text."""
    uncommon_df = encoded_df.select(
        "serial", posexplode("others").alias("place", "word")
    )
    log_counts = F.sum(log10(F.col("count") + PSEUDO_COUNT)).alias("log_others")
    symbols = collect_list(when(F.col("symbol").isNotNull(), struct("place", "symbol")))
    matches_by_text = uncommon_df.join(vocab_df, "word").groupBy("serial")
    return matches_by_text.agg(
        count("*").alias("n_others"), log_counts, symbols.alias("joined")
    )


def _compute_unigram_scores(
    texts_df: DataFrame,
    settings: TreeSettings,
    materialize_output: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame, int, Column]:
    """Return base scores, symbol sequences, total token count and a unigram probability column."""
    sc = texts_df.sparkSession.sparkContext
    train_df = texts_df.filter("not held_out").select("text")
    partial_counts_df = train_df.mapInArrow(_count_words, "word string, count long")
    vocab_df = _materialize(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    num_train_tokens, vocab_size = vocab_df.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    smoothed_total = num_train_tokens + PSEUDO_COUNT * (vocab_size + 1)

    is_hot = F.col("count") >= max(
        settings.follower_count, settings.common_share * num_train_tokens
    )
    is_short = octet_length("word") <= _MAX_COMMON_WORD_BYTES
    is_common = (F.col("word") == _END_TOKEN) | (is_hot & is_short)
    common = _collect_common_words(vocab_df, is_common)
    counts = common["count"].to_numpy()
    key_schema = f"id {texts_df.dtypes[0][1]}, held_out boolean, serial long"
    encode = partial(_encode, common=sc.broadcast(common["word"].combine_chunks()))
    indexed_df = texts_df.withColumn("serial", monotonically_increasing_id())
    encoded_df, code_bytes = materialize_measured(
        indexed_df.mapInArrow(
            encode, f"{key_schema}, codes binary, others array<string>"
        ),
        zeroifnull(F.sum(octet_length("codes"))),
    )
    broadcast_log_counts = sc.broadcast(np.append(np.log10(counts + PSEUDO_COUNT), 0.0))
    common_stats_df = encoded_df.drop("others").mapInArrow(
        partial(_sum_common_log_counts, log_counts=broadcast_log_counts),
        f"{key_schema}, n_tokens long, n_common long, log_common double",
    )

    rare_symbol = 1 + int(np.count_nonzero(counts[1:] >= settings.context_count))
    uncommon_df = vocab_df.filter(~is_common)
    is_frequent = F.col("count") >= settings.context_count
    uncommon_symbols_df = _assign_symbols(
        uncommon_df.filter(is_frequent), rare_symbol + 1
    )
    uncommon_df = uncommon_symbols_df.unionByName(
        uncommon_df.filter(~is_frequent), allowMissingColumns=True
    )
    uncommon_stats_df = _materialize(_lookup_uncommon_words(encoded_df, uncommon_df))
    codes_df = encoded_df.select("serial", "held_out", "codes")
    codes_df = codes_df.join(
        uncommon_stats_df.select("serial", "joined"), "serial", "left"
    )
    to_symbols = partial(_codes_to_symbols, other=len(counts), rare=rare_symbol)
    symbols_df = materialize_output(
        codes_df.mapInArrow(to_symbols, "serial long, held_out boolean, symbols binary")
    )

    num_rare_words = vocab_size + 1 - rare_symbol - uncommon_symbols_df.count()
    words_per_symbol = when(F.col("gram")[0] == rare_symbol, num_rare_words).otherwise(
        1
    )
    unigram_prob = (F.col("count") + PSEUDO_COUNT * words_per_symbol) / smoothed_total

    n_known = F.col("n_common") + zeroifnull("n_others")
    log_counts = F.col("log_common") + zeroifnull("log_others")
    oov_log_counts = (F.col("n_tokens") - n_known) * np.log10(PSEUDO_COUNT)
    scored_df = common_stats_df.join(
        uncommon_stats_df.drop("joined"), "serial", "left"
    ).withColumns(
        {
            "n_known": n_known,
            "train_tokens": lit(num_train_tokens).cast("long"),
            "base_score": log_counts
            + oov_log_counts
            - F.col("n_tokens") * np.log10(smoothed_total),
        }
    )
    return (
        materialize_output(scored_df),
        symbols_df,
        code_bytes // _CODE_DTYPE.itemsize,
        unigram_prob,
    )


def score_texts(
    docs_df: DataFrame,
    held_out: Column,
    settings: TreeSettings = TreeSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score every document in full.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Returns
    the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and
    the text's log10 probability under the unigram model (``base_score``) and the tree (``score``).

    A null or empty text contains only the end token. A null ``held_out`` is treated as false.
    Duplicate rows each contribute to training and each produce an output row. With no training
    data, every token is out of vocabulary and scores are 0. Empty input produces empty output, and
    other columns are ignored.
    """
    texts_df = docs_df.select(
        F.col(id_col).alias("id"),
        coalesce(held_out, lit(False)).alias("held_out"),
        F.col(text_col).alias("text"),
    )
    with _materialization_scope() as materialize_output:
        scored_df, symbols_df, num_tokens, unigram_prob = _compute_unigram_scores(
            texts_df, settings, materialize_output
        )
    return scored_df.join(
        _compute_log_ratios(symbols_df, num_tokens, unigram_prob, settings),
        "serial",
        "left",
    ).select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        (F.col("base_score") + zeroifnull("weight")).alias("score"),
    )
