"""Mix sources to target weights with Efraimidis-Spirakis sampling, using only built-in functions.

Each source first contributes as many full epochs as fit its target. To fill the remainder, each
document is assigned an exponentially distributed key divided by its quality, and documents are
selected in key order until their cumulative word count is closest to the budget. This is weighted
sampling without replacement. Keys derive from a hash of the id and text, so runs are deterministic.

To avoid sorting a source in a single task, its n keys are bucketed into about sqrt(n) ranges. Range
totals identify where the budget is exhausted, and only that range needs a per-key cumulative sum.
The result is one cutoff per source, so applying it shuffles no text, except for duplicate rows that
straddle the budget boundary.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    nanvl,
    row_number,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tablesync.llm.text import words
from tablesync.operators.joins import join_null_safe
from tablesync.operators.ordered import preceding_rows_window, with_row_number
from tablesync.sources.folders import materialize, materialize_measured

MIN_QUALITY = 0.01

_FULL_LENGTH_WORDS = 50
_VOCABULARY_GROWTH = 0.8


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Build an expression that looks up each source's weight by name."""
    cases = [
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    ]
    return coalesce(*cases, lit(default))


def cyclic_weights(cycle: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit(list(cycle))[source_index % len(cycle)]


def _score_text_quality(text_words: Column) -> Column:
    """Score ordinary prose as 1, penalizing very short texts and low lexical diversity."""
    word_count = F.size(text_words)
    diversity = try_divide(
        F.size(array_distinct(text_words)), F.pow(word_count, _VOCABULARY_GROWTH)
    )
    return least(diversity, lit(1.0)) * least(word_count / _FULL_LENGTH_WORDS, lit(1.0))


def assign_sampling_keys(
    docs: DataFrame,
    quality: Column | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each input ``row`` with its ``id``, ``source``, ``size`` in words and sampling ``key``.

    ``quality`` is clamped between ``MIN_QUALITY`` and 1, with null and NaN treated as the minimum.
    By default it is estimated from the text's length and lexical diversity.
    """
    tokenized = docs.select(
        struct("*").alias("row"),
        col(id_col).alias("id"),
        col(source_col).alias("source"),
        words(text_col).alias("words"),
        xxhash64(lit(seed), id_col, text_col).alias("ticket"),
        lit(quality).cast("double").alias("quality"),
    )
    weight = (
        _score_text_quality(col("words"))
        if quality is None
        else nanvl("quality", lit(0.0))
    )
    weight = least(greatest(weight, lit(MIN_QUALITY)), lit(1.0))
    uniform = (shiftrightunsigned("ticket", 12) + 0.5) / 2.0**52
    size = F.size("words").cast("long").alias("size")
    return tokenized.select(
        "row", "id", "source", size, (-log(uniform) / weight).alias("key")
    )


def _compute_source_targets(
    keyed: DataFrame, weight: Column, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and a ``remainder``.

    This is water-filling: sources saturate in order of their cap per unit of weight. Assuming that
    all preceding sources are saturated gives a lower bound on the words per unit of weight, and the
    largest such bound is exact.
    """
    sources = keyed.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n")
    )
    sources = sources.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    size = col("source_size")
    max_words = col("source_size") * max_epochs
    saturation_order = Window.orderBy(
        try_divide(max_words, "weight").asc_nulls_last(), "source"
    )
    all_rows = Window.partitionBy()
    preceding_rows = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    remaining_words = share * F.sum(size).over(all_rows) - zeroifnull(
        F.sum(max_words).over(preceding_rows)
    )
    remaining_weight = F.sum("weight").over(all_rows) - zeroifnull(
        F.sum("weight").over(preceding_rows)
    )
    lower_bound = when(col("weight") > 0, try_divide(remaining_words, remaining_weight))
    words_per_weight = zeroifnull(F.max("bound").over(all_rows))
    sources = sources.withColumn("bound", lower_bound)
    sources = sources.withColumn(
        "target", least(max_words.cast("double"), words_per_weight * col("weight"))
    )
    epochs = zeroifnull(floor(try_divide("target", size)))
    return sources.select(
        "source",
        "source_size",
        "target",
        epochs.alias("epochs"),
        (col("target") - epochs * size).alias("remainder"),
        ceil(sqrt("n")).alias("ranges"),
    )


def _find_budget_boundary(groups: DataFrame, order: str) -> DataFrame:
    """Find the group that exhausts each source's ``remainder``, and the budget left at its start."""
    preceding_size = zeroifnull(
        F.sum("size").over(preceding_rows_window(["source"], [order]))
    )
    with_remainder = groups.withColumn("remainder", col("remainder") - preceding_size)
    return with_remainder.filter("remainder > 0 and remainder <= size")


def _compute_cutoffs(keyed: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each source's ``cutoff`` key and the ``tied`` and ``picked`` row counts at that key."""
    budgets = targets.select("source", "remainder", "ranges")
    key_range = floor(col("ranges") * col("key") / (col("key") + 1))
    bucketed = join_null_safe(keyed, budgets, ["source"], "inner").withColumn(
        "range", key_range
    )
    aggregations = [F.sum("size").alias("size"), count("*").alias("tied")]
    range_totals = bucketed.groupBy("source", "remainder", "range").agg(*aggregations)
    boundary_range = _find_budget_boundary(range_totals, "range").select(
        "source", "range", "remainder"
    )
    boundary_rows = join_null_safe(
        bucketed.drop("remainder"),
        materialize(boundary_range),
        ["source", "range"],
        "inner",
    )
    boundary_key = _find_budget_boundary(
        boundary_rows.groupBy("source", "remainder", "key").agg(*aggregations), "key"
    )
    selected_count = F.round(col("tied") * col("remainder") / col("size")).cast("long")
    return boundary_key.select(
        "source", col("key").alias("cutoff"), "tied", selected_count.alias("picked")
    )


def _with_copy_counts(
    df: DataFrame, keyed: DataFrame, weight: Column, share: float, max_epochs: int
) -> DataFrame:
    """Plan the mix from the materialized keys and add a ``copies`` count to each row."""
    targets = materialize(_compute_source_targets(keyed, weight, share, max_epochs))
    needs_tiebreak = (col("picked") > 0) & (col("picked") < col("tied"))
    plan, tiebreak_count = materialize_measured(
        join_null_safe(targets, _compute_cutoffs(keyed, targets), ["source"], "left"),
        count_if(needs_tiebreak),
    )
    at_cutoff = col("key").eqNullSafe(col("cutoff"))
    planned = join_null_safe(df, plan, ["source"], "inner").withColumn("place", lit(1))
    if tiebreak_count:
        # Duplicate rows share a key and may dominate a source, so number them in slices to avoid skew.
        row_id = monotonically_increasing_id()
        tied = materialize(
            planned.filter(at_cutoff & needs_tiebreak).withColumn("serial", row_id)
        )
        numbered = with_row_number(tied, ["source"], ["id", "serial"], "place").drop(
            "serial"
        )
        planned = planned.filter(~(at_cutoff & needs_tiebreak)).unionByName(numbered)
    is_sampled = (col("key") < col("cutoff")) | (
        at_cutoff & (col("place") <= col("picked"))
    )
    return planned.withColumn(
        "copies", col("epochs") + when(is_sampled, 1).otherwise(0)
    )


def plan_mix(
    keyed: DataFrame, weight: Column, share: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Compute how many times each document from :func:`assign_sampling_keys` appears in the mix.

    The budget is ``share`` of the total word count, allocated in proportion to ``weight``, an
    expression over ``source`` and ``source_size``. Each source is capped at ``max_epochs`` times
    its size, and any excess is redistributed to the others. Returns ``id``, ``source``, ``size``,
    ``source_size``, ``target`` and ``copies``.

    Documents are never split, so a source misses its target by at most half a document. A null
    source forms its own group, null and blank texts have size 0, and duplicate rows count
    separately. A source with no words or no positive weight contributes nothing. Long texts are not
    truncated. Rows tied at the cutoff are selected as the budget allows, and empty input produces
    empty output.
    """
    materialized_keys = materialize(keyed.drop("row"))
    planned = _with_copy_counts(
        materialized_keys, materialized_keys, weight, share, max_epochs
    )
    return planned.select("id", "source", "size", "source_size", "target", "copies")


def mix(
    keyed: DataFrame, weight: Column, share: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Return the documents with all their columns, replicated according to :func:`plan_mix`."""
    planned = _with_copy_counts(
        keyed, materialize(keyed.drop("row")), weight, share, max_epochs
    )
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return planned.select("row", exploded_copies).select("row.*")
