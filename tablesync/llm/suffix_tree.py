"""The levels of a probabilistic suffix tree (Ron, Singer and Tishby, 1996), as Spark tables.

A node at depth d is a context of d symbols. It stores the probabilities of its frequent next
symbols. For all others it backs off to the scaled probabilities of its suffix, the context without
its oldest symbol. Both are stored as log ratios to the suffix, so the ratios along a position's
contexts sum to the prediction of the longest one. A level has one row per ``gram``: a context
followed by a frequent next symbol.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, log10, size, transform

# Critical value of the G statistic at p = 0.001 with one degree of freedom.
_CHI2_CRITICAL_VALUE = 10.83


def fit_level(
    parent_level: DataFrame,
    counts: DataFrame,
    depth: int,
    min_context_count: int,
    discount: float,
) -> DataFrame:
    """Smooth each context's next-symbol counts and test for divergence from its suffix.

    Absolute discounting subtracts ``discount`` from each listed count and redistributes that mass
    according to the suffix's distribution. The mass of the unlisted symbols is distributed among
    them in the same way. A context diverges if its count times its Kullback-Leibler divergence
    exceeds a penalty for its number of parameters, as in the Akaike information criterion.
    """

    def sum_per_context(values: Column) -> Column:
        return F.sum(values).over(Window.partitionBy("context"))

    count = col("count")
    total = col("total")
    expected = col("expected")
    contexts = (
        parent_level.filter(count >= min_context_count)
        .select("gram", "count")
        .toDF("context", "total")
    )
    suffixes = parent_level.select("gram", "probability").toDF("suffix", "expected")
    join_keys = {
        "context": F.slice("gram", 1, depth),
        "suffix": F.slice("gram", 2, depth),
    }
    level = counts.filter(size("gram") == depth + 1).withColumns(join_keys)
    level = level.join(suffixes, "suffix").join(contexts, "context")
    level = level.withColumns(
        {
            "listed": sum_per_context(lit(1)),
            "unlisted": total - sum_per_context(count),
            "room": greatest(1 - sum_per_context(expected), lit(1e-15)),
        }
    )
    discounted_mass = discount * col("listed") / total
    probability = (count - discount) / total + discounted_mass * expected
    log_ratio = log10(probability / expected)
    log_backoff = log10(discounted_mass + col("unlisted") / total / col("room"))
    divergence = (
        sum_per_context(count * log_ratio) + col("unlisted") * log_backoff
    ) * math.log(10)
    return level.select(
        "gram",
        "context",
        "count",
        probability.alias("probability"),
        log_ratio.alias("log_ratio"),
        log_backoff.alias("log_backoff"),
        (2 * divergence > 2 * col("listed") + _CHI2_CRITICAL_VALUE).alias("diverges"),
    )


def compute_pruned_weights(levels: Sequence[DataFrame]) -> DataFrame:
    """Return the ``weight`` that each ``gram`` occurrence adds to a text's log10 ratio to the root.

    A context is retained if it diverges or is a suffix of one that does. Its weight is its log
    backoff, which a listed next symbol replaces with its own log ratio. All other contexts are
    pruned and back off to their suffix.
    """
    tree = reduce(DataFrame.union, levels)
    depth = size("context")
    suffixes = transform("context", lambda _, i: F.slice("context", i + 1, depth))
    diverging = tree.filter("diverges").select("context").distinct()
    pruned_tree = tree.join(
        diverging.select(explode(suffixes).alias("context")), "context", "semi"
    )
    gram_weights = pruned_tree.select("gram", col("log_ratio") - col("log_backoff"))
    return gram_weights.union(pruned_tree.groupBy("context").max("log_backoff")).toDF(
        "gram", "weight"
    )
