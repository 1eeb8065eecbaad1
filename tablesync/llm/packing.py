"""Pack document pieces into fixed-capacity training sequences.

Packing patterns are planned from the length histogram, whose size depends only on the capacity
(:mod:`tablesync.llm.patterns`). The plan is converted to a slot table. Pieces are ranked within
each length and joined to their slots by rank, so no task has to hold a sequence's candidate pieces.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tablesync.llm.patterns import PackingPattern, plan_patterns
from tablesync.operators.ordered import preceding_rows_window
from tablesync.session import get_shuffle_partitions
from tablesync.sources.folders import materialize

_SLOT_COLUMNS = [
    "slot_length",
    "first_rank",
    "ranks",
    "each",
    "first_sequence",
    "first_offset",
]


def _build_slots(plan: list[tuple[PackingPattern, int]]) -> pa.Table:
    """Build one row per pattern run, mapping a length and rank range to sequences and offsets."""
    rows = []
    next_rank = Counter()
    next_sequence_id = 0
    for runs, repeats in plan:
        offset = 0
        for length, pieces_per_sequence in runs:
            rows.append(
                (
                    length,
                    next_rank[length],
                    pieces_per_sequence * repeats,
                    pieces_per_sequence,
                    next_sequence_id,
                    offset,
                )
            )
            next_rank[length] += pieces_per_sequence * repeats
            offset += pieces_per_sequence * length
        next_sequence_id += repeats
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(list(columns), names=_SLOT_COLUMNS)


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Assign zero-based ranks within each length, salting to avoid skew from common lengths."""
    num_salts = get_shuffle_partitions(pieces.sparkSession)
    salted = pieces.withColumn("salt", pmod(xxhash64("serial"), lit(num_salts)))
    preceding_count = zeroifnull(
        F.sum("count").over(preceding_rows_window(["length"], ["salt"]))
    )
    base_ranks = (
        salted.groupBy("length", "salt").count().withColumn("base", preceding_count)
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "salt").orderBy("serial")
    )
    return salted.join(base_ranks, ["length", "salt"]).withColumn(
        "rank", col("base") + local_rank - 1
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048, depth: int = 3) -> DataFrame:
    """Pack rows contiguously by ``length``, assigning each a ``sequence_id`` and an ``offset``.

    ``depth`` is the maximum number of pieces in a fitted pattern; it does not limit the packing of
    leftover pieces. Existing ``sequence_id`` and ``offset`` columns are replaced, and other columns
    pass through. Duplicate rows are separate pieces, and empty input produces empty output. Raises
    ``ValueError`` if a length is not between 1 and ``capacity``.
    """
    row_struct = struct("*").alias("row")
    row_id = monotonically_increasing_id().alias("serial")
    materialized = materialize(
        pieces.drop("sequence_id", "offset").select(row_struct, "length", row_id)
    )
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in materialized.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")

    # Each length splits only a few sequence groups, so the capacity bounds the slot table's size.
    slots = pieces.sparkSession.createDataFrame(
        _build_slots(plan_patterns(histogram, depth))
    )
    rank_in_slot = col("rank") - col("first_rank")
    join_condition = (
        (col("length") == col("slot_length"))
        & (rank_in_slot >= 0)
        & (rank_in_slot < col("ranks"))
    )
    assigned = (
        _rank_within_length(materialized)
        .join(broadcast(slots), join_condition)
        .withColumn("place", rank_in_slot)
    )
    return assigned.select(
        "row.*",
        expr("first_sequence + place div each").alias("sequence_id"),
        expr("first_offset + place % each * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces' ``ids`` into sequences, recording their start ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        col("parts.offset").alias("offsets"),
    )
