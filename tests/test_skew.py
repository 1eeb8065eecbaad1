"""Tests that skew handling distributes hot keys across tasks without changing results."""

import random
from collections import Counter
from itertools import groupby
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    isnull,
    lit,
    spark_partition_id,
    when,
)

from tablesync.operators import joins, ordered, skew
from tablesync.operators.versions import get_latest_versions
from tests.support import (
    collect_by_key,
    get_final_plan,
    create_df,
    sort_nulls_first,
    rows,
    settings,
)

NO_COALESCING_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def create_skewed_df(spark, num_rows):
    """Create a DataFrame with an ``id`` and a ``key`` that is null in every third row."""
    key = when(col("id") % 3 > 0, col("id"))
    return spark.range(num_rows, numPartitions=32).withColumn("key", key)


def generate_random_events(seed, count=300):
    rng = random.Random(seed)
    keys = ["hot", "hot", None, *"abc"]
    return [
        (
            rng.choice(keys),
            rng.randrange(20),
            event_id,
            rng.choice([None, -3, 1, 8]),
        )
        for event_id in range(count)
    ]


def test_hot_key_is_split_into_small_consecutive_slices(spark):
    df = create_skewed_df(spark, 1_200_000)
    sliced_df = skew.with_slices(
        df, ["key"], ["id"], skew.compute_split_points(df, ["key"], ["id"])
    )
    slice_stats = rows(
        sliced_df.filter(skew.HOT_KEY_COLUMN)
        .groupBy(skew.SLICE_COLUMN)
        .agg(F.min("id"), F.max("id"), F.count("*"))
    )

    assert sum(size for *_, size in slice_stats) == 400_000
    assert max(size for *_, size in slice_stats) < 1_200_000 / 8
    assert all(prev[2] < curr[1] for prev, curr in zip(slice_stats, slice_stats[1:]))


def test_sample_size_is_bounded_at_minimum_slice_size(spark):
    with settings(spark, {skew.SLICE_ROWS_SETTING: "1"}):
        split_points_df = skew.compute_split_points(
            spark.range(100_000).withColumn("key", lit(1)), ["key"], ["id"]
        )
        assert rows(split_points_df, F.size("_cuts")) == [(63,)]


def test_preceding_aggregates_match_python_reference(spark, slicing):
    events = generate_random_events(seed=1)
    expected = {}
    for _, group in groupby(sort_nulls_first(events), key=lambda event: event[0]):
        preceding_values = []
        for _, _, event_id, value in group:
            expected[event_id] = sum(preceding_values), max(
                preceding_values, default=None
            )
            preceding_values += [] if value is None else [value]

    df = create_df(spark, events, "key string, at int, id int, value int")
    result_df = ordered.with_preceding_aggregates(
        df,
        ["key"],
        ["at", "id"],
        sums={"total": col("value")},
        maxima={"most": col("value")},
    )
    assert collect_by_key(result_df, "id", "total", "most") == expected


def test_as_of_lookup_matches_python_reference(spark, slicing):
    probes = generate_random_events(seed=2)
    facts = generate_random_events(seed=3, count=40)
    expected = {
        probe_id: max(
            (fact[2] for fact in facts if fact[0] == key and fact[1] <= as_of),
            default=None,
        )
        for key, as_of, probe_id, _ in probes
    }
    result_df = ordered.with_max_as_of(
        create_df(spark, probes, "key string, at int, id int"),
        create_df(spark, facts, "key string, at int, fact int"),
        ["key"],
        "at",
        "fact",
        ["id"],
    )
    assert collect_by_key(result_df, "id", "fact") == expected


def test_salted_full_join_matches_unsalted_join(spark, slicing):
    row_counts = {
        "both": (25, 20),
        "left": (30, 0),
        "right": (0, 30),
        None: (30, 1),
        "few": (1, 25),
        "one": (1, 1),
    }
    left_df, right_df = (
        create_df(
            spark,
            [(key, n) for key in row_counts for n in range(row_counts[key][side])],
            f"key string, {column} int",
        )
        for side, column in enumerate("xy")
    )
    expected_df = joins.join_null_safe(left_df, right_df, ["key"], "full")
    assert rows(skew.salted_full_join(left_df, right_df, ["key"])) == rows(expected_df)


def test_salted_full_join_distributes_hot_key(spark):
    left_df = create_skewed_df(spark, 900_000)
    right_df = create_df(spark, [(None, "x")], "key long, other string")
    with settings(spark, NO_COALESCING_CONF):
        joined_df = skew.salted_full_join(left_df, right_df, ["key"])
        partition_counts = rows(
            joined_df.groupBy(spark_partition_id()).agg(F.count("other"))
        )
    assert sum(count for _, count in partition_counts) == 300_000
    assert max(count for _, count in partition_counts) < 150_000


@pytest.mark.parametrize(
    "join", [joins.lookup_exact, joins.with_keys, joins.without_keys]
)
def test_salting_preserves_join_results(spark, slicing, join):
    df = create_df(spark, generate_random_events(seed=4) * 2, "key string, at int")
    lookup_df = create_df(
        spark, [("hot", 1), (None, 2), ("a", 3), ("z", 4)], "key string, value int"
    )
    assert rows(skew.salted_join(join, df, lookup_df, ["key"])) == rows(
        join(df, lookup_df, ["key"])
    )


def test_salting_distributes_identical_rows(spark):
    df = create_skewed_df(spark, 900_000).drop("id")
    lookup_df = spark.range(5).toDF("key")
    with settings(
        spark, {**NO_COALESCING_CONF, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_df = skew.salted_join(joins.without_keys, df, lookup_df, ["key"])
        partition_counts = rows(
            joined_df.groupBy(spark_partition_id()).agg(count_if(isnull("key")))
        )
    assert sum(count for _, count in partition_counts) == 300_000
    assert max(count for _, count in partition_counts) < 150_000


def test_salting_distributes_hot_key_from_single_input_partition(spark):
    key = when(col("id") >= 300_000, col("id"))
    df = spark.range(900_000, numPartitions=3).withColumn("key", key)
    lookup_df = spark.range(5).toDF("key")
    with settings(
        spark, {**NO_COALESCING_CONF, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_df = skew.salted_join(joins.without_keys, df, lookup_df, ["key"])
        partition_counts = [
            count for _, count in rows(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_counts) == 900_000
    assert max(partition_counts) < 2 * median(partition_counts)


def test_repeat_rows_preserves_partition_for_small_counts(spark):
    df = spark.range(1, 100, numPartitions=4).withColumn("task", spark_partition_id())
    repeated_df = skew.repeat_rows(df, "id").withColumn(
        "moved", col("task") != spark_partition_id()
    )
    assert Counter(rows(repeated_df, "moved")) == {(False,): 4950}


def test_repeat_rows_handles_huge_counts_without_large_arrays(spark):
    repeated_df = skew.repeat_rows(
        create_df(spark, [("x", 25 * 10**12)], "v string, n long"), "n"
    )
    assert len(repeated_df.take(5)) == 5


def test_assign_free_slots_matches_python_reference(spark, slicing):
    requested = generate_random_events(seed=5, count=60)
    existing = generate_random_events(seed=6, count=50)
    occupied = {(key, slot) for key, slot, *_ in existing}
    expected = {}
    for key, slot, request_id, _ in sort_nulls_first(requested):
        while (key, slot) in occupied:
            slot += 1
        occupied.add((key, slot))
        expected[request_id] = slot
    input_dfs = (
        create_df(spark, records, "key string, slot int, id int")
        for records in (requested, existing)
    )
    assert (
        collect_by_key(
            ordered.assign_free_slots(*input_dfs, "key", "slot", ["id"]), "id", "slot"
        )
        == expected
    )


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    repeated_df = skew.repeat_rows(
        create_df(spark, [("x", 250_001)], "v string, n long"), "n"
    )
    with_partition_id_df = repeated_df.withColumn("task", spark_partition_id())
    aggregates = [
        count_distinct(skew.COPY_INDEX_COLUMN),
        F.max(skew.COPY_INDEX_COLUMN),
        count_distinct("task"),
    ]
    [(num_indices, max_index, num_partitions)] = rows(
        with_partition_id_df.agg(*aggregates)
    )
    assert (num_indices, max_index) == (250_001, 250_000)
    assert num_partitions > 4


@pytest.mark.parametrize(
    "join", [joins.lookup_exact, joins.with_keys, joins.without_keys]
)
def test_aqe_splits_skewed_partition_in_join_with_aggregate(spark, join):
    facts_df = create_skewed_df(spark, 30_000).fillna({"key": 1})
    lookup_df = get_latest_versions(
        create_skewed_df(spark, 3000).withColumnRenamed("id", "version"),
        ["key"],
        ["version"],
    )
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, low_threshold_conf):
        assert "skew=true" in get_final_plan(join(facts_df, lookup_df, ["key"]))


def test_lookups_never_match_null_keys_but_key_filters_do(spark):
    requests_df = create_df(spark, [("a",), ("a",), ("b",), (None,)], "key string")
    lookup_df = create_df(spark, [("a", 1), (None, 2)], "key string, value int")

    row_counts = Counter(
        rows(joins.lookup_exact(requests_df, lookup_df, ["key"], found="found"))
    )
    assert row_counts == {
        ("a", 1, True): 2,
        ("b", None, False): 1,
        (None, None, False): 1,
    }
    assert rows(joins.without_keys(requests_df, lookup_df, ["key"])) == [("b",)]
