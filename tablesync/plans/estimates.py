"""Low-cost estimates for deciding whether and how to run the exact jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablesync.operators import logs, sketches
from tablesync.sources.dataset import IDENTIFIER_KEYS, read_identifier_sides, read_table


def approx_drift_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate drift in a single scan, before running a more expensive exact reconciliation.

    Returns three rows with the estimated number of distinct rows only in the source, only in the
    copy, and in both.
    """
    return sketches.estimate_drift(*read_identifier_sides(spark, data_dir))


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate column cardinality to help choose keys and columns for partitioning reads.

    For the identifier table and its copy, returns the exact row count and the approximate distinct
    count of each column and of the composite key.
    """

    def profile_table(table: str) -> DataFrame:
        counts = sketches.estimate_distinct_counts(
            read_table(spark, data_dir, table), IDENTIFIER_KEYS
        )
        return counts.select(lit(table).alias("table_name"), "*")

    return profile_table("alt_ids").unionByName(profile_table("alt_ids_copy"))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency percentiles for each function.

    Counts and maxima are exact; the 50th, 95th and 99th percentiles come from a sketch.
    """
    reports = logs.parse_invocation_reports(read_table(spark, data_dir, "log_events"))
    return sketches.estimate_duration_percentiles(reports)


def approx_noisy_alert_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find noisy alert keys that each account for at least 0.2% of all alerts.

    Redelivered alerts are included because they also add load. Per-key counts are approximate.
    """
    noisy_keys = sketches.find_frequent_values(
        read_table(spark, data_dir, "alert_events"), "throttle_key"
    )
    return noisy_keys.toDF("throttle_key", "estimated_alerts", "total_alerts")
