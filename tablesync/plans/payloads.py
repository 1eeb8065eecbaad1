"""Jobs for the payload store, its ``payload_puts`` write log, and typed item dumps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, json_object_keys, lit, size

from tablesync.operators import ledger, payloads
from tablesync.operators.ledger import JOB, WAITING
from tablesync.operators.payloads import Field
from tablesync.operators.versions import get_latest_versions
from tablesync.sources import stores, typed_items
from tablesync.sources.dataset import AS_OF, read_for_parsing, read_table, read_tables
from tablesync.sources.folders import Folder, materialize, resolve_output_folder
from tablesync.sources.loads import successive_loads
from tablesync.sources.tables import KeyedTable, SnapshotTable

# The settings a loader reads from its payload, with defaults for missing fields.
LOADER_FIELDS = {
    "source_name": Field("source.name", "string", ""),
    "source_url": Field("source.url", "string", ""),
    "batch_size": Field("batch_size", "bigint", 1000),
    "thread_count": Field("thread_count", "bigint", 10),
}
STORED_ITEM_COLUMNS = ["run_id", "put_id", "payload", "ttl"]


def payload_store_table(out: Folder) -> KeyedTable:
    """Return the payload table rebuilt from the write log, keeping the highest ``put_id`` per key."""
    return KeyedTable(out / "payload_store", ["run_id"], ["put_id"])


def _get_latest_items(puts: DataFrame) -> DataFrame:
    return get_latest_versions(puts, ["run_id"], ["put_id"]).select(
        "run_id", "payload", "ttl"
    )


def offload_payloads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = AS_OF,
    store_name: str = "payload_store",
) -> DataFrame:
    """Offload job parameters to the payload store, because launch calls have a size limit.

    The store is seeded from the write log. Each waiting run's ``job_param`` is stored with a
    one-week TTL before ``launches`` is written with only the payload key. Returns the store's rows.
    """
    out = resolve_output_folder(spark, "offload_payloads", output)
    store = stores.payload_store(out, store_name)
    job_runs, configs, puts = read_tables(
        spark, data_dir, "job_runs", "job_configs", "payload_puts"
    )
    store.starting_with(_get_latest_items(puts).withColumn("offloaded", lit(False)))

    waiting_runs = ledger.get_latest_runs(job_runs, *JOB, "status").filter(
        col("status") == WAITING
    )
    waiting_runs = materialize(
        ledger.enrich_with_config(waiting_runs, configs, how="inner")
    )
    SnapshotTable(out / "launches").write(
        stores.offload_payloads(waiting_runs, store, now)
    )
    return store.read()


def upsert_payloads(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Rebuild the payload store by upserting its write log in batches.

    Each write replaces the whole item and the highest ``put_id`` is kept, so the result does not
    depend on batch boundaries and replaying a batch is idempotent.
    """
    out = resolve_output_folder(spark, "upsert_payloads", output)
    store = payload_store_table(out)
    for batch_df in successive_loads(
        read_table(spark, data_dir, "payload_puts"), "put_id", batches
    ):
        store.upsert(batch_df)
    return store.read().select(*STORED_ITEM_COLUMNS)


def expire_payloads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = AS_OF,
    batches: int = 2,
) -> DataFrame:
    """Upsert the write log in batches, purging expired items after each to limit the store's size.

    Only the latest write per key is used, so its expiry never restores an earlier version.
    Superseded versions are also deleted from storage. Returns the store's rows.
    """
    out = resolve_output_folder(spark, "expire_payloads", output)
    store = payload_store_table(out)
    for batch_df in successive_loads(
        read_table(spark, data_dir, "payload_puts"), "put_id", batches
    ):
        store.upsert(batch_df)
        stores.purge_expired_rows(store, "ttl", now)
    return store.read().select(*STORED_ITEM_COLUMNS)


def redeem_payloads(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Check that every started task can fetch its payload.

    Only the latest write per key is used. ``outcome`` is ok, missing, expired or unreadable.
    """
    executions, puts = read_tables(spark, data_dir, "executions", "payload_puts")
    tasks = executions.filter(size("launch.tasks") > 0).select("execution_id", "run_id")
    fields = {"source_name": Field("source.name", "string")}
    return payloads.fetch_payloads(tasks, _get_latest_items(puts), fields, now)


def payload_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify payloads by size to flag those near or over the store's item size limit.

    Each write is measured in UTF-8 bytes and classified as inline (up to 8 KB), stored, near_limit
    or over_limit (over 400 KB).
    """
    classified = payloads.classify_payload_sizes(
        read_table(spark, data_dir, "payload_puts")
    )
    return classified.select("put_id", "run_id", "payload_bytes", "size_class")


def extract_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the loader settings from each payload.

    Missing fields take their defaults from ``LOADER_FIELDS``. A null or a value of the wrong type
    is returned as null, so that it is not mistaken for the default.
    """
    puts = read_for_parsing(spark, data_dir, "payload_puts")
    parsed = payloads.extract_fields(puts, "payload", LOADER_FIELDS)
    return parsed.select(
        "put_id", "readable", *LOADER_FIELDS, col("member_names").alias("param_keys")
    )


def decode_typed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the side table dump into one row per item and attribute.

    Strings and numbers get typed columns. Other attributes are marked invalid, and unparsable items
    are marked broken.
    """
    dump = read_table(spark, data_dir, "side_configs").select(
        "table_name", *JOB, "item"
    )
    return typed_items.explode_attributes(dump, "item")


def export_typed_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the payload log to ``dump`` as type-tagged JSON for import into a key-value store.

    Reads the dump back and returns each line with its decoded columns, to show that the round trip
    is lossless.
    """
    out = resolve_output_folder(spark, "export_typed_items", output)
    puts = read_table(spark, data_dir, "payload_puts").select(
        "put_id", "run_id", "payload", "ttl"
    )
    encoded = puts.select(typed_items.encode_item(puts.schema))
    dump = SnapshotTable(out / "dump").write(encoded, file_format="text")
    decoded = typed_items.decode_items(
        spark.read.text(dump.path).toDF("item"), "item", puts.schema
    )
    attribute_count = size(json_object_keys("item")).alias("attributes")
    return decoded.select("put_id", "item", attribute_count, "run_id", "payload", "ttl")
