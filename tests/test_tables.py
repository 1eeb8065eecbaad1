"""Tests that tables tolerate failed and retried writes and delete only data they own."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tablesync.sources import folders
from tablesync.sources.tables import AppendTable, KeyedTable, SnapshotTable
from tests.support import create_df, rows


def create_failing_df(spark):
    """Create a DataFrame whose last row raises an error, so that a write fails partway through."""
    return spark.range(100).select(
        when(col("id") < 99, col("id")).otherwise(raise_error("stop")).alias("id")
    )


def get_first_input_path(df):
    return Path(df.inputFiles()[0].removeprefix("file://"))


def test_failed_replace_preserves_previous_snapshot(spark, out):
    table = SnapshotTable(out).starting_with(spark.range(2))
    with pytest.raises(Exception, match="stop"):
        table.replace(create_failing_df(spark))
    assert rows(table.read()) == [(0,), (1,)]
    assert rows(table.replace(table.read().filter("id = 1"))) == [(1,)]


def test_append_is_atomic_and_idempotent_per_batch_id(spark, out):
    table = AppendTable(out)
    with pytest.raises(Exception, match="stop"):
        table.append(create_failing_df(spark), batch=7)
    assert not table.exists()
    table.append(spark.range(2), batch=7)
    table.append(spark.range(2), batch=7)
    assert rows(table.read()) == [(0,), (1,)]


def test_append_new_skips_existing_keys_and_allows_new_columns(spark, out):
    table = AppendTable(out).starting_with(spark.range(2))
    table.append_new(spark.range(3).withColumn("note", lit("new")), ["id"])
    assert rows(table.read(), "id", "note") == [(0, None), (1, None), (2, "new")]


def test_append_new_prunes_unaffected_partitions(spark, out):
    table = AppendTable(out, partition_by=["day"])
    schema = "id int, day string"
    table.append(create_df(spark, [(1, "a"), (2, "b")], schema))
    # Corrupt this partition so that any attempt to read it fails.
    [corrupt_file] = Path(out.path).glob("*/day=a/*.parquet")
    corrupt_file.write_text("not Parquet")
    table.append_new(create_df(spark, [(2, "b"), (3, "b")], schema), ["day", "id"])
    stored_df = table.read(create_df(spark, [], schema).schema)
    assert rows(stored_df.filter("day = 'b'"), "id") == [(2,), (3,)]


def test_upsert_replaces_entire_row_within_and_across_generations(spark, out):
    table = KeyedTable(out, ["key"], max_writes=2)
    batches = [[("a", 1), (None, 1)], [("a", None)], [("b", 3)], [(None, 4)], []]
    for batch in batches:
        table.upsert(create_df(spark, batch, "key string, value int"))
    assert len(out.names()) == 3
    assert rows(table.read()) == [(None, 4), ("a", None), ("b", 3)]


def test_stale_upsert_does_not_overwrite_newer_row(spark, out):
    table = KeyedTable(out, ["key"], ["version"])
    table.upsert(create_df(spark, [("a", 2), ("a", 1)], "key string, version int"))
    table.upsert(create_df(spark, [("a", None)], "key string, version int"))
    assert rows(table.read()) == [("a", 2)]


def test_unmanaged_folders_are_not_overwritten_or_deleted(spark, out):
    spark.range(1).write.parquet(f"{out.path}/00000001")
    table = SnapshotTable(out)
    unmanaged_folder = table.current()
    with pytest.raises(FileExistsError):
        unmanaged_folder.publish(spark.range(5))
    with pytest.raises(PermissionError):
        unmanaged_folder.withdraw()

    managed_folder = table.write(spark.range(2))
    table.write(spark.range(3))
    assert table.drop_superseded() == [unmanaged_folder.path]
    assert not managed_folder.exists()
    assert rows(unmanaged_folder.read()) == [(0,)]


def test_materialized_data_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    with folders.temporary_steps():
        materialized_path = get_first_input_path(folders.materialize(spark.range(3)))
        assert materialized_path.exists()
    assert not materialized_path.exists()
    checkpoint_dir = (
        spark.conf.get(folders.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert materialized_path.is_relative_to(checkpoint_dir.removeprefix("file:"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_temp_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.new_temp_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "job"
        )
