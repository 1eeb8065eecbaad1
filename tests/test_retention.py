"""Tests for purging expired rows from each table type and recovering from interrupted purges."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tablesync.operators.records import drop_expired_rows
from tablesync.sources import folders
from tablesync.sources.dataset import AS_OF
from tablesync.sources.stores import purge_expired_rows
from tablesync.sources.tables import AppendTable, KeyedTable, SnapshotTable
from tests.support import create_df, sort_nulls_first, rows

NOW = int(AS_OF.timestamp())
ITEMS_SCHEMA = "key string, ttl long, day string"
RETAINED_ITEMS = [("a", None), ("b", 0), ("c", NOW)]
EXPIRED_ITEMS = [("d", NOW - 1), ("e", 1)]

# Factory and write method name for each table type.
TABLE_TYPES = {
    "snapshot": (SnapshotTable, "write"),
    "append": (lambda folder: AppendTable(folder, ["day"]), "append"),
    "keyed": (lambda folder: KeyedTable(folder, ["key"]), "upsert"),
}


def items(spark, records):
    return create_df(spark, [(*item, "today") for item in records], ITEMS_SCHEMA)


def read_items_on_disk(folder):
    """Return (key, ttl) pairs from all Parquet files under a folder, including superseded files."""
    tables = (
        pq.ParquetFile(path).read() for path in Path(folder.path).rglob("*.parquet")
    )
    return sort_nulls_first(
        (row["key"], row["ttl"]) for table in tables for row in table.to_pylist()
    )


@pytest.fixture(params=TABLE_TYPES)
def reopen(request, spark, out):
    """Populate a table and return a function that reopens it as a new instance."""
    table_factory, write_method = TABLE_TYPES[request.param]
    getattr(table_factory(out), write_method)(
        items(spark, RETAINED_ITEMS + EXPIRED_ITEMS)
    )
    return lambda: table_factory(out)


def test_purge_removes_expired_rows_from_all_files(reopen, out):
    assert [purge_expired_rows(reopen(), "ttl", AS_OF) for _ in range(2)] == [2, 0]
    assert (
        read_items_on_disk(out) == rows(reopen().read(), "key", "ttl") == RETAINED_ITEMS
    )


@pytest.mark.parametrize(
    ("step", "visible"),
    [("publish", RETAINED_ITEMS + EXPIRED_ITEMS), ("withdraw", RETAINED_ITEMS)],
)
def test_interrupted_purge_does_not_lose_or_duplicate_rows(
    reopen, out, monkeypatch, step, visible
):
    def raise_connection_error(*_, **__):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(folders.Folder, step, raise_connection_error)
        purge_expired_rows(reopen(), "ttl", AS_OF)
    assert rows(reopen().read(), "key", "ttl") == visible
    purge_expired_rows(reopen(), "ttl", AS_OF)
    assert read_items_on_disk(out) == RETAINED_ITEMS


def test_purge_supersedes_and_logs_earlier_run_files_without_deleting_them(
    reopen, monkeypatch, caplog
):
    monkeypatch.setattr(folders, "_published", set())
    assert purge_expired_rows(reopen(), "ttl", AS_OF) == 2
    assert rows(reopen().read(), "key", "ttl") == RETAINED_ITEMS
    [superseded_path] = reopen().drop_superseded()
    assert Path(superseded_path).exists() and superseded_path in caplog.text


def test_drop_expired_rows_filters_at_read_time(spark):
    assert (
        rows(
            drop_expired_rows(
                items(spark, RETAINED_ITEMS + EXPIRED_ITEMS), "ttl", AS_OF
            ),
            "key",
            "ttl",
        )
        == RETAINED_ITEMS
    )


def test_purged_append_table_keeps_unaffected_batches_and_accepts_appends(spark, out):
    table = AppendTable(out, ["day"])
    table.append(items(spark, EXPIRED_ITEMS * 2), batch="old/1")
    assert [purge_expired_rows(table, "ttl", AS_OF) for _ in range(2)] == [4, 0]
    table.append(items(spark, EXPIRED_ITEMS), batch="old/1")
    table.append_new(items(spark, RETAINED_ITEMS[:2]), ["key"])
    unaffected_files = set(table.read().inputFiles())
    table.append_new(items(spark, RETAINED_ITEMS + EXPIRED_ITEMS), ["key"])
    assert purge_expired_rows(table, "ttl", AS_OF) == 2
    assert unaffected_files < set(table.read().inputFiles())
    assert read_items_on_disk(out) == RETAINED_ITEMS


def test_purging_expired_upsert_does_not_restore_previous_version(spark, out):
    table = KeyedTable(out, ["key"])
    table.upsert(items(spark, [("a", 0), ("b", 1)]))
    table.upsert(items(spark, [("a", 1), ("b", 0)]))
    assert purge_expired_rows(table, "ttl", AS_OF) == 1
    assert read_items_on_disk(out) == [("b", 0)]
    table.upsert(items(spark, [("a", None)]))
    assert rows(table.read(), "key", "ttl") == RETAINED_ITEMS[:2]
