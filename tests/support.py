"""Helpers for building small tables and checking results."""

import base64
import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablesync.sources import dataset

SCHEMAS = {
    **dataset.SCHEMAS,
    "job_runs": (
        "run_id string, last_updated_time string, job_id string, job_type string, "
        "trigger_type string, status string, start_time string, end_time string, "
        "last_heartbeat_time string, custom_attributes map<string,string>, error string, "
        "delete_at bigint"
    ),
    "job_configs": (
        "job_id string, job_type string, enabled boolean, concurrent_runs_enabled boolean, "
        "job_runner struct<type: string, name: string, "
        "config: struct<cluster: string, instance_size: string, param_store_table: string>>, "
        "pre_steps string, job_param string, next_jobs array<struct<type: string, id: string>>"
    ),
}

START = datetime(2024, 1, 10, tzinfo=timezone.utc)


def timestamp_at_minute(minutes):
    """Return the timestamp the given number of minutes after ``START``."""
    return START + timedelta(minutes=minutes)


def ledger_timestamp_at_minute(minutes):
    """Return ``timestamp_at_minute(minutes)`` in the run ledger's ISO 8601 format."""
    return timestamp_at_minute(minutes).strftime("%Y-%m-%dT%H:%M:%SZ")


def unsigned_token(claims, padded=False):
    """Build a fake JWT for tests. It is unsigned and is not a real credential."""
    payload = (
        claims
        if isinstance(claims, bytes)
        else json.dumps(claims, ensure_ascii=False).encode()
    )
    encoded_payload = base64.urlsafe_b64encode(payload).decode()
    return (
        f"header.{encoded_payload if padded else encoded_payload.rstrip('=')}.unsigned"
    )


def create_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts. Omitted columns are null.

    ``schema`` is a DDL string or a table name in ``SCHEMAS``.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, rows, schema):
    return spark.createDataFrame(
        create_arrow_table(rows, schema),
        StructType.fromDDL(SCHEMAS.get(schema, schema)),
    )


def write_tables(data_dir, **tables):
    """Write every table in ``SCHEMAS`` as Parquet, leaving unspecified tables empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(tables.get(name, []), name),
            dataset.table_path(data_dir, name),
        )
    return str(data_dir)


def read_rows(data_dir, name):
    return pq.read_table(dataset.table_path(data_dir, name)).to_pylist()


def rows(df, *columns):
    """Collect rows as tuples, sorted for deterministic comparison. Timestamps are in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_nulls_first(zip(*(column.to_pylist() for column in table.columns)))


def sort_nulls_first(tuples):
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def collect_by_key(df, key, *columns):
    """Return a dict mapping each key to a column value, or to a tuple for multiple columns.

    The ``key`` column must be unique.
    """
    collected_rows = rows(df, key, *columns)
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else row[1:] for row in collected_rows
    }
    assert len(values_by_key) == len(collected_rows), f"{key} is not unique"
    return values_by_key


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def _build_comparison_expr(field):
    name = f'"{field.name}"'
    return (
        f"round({name}, 6)" if pa.types.is_floating(field.type) else f"{name}::VARCHAR"
    )


def assert_matches_sql(result, sql, data_dir):
    """Assert that an Arrow table matches the SQL query's columns and rows, including duplicates."""
    with connect_duckdb(data_dir) as connection:
        connection.register("actual", result)
        connection.execute(f"CREATE TABLE expected AS {sql}")
        assert connection.table("expected").columns == result.column_names
        select_list = ", ".join(map(_build_comparison_expr, result.schema))
        actual, expected = (
            Counter(connection.execute(f"SELECT {select_list} FROM {name}").fetchall())
            for name in ("actual", "expected")
        )
    extra_rows = list(actual - expected)[:5]
    missing_rows = list(expected - actual)[:5]
    assert (
        not extra_rows and not missing_rows
    ), f"surplus rows {extra_rows}; lacking rows {missing_rows}"


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configs, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_final_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
