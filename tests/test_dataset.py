"""Tests that parse-heavy tables are partitioned across all cores, shuffling only when needed."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from tablesync.sources.dataset import MIN_TASK_BYTES, read_for_parsing, table_path
from tests.support import get_final_plan, rows


def create_table_in_files(spark, data_dir, files):
    """Write and read back a table of 16 rows per core, large enough for one task per core."""
    rng = random.Random(0)
    num_cores = spark.sparkContext.defaultParallelism
    path = Path(table_path(data_dir, "blobs"))
    path.mkdir()
    for file_index in range(files):
        blobs = [
            rng.randbytes(MIN_TASK_BYTES // 16) for _ in range(16 * num_cores // files)
        ]
        pq.write_table(pa.table({"blob": blobs}), path / f"{file_index}.parquet")
    return read_for_parsing(spark, str(data_dir), "blobs")


def test_single_small_file_is_repartitioned_across_cores(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    partition_ids = rows(
        create_table_in_files(spark, tmp_path, files=1), spark_partition_id()
    )
    assert (len(partition_ids), len(set(partition_ids))) == (16 * num_cores, num_cores)


def test_one_file_per_core_avoids_shuffle(spark, tmp_path):
    df = create_table_in_files(
        spark, tmp_path, files=spark.sparkContext.defaultParallelism
    )
    assert "Exchange" not in get_final_plan(df)
