"""Test SQL equivalence, query plans and the end-to-end pipeline on the sample corpus."""

import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from tablesync.catalog import discover_jobs
from tablesync.llm import queries, toxicity
from tablesync.llm.simhash import cluster_by_simhash
from tablesync.sources.dataset import read_table, table_path
from tablesync.sql_forms import get_job_sql
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    capture_row_counts,
)
from tests.support import assert_matches_sql, get_final_plan, create_df, rows

JOBS_WITH_SQL = [job for job in discover_jobs(queries).values() if get_job_sql(job)]


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir).toArrow(), get_job_sql(job), data_dir)


@pytest.mark.parametrize(
    "job", [queries.source_mix, queries.license_labels, queries.url_verdicts]
)
def test_native_jobs_avoid_python_execution_and_cross_joins(
    spark, data_dir, stored_plans, job
):
    stored_plans.append(get_final_plan(job(spark, data_dir)))
    assert not re.findall(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(stored_plans)
    )


def test_pipeline_applies_every_stage(spark, data_dir, out):
    packed_df = corpus_pipeline.run(spark, data_dir, out.path)
    non_toxic_df, deduplicated_df, mixed_df = (
        (out / name).read() for name, _ in corpus_pipeline.STAGES[:3]
    )
    assert (
        non_toxic_df.dtypes
        == deduplicated_df.dtypes
        == mixed_df.dtypes
        == read_table(spark, data_dir, "documents").dtypes
    )

    assert rows(non_toxic_df, "doc_id") == rows(
        queries.toxicity_scores(spark, data_dir).where("predicted = 0"), "doc_id"
    )
    assert rows(deduplicated_df, "doc_id") == rows(
        cluster_by_simhash(non_toxic_df).select("component_id").distinct()
    )
    copy_counts = Counter(rows(mixed_df))
    assert (
        copy_counts.keys() < set(rows(deduplicated_df))
        and 1 < max(copy_counts.values()) <= queries.MAX_EPOCHS
    )
    assert rows(packed_df.where("piece = 0"), "doc_id") == rows(mixed_df, "doc_id")


@pytest.mark.parametrize("content", [[], EDGE_CASE_DOCUMENTS])
def test_pipeline_handles_empty_and_edge_case_input(spark, tmp_path, out, content):
    docs_df = documents(spark, content)
    docs_df.write.parquet(table_path(tmp_path, "documents"))
    labels_df = create_df(
        spark, [(9001, None), (None, 1), (9007, 0), (9007, 0)], "doc_id long, toxic int"
    )
    labels_df.write.parquet(table_path(tmp_path, "labels"))
    assert corpus_pipeline.run(spark, str(tmp_path), out.path).isEmpty() == (
        not content
    )
    assert (out / "source_mixing").read().dtypes == docs_df.dtypes


def test_toxicity_stage_intermediate_row_count_scales_linearly(
    spark, tmp_path, monkeypatch
):
    # Synthetic texts in which "blorp" is the toxic term.
    rng = random.Random(7)
    content = [
        (n, "blorp " * (n % 2) + generate_text(rng, 20), "s") for n in range(1000)
    ]
    labels_df = create_df(
        spark, [(n, n % 2) for n in range(1000)], "doc_id long, toxic int"
    )
    labels_df.write.parquet(table_path(tmp_path, "labels"))
    monkeypatch.setattr(toxicity, "_EXAMPLES_PER_PART", 10)
    row_counts = capture_row_counts(monkeypatch, type(labels_df), "mapInArrow")
    for count in (200, 1000):
        non_toxic_df = corpus_pipeline.remove_toxic(
            spark, documents(spark, content[:count]), str(tmp_path)
        )
        assert rows(non_toxic_df, "doc_id") == [(n,) for n in range(0, count, 2)]
    small_count, large_count = row_counts
    assert large_count <= 5 * small_count
