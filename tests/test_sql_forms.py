"""Tests that each job with a SQL equivalent returns exactly the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tablesync.catalog import jobs
from tablesync.operators.skew import SLICE_ROWS_SETTING
from tablesync.sql_forms import get_job_sql
from tests.support import assert_matches_sql

JOBS_WITH_SQL = {name: job for name, job in jobs().items() if get_job_sql(job)}

# Run the edge-case ("awkward") dataset with hot-key slicing and a daylight saving time zone.
EDGE_CASE_CONF = {
    SLICE_ROWS_SETTING: "4",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="module")
def datasets(spark, data_dir, awkward_dir, empty_dir):
    edge_case_session = spark.newSession()
    for key, value in EDGE_CASE_CONF.items():
        edge_case_session.conf.set(key, value)
    return {
        "standard": (spark, data_dir),
        "awkward": (edge_case_session, awkward_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, datasets):
    """Yield futures for the selected cases, run concurrently because small jobs are mostly idle."""

    def run_job(name, dataset):
        return JOBS_WITH_SQL[name](*datasets[dataset]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["dataset"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["standard", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_equivalent(name, dataset, results, datasets):
    result = results[name, dataset].result()
    assert_matches_sql(result, get_job_sql(JOBS_WITH_SQL[name]), datasets[dataset][1])
    assert result.num_rows > 0 or dataset == "empty"
