"""Shared fixtures for the Spark session, output folders and test datasets."""

import os
from pathlib import Path

import pytest

from tablesync.operators.skew import SLICE_ROWS_SETTING
from tablesync.session import build_session
from tablesync.sources.folders import Folder
from tests import awkward
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        # Fail any test whose query plan contains an implicit Cartesian product.
        "spark.sql.crossJoin.enabled": "false",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", conf)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Write a small edge-case dataset with hot keys, ties, nulls and malformed values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    """Parametrize a test over the standard, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def out(spark, tmp_path):
    return Folder(spark, tmp_path / "out")


@pytest.fixture(params=["whole keys", "sliced keys"])
def slicing(request, spark):
    """Run a test twice: with defaults, and with a slice size small enough to force skew handling."""
    with settings(
        spark, {SLICE_ROWS_SETTING: "2"} if request.param == "sliced keys" else {}
    ):
        yield


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every DataFrame published during the test."""
    plans, original_publish = [], Folder.publish

    def publish_spy(folder, df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_publish(folder, df, *args, **kwargs)

    monkeypatch.setattr(Folder, "publish", publish_spy)
    return plans
