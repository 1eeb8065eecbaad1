"""Tests for the command-line interface."""

import json

import pytest

from tablesync.catalog import jobs
from tablesync.cli import main
from tests.support import rows


def test_list_prints_all_jobs(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        jobs()
    )


def test_run_accepts_now_and_rejects_unsupported_options(spark, data_dir, out):
    assert (
        main(
            [
                "run",
                "stalled_runs",
                "--data",
                data_dir,
                "--now",
                "2030-01-01T00:00Z",
                "--result",
                out.path,
            ]
        )
        == 0
    )
    assert set(rows(out.read(), "stalled")) == {(True,)}
    with pytest.raises(SystemExit, match="does not take --output"):
        main(["run", "stalled_runs", "--data", data_dir, "--output", out.path])


def test_run_defaults_to_current_time(spark, data_dir, out):
    assert main(["run", "stalled_runs", "--data", data_dir, "--result", out.path]) == 0
    assert set(rows(out.read(), "stalled")) == {(True,)}


@pytest.mark.parametrize(("copy", "status"), [("orders", 0), ("../sf0.001/orders", 1)])
def test_reconcile_reports_differences_in_its_exit_status(
    spark, data_dir, copy, status
):
    tables = [f"{data_dir}/{name}.parquet" for name in ("orders", copy)]
    assert main(["reconcile", *tables, "--keys", "o_custkey"]) == status
