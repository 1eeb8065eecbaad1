"""The command line: list jobs, run one, reconcile tables, or migrate a database table."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import SparkSession

from tablesync.catalog import Job, jobs
from tablesync.plans.batched_reload import BatchedReload
from tablesync.plans.migration import MAPPINGS, migrate_table
from tablesync.plans.reconciliation import (
    run_cross_check_report,
    build_database_pair,
    run_cross_check,
)
from tablesync.session import build_session
from tablesync.sources.folders import Folder, resolve_output_folder
from tablesync.sources.jdbc import Database
from tablesync.sources.tables import SnapshotTable


def _get_spark_session(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(args.master)


def _list_jobs(args: argparse.Namespace) -> int:
    for name, job in sorted(args.jobs.items()):
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run_job(args: argparse.Namespace) -> int:
    job = args.jobs[args.job]
    options = {
        name: value for name in ("output", "now") if (value := getattr(args, name))
    }
    job_params = inspect.signature(job).parameters
    if unsupported_options := options.keys() - job_params.keys():
        raise SystemExit(f"{args.job} does not take --{unsupported_options.pop()}")
    if "now" in job_params:
        options.setdefault("now", datetime.now(timezone.utc))
    spark = _get_spark_session(args)
    result_df = job(spark, args.data, **options)
    if args.result:
        Folder(spark, args.result).publish(result_df)
    else:
        result_df.show()
    return 0


def _reconcile(args: argparse.Namespace) -> int:
    spark = _get_spark_session(args)
    source_df = spark.read.parquet(args.source)
    target_df = spark.read.parquet(args.copy)
    key_cols = {key.lower() for key in args.keys}
    value_cols = args.values or [
        name for name in source_df.columns if name.lower() not in key_cols
    ]
    output_folder = resolve_output_folder(spark, "reconcile", args.output)
    run_cross_check(source_df, target_df, args.keys, value_cols, output_folder).show()
    print(f"The details are in {output_folder.path}")
    detail_df = SnapshotTable(output_folder / "column_detail").read()
    return 0 if detail_df.filter("count_a != count_b").isEmpty() else 1


def _load_database(spark: SparkSession, config_path: Path) -> Database:
    return Database(spark, **json.loads(config_path.read_text()))


def _reconcile_databases(args: argparse.Namespace) -> int:
    spark = _get_spark_session(args)
    source_db = _load_database(spark, args.source_db)
    target_db = _load_database(spark, args.copy_db)
    table_pairs = [
        build_database_pair(
            source_db.table(p["source"]),
            target_db.table(p.get("copy", p["source"])),
            p["keys"],
        )
        for p in json.loads(args.pairs.read_text())
    ]
    output_folder = resolve_output_folder(spark, "reconcile_databases", args.output)
    report_df = run_cross_check_report(table_pairs, output_folder)
    report_df.orderBy("table_name", "compared").show(report_df.count())
    print(f"The details are in {output_folder.path}")
    failures_df = report_df.filter(
        "error is not null or mismatched + missing + rogue > 0"
    )
    return 0 if failures_df.isEmpty() else 1


def _migrate(args: argparse.Namespace) -> int:
    spark = _get_spark_session(args)
    source = _load_database(spark, args.source_db).table(args.source)
    target = _load_database(spark, args.target_db).table(args.target)
    if args.progress is None:
        print(migrate_table(source, target, args.mapping, split_by=args.split_by))
    elif args.mapping != "name" or args.split_by:
        raise SystemExit("--progress takes neither --mapping nor --split-by")
    else:
        print(BatchedReload(source, target, Folder(spark, args.progress)).run())
    return 0


def _add_database_args(parser: argparse.ArgumentParser, *prefixes: str) -> None:
    for prefix in prefixes:
        parser.add_argument(
            f"--{prefix}-db",
            type=Path,
            required=True,
            help="JSON file: url, properties",
        )


def _parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablesync", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    parser.set_defaults(jobs=offered)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser("run", help="run a job on a dataset")
    run_parser.add_argument("job", choices=sorted(offered), metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    run_parser.add_argument(
        "--output", help="folder for the job's tables; reuse it to resume"
    )
    run_parser.add_argument(
        "--now", type=datetime.fromisoformat, help="ISO-8601; default: the clock"
    )
    run_parser.add_argument(
        "--result", help="new folder to write the result to, instead of showing it"
    )
    run_parser.set_defaults(command=_run_job)

    reconcile_parser = subparsers.add_parser(
        "reconcile", help="compare Parquet tables; exit 1 if they differ"
    )
    reconcile_parser.add_argument("source")
    reconcile_parser.add_argument("copy")
    reconcile_parser.add_argument("--keys", nargs="+", required=True)
    reconcile_parser.add_argument(
        "--values", nargs="+", help="default: all other columns"
    )
    reconcile_parser.add_argument(
        "--output", help="folder for the details and the summary"
    )
    reconcile_parser.set_defaults(command=_reconcile)

    reconcile_db_parser = subparsers.add_parser(
        "reconcile-databases",
        help="compare pairs of database tables; exit 1 if any differ",
    )
    reconcile_db_parser.add_argument(
        "pairs", type=Path, help="JSON file: a list of source, copy, keys"
    )
    _add_database_args(reconcile_db_parser, "source", "copy")
    reconcile_db_parser.add_argument(
        "--output", help="folder for the details and the report"
    )
    reconcile_db_parser.set_defaults(command=_reconcile_databases)

    migrate_parser = subparsers.add_parser(
        "migrate", help="reload a database table from another"
    )
    migrate_parser.add_argument("source")
    migrate_parser.add_argument("target")
    _add_database_args(migrate_parser, "source", "target")
    migrate_parser.add_argument("--mapping", choices=sorted(MAPPINGS), default="name")
    migrate_parser.add_argument(
        "--split-by",
        nargs="+",
        help="whole-number columns to read by; default: the first ones",
    )
    migrate_parser.add_argument(
        "--progress",
        help="folder that makes the load resumable; the target needs a batch_no",
    )
    migrate_parser.set_defaults(command=_migrate)
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> int:
    """Run a command and return its exit status. ``offered`` overrides the default job catalog."""
    args = _parser(offered or jobs()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tablesync").setLevel(logging.INFO)
    return args.command(args)
