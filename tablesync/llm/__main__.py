"""CLI entry point for the corpus jobs: ``python -m tablesync.llm list`` or ``run``."""

from tablesync.catalog import discover_jobs
from tablesync.cli import main
from tablesync.llm import queries

raise SystemExit(main(offered=discover_jobs(queries)))
