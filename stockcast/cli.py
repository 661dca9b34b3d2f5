"""Command-line interface for the monthly refresh, streaming jobs and individual queries."""

from __future__ import annotations

import argparse
import logging
import os
import tomllib
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from stockcast.cluster import build_session
from stockcast.plans.outputs import OutputFolder
from stockcast.plans.refresh import run_refresh
from stockcast.queries import available_queries
from stockcast.settings import Settings
from stockcast.sources.csv_files import export_csv
from stockcast.sources.planner_lists import PlannerLists
from stockcast.sources.staging import stage_table
from stockcast.sources.targets import CatalogTarget, JdbcTarget, Target
from stockcast.sources.workbooks import read_workbook_stream
from stockcast.streaming.job import StreamingJob, read_table_stream
from stockcast.streaming.ledgers import WorkbookIngestJob
from stockcast.streaming.sales import LatestPricesJob, MonthlyTotalsJob

# Read credentials from environment variables to keep them out of process listings.
_JDBC_VARIABLES = {"user": "STOCKCAST_JDBC_USER", "password": "STOCKCAST_JDBC_PASSWORD"}
_LINE_STREAM_JOBS = {"totals": MonthlyTotalsJob, "prices": LatestPricesJob}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stockcast").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stockcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    ledger_parser = argparse.ArgumentParser(add_help=False)
    ledger_parser.add_argument("workbooks", help="folder of .xlsx ledgers")
    ledger_parser.add_argument(
        "output", help="folder for everything that the job writes"
    )
    ledger_parser.add_argument(
        "--lists",
        help="folder of the alias, exclusion and price lists, as CSV or Parquet",
    )
    ledger_parser.add_argument(
        "--settings", type=Path, help="TOML file that overrides default settings"
    )

    refresh_parser = subparsers.add_parser(
        "refresh", parents=[ledger_parser], help="do or resume the monthly run"
    )
    target_group = refresh_parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument(
        "--database", help="publish to this database of the Spark catalog"
    )
    target_group.add_argument("--jdbc-url", help="publish to this SQL database")
    refresh_parser.set_defaults(command=_run_refresh_command)

    stream_parser = argparse.ArgumentParser(add_help=False)
    stream_parser.add_argument(
        "--every", help="keep running and look this often, such as '5 minutes'"
    )

    ingest_parser = subparsers.add_parser(
        "ingest",
        parents=[ledger_parser, stream_parser],
        help="clean new workbooks only",
    )
    ingest_parser.set_defaults(command=_run_ingest_command)

    follow_parser = subparsers.add_parser(
        "follow", parents=[stream_parser], help="keep a table current as lines arrive"
    )
    follow_parser.add_argument("table", choices=_LINE_STREAM_JOBS)
    follow_parser.add_argument(
        "lines", help="folder in which Parquet files of sales lines arrive"
    )
    follow_parser.add_argument(
        "output", help="folder for the table and the job's progress"
    )
    follow_parser.set_defaults(command=_run_follow_command)

    query_parser = subparsers.add_parser(
        "query", help="run one query on a folder of input tables"
    )
    query_parser.add_argument("name", choices=available_queries(), metavar="name")
    query_parser.add_argument("tables", help="folder of the Parquet input tables")
    query_parser.add_argument(
        "--output", help="write here, as CSV if it ends in .csv; default: preview"
    )
    query_parser.set_defaults(command=_run_query_command)

    subparsers.add_parser("list", help="list the queries").set_defaults(
        command=_run_list_command
    )
    return parser


def _run_refresh_command(options: argparse.Namespace) -> None:
    settings = _settings(options)
    spark = build_session()
    planner_lists = PlannerLists.read(spark, options.lists)
    output_folder = OutputFolder(spark, options.output)
    run_refresh(
        options.workbooks,
        output_folder,
        _build_target(options),
        planner_lists,
        settings,
    )


def _run_ingest_command(options: argparse.Namespace) -> None:
    settings = _settings(options)
    spark = build_session()
    aliases = PlannerLists.read(spark, options.lists).aliases
    job = WorkbookIngestJob(options.output, aliases, settings.headings)
    _run_stream(
        job,
        read_workbook_stream(
            spark, options.workbooks, unfinished=settings.unfinished_endings
        ),
        options.every,
    )


def _run_follow_command(options: argparse.Namespace) -> None:
    spark = build_session()
    job = _LINE_STREAM_JOBS[options.table](spark, options.output)
    _run_stream(
        job, read_table_stream(spark, options.lines, "ledger_lines"), options.every
    )


def _run_stream(
    job: StreamingJob, stream_df: DataFrame, trigger_interval: str | None
) -> None:
    if trigger_interval:
        job.start(stream_df, trigger_interval).awaitTermination()
    else:
        job.catch_up(stream_df)


def _run_query_command(options: argparse.Namespace) -> None:
    result = available_queries()[options.name](build_session(), options.tables)
    if options.output is None:
        result.show()
    elif options.output.endswith(".csv"):
        export_csv(result, options.output)
    else:
        stage_table(result, options.output)


def _run_list_command(options: argparse.Namespace) -> None:
    for name, query in available_queries().items():
        print(f"{name:30}{query.__doc__.splitlines()[0]}")


def _settings(options: argparse.Namespace) -> Settings:
    if options.settings is None:
        return Settings()
    return Settings.from_mapping(
        tomllib.loads(options.settings.read_text(encoding="utf-8"))
    )


def _build_target(options: argparse.Namespace) -> Target:
    if options.database:
        return CatalogTarget(options.database)
    credentials = {
        key: os.environ[env_var]
        for key, env_var in _JDBC_VARIABLES.items()
        if env_var in os.environ
    }
    return JdbcTarget(options.jdbc_url, credentials)
