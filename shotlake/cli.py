"""Command-line interface: ``python -m shotlake --help``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shotlake.functions.seasons import ANALYSED_SEASONS
from shotlake.jobs import JOBS
from shotlake.lake import Lake
from shotlake.operators.charts import build_selection_charts
from shotlake.operators.search import search
from shotlake.operators.selections import resolve_token
from shotlake.plans.build import build_from_files
from shotlake.plans.ingest import fetch_archives
from shotlake.session import build_session
from shotlake.sources.manifest import DATASETS, DEFAULT_SEASONS, ArchiveRequest
from shotlake.sources.store import Store
from shotlake.streaming.runner import TriggerConfig
from shotlake.warehouse import Warehouse


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its results."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.command == "list":
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shotlake").setLevel(logging.INFO)
    try:
        results = options.run(build_session(options.master), options)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"shotlake: {error}\n")
    for name, df in results.items():
        print(name)
        df.show(options.show, truncate=60)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> dict[str, DataFrame]:
    job = JOBS[options.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {"out_dir": options.out} if "out_dir" in job_params else {}
    flags = [
        ("--refresh", "refresh", options.refresh),
        ("--token", "token", options.token),
        ("--every", "pace", options.every and TriggerConfig(options.every)),
    ]
    for flag, parameter, value in flags:
        if value and parameter not in job_params:
            raise ValueError(f"{options.job} does not take {flag}.")
        if value:
            job_kwargs[parameter] = value
    result = job(spark, Lake(spark, options.data).validated().data_dir, **job_kwargs)
    if options.out and "out_dir" not in job_params:
        result = (
            Store(spark, options.out)
            .table(options.job)
            .materialize(lambda: result, refresh=True)
        )
    return {options.job: result}


def _fetch_archives(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, DataFrame]:
    lake = Lake(spark, options.data).validated("manifest_lines", "season_archives")
    request = ArchiveRequest(
        options.datasets, options.seasons, options.season_type, options.league
    )
    results = fetch_archives(lake, Store(spark, options.out), request, options.unpack)
    return {"archives": results.groupBy("status").count()}


def _build_files(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, DataFrame]:
    build_args = options.refresh, options.seasons, not options.split_files
    return {"tables": build_from_files(spark, options.folder, options.out, *build_args)}


def _search(spark: SparkSession, options: argparse.Namespace) -> dict[str, DataFrame]:
    return {
        "suggestions": search(
            Warehouse(Store(spark, options.tables)).chart_tables(), options.text
        )
    }


def _get_charts(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, DataFrame]:
    tables = Warehouse(Store(spark, options.tables)).chart_tables()
    charts = build_selection_charts(tables, resolve_token(tables, options.token))
    return charts._replace(trend=charts.trend.orderBy("season"))._asdict()


def _parse_seasons(text: str) -> range:
    first, _, last = text.partition(":")
    seasons = range(int(first), int(last or first) + 1)
    if not seasons:
        raise argparse.ArgumentTypeError(f"{text} holds no season")
    return seasons


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shotlake", description="Basketball shot analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--master", help="Spark master; leave out under spark-submit"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
        return subparser

    run_parser = add_command("run", _run_job, "run one job on a folder of input tables")
    run_parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name that 'list' prints"
    )
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--out", help="folder for what the job stores; give it again to reuse or resume"
    )
    run_parser.add_argument(
        "--refresh", action="store_true", help="rebuild tables that are complete"
    )
    run_parser.add_argument("--token", help="publish only this selection")
    run_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep a stream running, such as '1 minute'"
    )

    fetch_parser = add_command(
        "fetch", _fetch_archives, "put the sources' listed archives into a folder"
    )
    fetch_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    fetch_parser.add_argument("--out", required=True, help="folder for the files")
    fetch_parser.add_argument("--datasets", nargs="+", default=DATASETS)
    fetch_parser.add_argument(
        "--seasons",
        type=_parse_seasons,
        default=DEFAULT_SEASONS,
        metavar="FIRST[:LAST]",
    )
    fetch_parser.add_argument(
        "--season-type",
        choices=["rg", "po", "all"],
        default="rg",
        help="regular, playoffs or both",
    )
    fetch_parser.add_argument("--league", default="nba")
    fetch_parser.add_argument(
        "--unpack",
        action="store_true",
        help="store the CSV file instead of the archive",
    )

    build_parser = add_command(
        "build-files",
        _build_files,
        "build the six tables from a folder of CSV and JSON files",
    )
    build_parser.add_argument("folder")
    build_parser.add_argument("--out", required=True, help="folder for the tables")
    build_parser.add_argument(
        "--seasons",
        type=_parse_seasons,
        default=ANALYSED_SEASONS,
        metavar="FIRST[:LAST]",
    )
    build_parser.add_argument(
        "--refresh", action="store_true", help="rebuild tables that are complete"
    )
    build_parser.add_argument(
        "--split-files",
        action="store_true",
        help="split at any line break; no field holds one",
    )

    search_parser = add_command(
        "search",
        _search,
        "find the teams, players and seasons whose name contains a text",
    )
    search_parser.add_argument("text")
    search_parser.add_argument(
        "--tables", required=True, help="folder of a finished build"
    )

    charts_parser = add_command(
        "charts",
        _get_charts,
        "print the trend, scatter, fit and court map of one selection",
    )
    charts_parser.add_argument(
        "token", nargs="?", help="a token that 'search' prints; everything if left out"
    )
    charts_parser.add_argument(
        "--tables", required=True, help="folder of a finished build"
    )
    return parser
