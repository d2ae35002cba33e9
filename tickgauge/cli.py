"""Command-line interface for listing, describing and running queries and configured jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickgauge.config import JOBS, Config, ConfigError, get_job_keys
from tickgauge.plans.catalog import QUERIES
from tickgauge.session import build_session
from tickgauge.streaming.runner import await_all


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to ``sys.argv[1:]``."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tickgauge").setLevel(logging.INFO)
    try:
        options.command(options)
    except ConfigError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickgauge", description="Moving price statistics and z-scores on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser(
        "list", help="list the queries and the kinds of job"
    ).set_defaults(command=_run_list)

    describe_parser = subparsers.add_parser(
        "describe", help="explain a query or a kind of job"
    )
    describe_parser.add_argument("name", choices=QUERIES | JOBS, metavar="NAME")
    describe_parser.set_defaults(command=_run_describe)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query over a data folder"
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, print the first rows",
    )
    query_parser.add_argument(
        "--config", help="a TOML file whose [spark] section configures the session"
    )
    query_parser.set_defaults(command=_run_query)

    run_parser = subparsers.add_parser(
        "run", help="run jobs of a configuration file, in order, in one session"
    )
    run_parser.add_argument("jobs", nargs="+", metavar="JOB")
    run_parser.add_argument(
        "--config", required=True, help="the TOML file that describes the jobs"
    )
    run_parser.add_argument(
        "--output",
        help="write the rows of a batch job to OUTPUT/JOB; without it, print the first",
    )
    run_parser.set_defaults(command=_run)
    return parser


def _run_list(_: argparse.Namespace) -> None:
    for title, registry in (("Queries", QUERIES), ("Job kinds", JOBS)):
        print(f"{title}:")
        for name, function in registry.items():
            print(
                f"  {name:27}{inspect.getdoc(function).splitlines()[0].replace('``', '')}"
            )


def _run_describe(options: argparse.Namespace) -> None:
    if query := QUERIES.get(options.name):
        print(f"Query {options.name}\n\n{inspect.getdoc(query)}\n")
    if job := JOBS.get(options.name):
        print(
            f"Job kind {options.name}\n\n{inspect.getdoc(job)}\n\nKeys: {', '.join(get_job_keys(job))}"
        )


def _run_query(options: argparse.Namespace) -> None:
    settings = Config.load(options.config).spark_settings() if options.config else {}
    spark = build_session(f"tickgauge {options.name}", settings)
    _write_or_show(QUERIES[options.name](spark, options.data), options.output)


def _run(options: argparse.Namespace) -> None:
    config = Config.load(options.config)
    spark = build_session(
        f"tickgauge {' '.join(options.jobs)}", config.spark_settings()
    )
    queries = []
    for job in options.jobs:
        match config.bind(spark, job)():
            case StreamingQuery() as query:
                queries.append(query)
            case list() as stage_queries:
                queries += stage_queries
            case DataFrame() as df:
                _write_or_show(df, options.output and f"{options.output}/{job}")
    await_all(queries)


def _write_or_show(df: DataFrame, folder: str | None) -> None:
    if folder:
        df.write.parquet(folder)
    else:
        df.show(truncate=False)
