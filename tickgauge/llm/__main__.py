"""Command-line interface for running a corpus report on a directory of tables."""

import argparse
import inspect
from collections.abc import Sequence

from tickgauge.llm.queries import REPORTS
from tickgauge.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report specified in ``argv``, which defaults to ``sys.argv[1:]``."""
    parser = argparse.ArgumentParser(
        prog="python -m tickgauge.llm", description="Prepare text corpora on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        description = inspect.getdoc(report)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            report.__name__, help=summary, description=description
        )
        subparser.add_argument(
            "--data", required=True, help="the folder that holds the tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result as Parquet"
        )
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(
        build_session(f"tickgauge {args.report.__name__}"), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
