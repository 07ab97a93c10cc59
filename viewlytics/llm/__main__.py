"""CLI for corpus reports: ``python -m viewlytics.llm REPORT DATA_DIR OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from viewlytics.llm import queries
from viewlytics.queries.registry import get_module_queries
from viewlytics.session import JOB_SETTINGS, build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report named in ``argv`` (default: command-line arguments) and write Parquet."""
    reports = get_module_queries(queries)
    parser = argparse.ArgumentParser(
        "viewlytics.llm", description="Report on a text corpus."
    )
    subparsers = parser.add_subparsers(dest="report", metavar="REPORT", required=True)
    for name, report in reports.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(report).replace("``", "")
        )
        subparser.add_argument("data_dir", help="the folder of the Parquet tables")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    spark = build_session(settings=JOB_SETTINGS)
    reports[args.report](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
