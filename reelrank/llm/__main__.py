"""Run a corpus job from the command line: ``python -m reelrank.llm <job> <data_dir>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelrank.cli import parse_setting
from reelrank.llm.queries import JOBS
from reelrank.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and show or write its result."""
    parser = argparse.ArgumentParser(
        prog="reelrank.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        job_parser.add_argument("data_dir")
        job_parser.add_argument(
            "--set",
            type=parse_setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
        )
        job_parser.add_argument(
            "--output",
            help="a new folder for the result; without it the first rows are shown",
        )
        job_parser.set_defaults(job=job)
    arguments = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    result = arguments.job(spark, arguments.data_dir, **dict(arguments.set))
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
