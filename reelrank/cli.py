"""Run any job from the command line."""

from __future__ import annotations

import argparse
import ast
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.factorization import AlsConfig
from reelrank.operators.recommend import with_movie_titles
from reelrank.plans import (
    behaviour,
    content,
    full_run,
    loading,
    models,
    neighbours,
    popularity,
    recommendations,
    sketches,
    splitting,
    streams,
)
from reelrank.plans.inputs import Expectations
from reelrank.session import build_session
from reelrank.sources.tables import read_table

_PLAN_MODULES = (
    loading,
    popularity,
    splitting,
    models,
    full_run,
    recommendations,
    neighbours,
    content,
    behaviour,
    streams,
    sketches,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Collect the public ``reelrank.plans`` functions that take ``data_dir`` and return a DataFrame, keyed by name."""
    return {
        name: job
        for module in _PLAN_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if "data_dir" in job.__annotations__
        and job.__annotations__["return"] == "DataFrame"
    }


def parse_setting(text: str) -> tuple[str, object]:
    """Parse ``name=value``. The value is a Python literal, an ISO date or datetime (UTC by default) or plain text."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, got {text!r}")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        pass
    try:
        timestamp = datetime.fromisoformat(value)
    except ValueError:
        return name, value
    return name, (
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    )


def _add_settings_argument(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    parser.add_argument(
        flag,
        type=parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelrank", description="Rating analytics and recommenders on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", help="run one job on a folder of Parquet tables"
    )
    run_parser.add_argument("job", choices=list(discover_jobs()), metavar="job")
    run_parser.add_argument("data_dir")
    _add_settings_argument(run_parser, "--set", "a parameter of the job")
    run_parser.add_argument(
        "--titles",
        action="store_true",
        help="add the title of each movie_id in the result",
    )
    run_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )

    train_parser = subparsers.add_parser(
        "train",
        help="check two CSV inputs, rank the movies, then fit and choose a model",
    )
    train_parser.add_argument("ratings_csv")
    train_parser.add_argument("movies_csv")
    _add_settings_argument(
        train_parser, "--set", "more_than, weights, ranks or multiline_titles"
    )
    _add_settings_argument(
        train_parser, "--als", "max_iter, reg_param, seed, solver or n_blocks"
    )
    _add_settings_argument(
        train_parser,
        "--expect",
        "n_ratings, n_movies, known_title or known_rating; a mismatch stops the run",
    )
    train_parser.add_argument(
        "--output",
        help="a new folder for the model, its test predictions and the popularity list",
    )
    return parser


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result = discover_jobs()[arguments.job](
        spark, arguments.data_dir, **dict(arguments.set)
    )
    if arguments.titles:
        result = with_movie_titles(
            result.drop("title"), read_table(spark, arguments.data_dir, "movies")
        )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)


def _train(spark: SparkSession, arguments: argparse.Namespace) -> None:
    settings = {
        "expect": Expectations(**dict(arguments.expect)),
        "config": AlsConfig(**dict(arguments.als)),
    }
    result = full_run.run_pipeline_from_csv(
        spark,
        arguments.ratings_csv,
        arguments.movies_csv,
        **settings,
        **dict(arguments.set),
    )
    for table in (result.checks, result.most_rated, result.selection.report()):
        table.show(truncate=60)
    if arguments.output:
        result.selection.model.save(f"{arguments.output}/model")
        result.selection.test_predictions.write.parquet(
            f"{arguments.output}/test_predictions"
        )
        result.most_rated.write.parquet(f"{arguments.output}/most_rated")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``python -m reelrank`` command-line interface."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:<30}{inspect.getdoc(job).splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession() or build_session()
    (_run if arguments.command == "run" else _train)(spark, arguments)
