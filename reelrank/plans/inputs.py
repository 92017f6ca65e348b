"""Load the ratings and movies CSV inputs and validate them against caller-supplied expectations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.checks import (
    Check,
    CheckFailed,
    assert_checks_passed,
    run_checks,
)
from reelrank.operators.lookups import equals
from reelrank.sources.csv_files import count_records, read_movies, read_ratings
from reelrank.sources.workspace import materialize


@dataclass(frozen=True)
class Expectations:
    """Expected row counts and known records of the inputs. Fields left as ``None`` are not checked."""

    n_ratings: int | None = None
    n_movies: int | None = None
    known_title: str | None = None
    known_rating: tuple[int, int, float] | None = None


@dataclass(frozen=True)
class Inputs:
    """Reusable typed input DataFrames and their data quality check results."""

    ratings: DataFrame
    movies: DataFrame
    checks: DataFrame

    def sizes(self) -> tuple[int, int]:
        """Return the ratings and catalogue row counts observed by the checks."""
        observed = {check.check_name: check.observed for check in self.checks.collect()}
        return observed["ratings_rows_kept"], observed["movies_rows_kept"]

    def release(self) -> None:
        """Unpersist the cached DataFrames. They remain usable, but later actions re-read the files."""
        self.ratings.unpersist()
        self.movies.unpersist()


def load_inputs(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    expect: Expectations = Expectations(),
    stop_on_failure: bool = False,
    cache: bool = True,
    multiline_titles: bool = False,
) -> Inputs:
    """Read both inputs, reconcile row counts with the source files, and check the expectations.

    With ``cache``, the files are parsed only once; call ``release`` when the DataFrames are no longer needed.
    """
    ratings = read_ratings(spark, ratings_path)
    movies = read_movies(spark, movies_path, multiline=multiline_titles)
    if cache:
        ratings, movies = ratings.cache(), movies.cache()

    rating_checks = [Check("ratings_rows_kept", count_records(spark, ratings_path))]
    movie_checks = [
        Check("movies_rows_kept", count_records(spark, movies_path, multiline_titles))
    ]
    if expect.n_ratings is not None:
        rating_checks.append(Check("ratings_count", expect.n_ratings))
    if expect.n_movies is not None:
        movie_checks.append(Check("movies_count", expect.n_movies))
    if expect.known_title is not None:
        movie_checks.append(Check("known_title", 1, equals(title=expect.known_title)))
    if expect.known_rating is not None:
        user_id, movie_id, rating = expect.known_rating
        rating_checks.append(
            Check(
                "known_rating",
                1,
                equals(user_id=user_id, movie_id=movie_id, rating=rating),
            )
        )

    report = run_checks(ratings, rating_checks).union(run_checks(movies, movie_checks))
    inputs = Inputs(ratings, movies, materialize(report))
    if stop_on_failure:
        try:
            assert_checks_passed(inputs.checks)
        except CheckFailed:
            inputs.release()
            raise
    return inputs
