"""End-to-end pipeline from ratings and movies CSVs to data quality checks, a popularity ranking and the best model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    concat_ws,
    count,
    count_if,
    lit,
    sort_array,
    struct,
)

from reelrank.operators.factorization import AlsConfig
from reelrank.operators.popularity import DEFAULT_MIN_SUPPORT, most_rated
from reelrank.operators.ratings import filter_valid_ratings
from reelrank.operators.selection import RANKS, Selection, train_and_evaluate
from reelrank.operators.splitting import DEFAULT_SPLIT_WEIGHTS, Splits, split_at_random
from reelrank.plans.inputs import Expectations, load_inputs
from reelrank.sources import csv_files
from reelrank.sources.tables import read_tables
from reelrank.sources.workspace import materialize, new_workspace_path


@dataclass(frozen=True)
class PipelineResult:
    """Outputs of a pipeline run. ``selection`` holds the selected model and its test predictions."""

    n_ratings: int
    n_movies: int
    checks: DataFrame
    most_rated: DataFrame
    selection: Selection

    def summary(self) -> DataFrame:
        """Return a single-row summary of the run."""
        model = self.selection.model
        test_metrics = self.selection.test.errors
        ranked_movies = sort_array(collect_list(struct("rank_no", "movie_id")))
        return self.most_rated.agg(
            lit(self.n_ratings).cast("long").alias("n_ratings"),
            lit(self.n_movies).cast("long").alias("n_movies"),
            ranked_movies["movie_id"].alias("top_movie_ids"),
            lit(model.n_ratings).cast("long").alias("n_train"),
            lit(self.selection.candidates[0].errors["n_rows"])
            .cast("long")
            .alias("n_validation"),
            lit(test_metrics["n_rows"]).cast("long").alias("n_test"),
            lit(model.config.rank).alias("best_rank"),
            lit(test_metrics["rmse"]).cast("double").alias("test_rmse"),
            lit(test_metrics["baseline_rmse"]).cast("double").alias("baseline_rmse"),
        )


def run_pipeline_from_csv(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    expect: Expectations = Expectations(),
    more_than: int = DEFAULT_MIN_SUPPORT,
    weights: Sequence[float] = DEFAULT_SPLIT_WEIGHTS,
    ranks: Sequence[int] = RANKS,
    config: AlsConfig = AlsConfig(),
    multiline_titles: bool = False,
) -> PipelineResult:
    """Load and validate the files, rank movies by popularity, split once, fit each ALS rank and test the best model.

    Raises ``CheckFailed`` if rows are dropped during loading or an expectation is not met.
    """
    inputs = load_inputs(
        spark,
        ratings_path,
        movies_path,
        expect,
        stop_on_failure=True,
        multiline_titles=multiline_titles,
    )
    try:
        popular_movies = materialize(
            most_rated(inputs.ratings, inputs.movies, more_than)
        )
        splits = Splits.of(
            split_at_random(filter_valid_ratings(inputs.ratings), weights, config.seed)
        )
    finally:
        inputs.release()
    return PipelineResult(
        *inputs.sizes(),
        inputs.checks,
        popular_movies,
        train_and_evaluate(splits, ranks, config),
    )


def full_run_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ratings and catalogue to CSV, run the pipeline on the files and return a single-row summary."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    export_dir = new_workspace_path(spark, "export")
    csv_files.write_ratings(ratings, f"{export_dir}/ratings", compression="gzip")
    csv_files.write_movies(movies, f"{export_dir}/movies")
    has_line_break = concat_ws(" ", "title", "genres").rlike(r"[\r\n]")
    n_movies, n_multiline = movies.agg(count("*"), count_if(has_line_break)).first()
    expect = Expectations(n_ratings=ratings.count(), n_movies=n_movies)
    return run_pipeline_from_csv(
        spark,
        f"{export_dir}/ratings",
        f"{export_dir}/movies",
        expect,
        multiline_titles=n_multiline > 0,
    ).summary()
