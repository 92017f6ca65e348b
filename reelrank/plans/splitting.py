"""Jobs that split ratings into train, validation and test sets, and evaluate baselines on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.ratings import USER_MOVIE_KEYS
from reelrank.operators import splitting
from reelrank.operators.baselines import fit_biases, mean_baseline_per_split
from reelrank.operators.evaluation import mean_list_quality
from reelrank.operators.popularity import recommend_popular_unseen
from reelrank.operators.ratings import get_liked_pairs
from reelrank.operators.splitting import (
    DEFAULT_SPLIT_SEED,
    DEFAULT_SPLIT_WEIGHTS,
    Splits,
)
from reelrank.sources.tables import read_table, write_table
from reelrank.sources.workspace import materialize


def build_rating_splits(spark: SparkSession, data_dir: str) -> Splits:
    """Build the train, validation and test sets used to compare all models."""
    return splitting.materialize_splits(
        read_table(spark, data_dir, "ratings").drop("rated_at")
    )


def random_split(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = DEFAULT_SPLIT_WEIGHTS,
    seed: int = DEFAULT_SPLIT_SEED,
) -> DataFrame:
    """Randomly assign each rating row to train, validation or test. Deterministic for the same files and seed."""
    row_key = ["_metadata.file_name", "_metadata.row_index", *USER_MOVIE_KEYS]
    return splitting.split_at_random(
        read_table(spark, data_dir, "ratings"), weights, seed, row_key
    ).drop("rated_at")


def stable_split(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = DEFAULT_SPLIT_WEIGHTS,
    seed: int = DEFAULT_SPLIT_SEED,
) -> DataFrame:
    """Split by a hash of user and movie, so a pair's ratings share a split that is stable as new data arrives."""
    return splitting.split_by_pair(
        read_table(spark, data_dir, "ratings"), weights, seed
    ).drop("rated_at")


def split_sizes(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = DEFAULT_SPLIT_WEIGHTS,
    seed: int = DEFAULT_SPLIT_SEED,
) -> DataFrame:
    """Report row, user and movie counts and the mean rating per split, to check that the splits are comparable."""
    return splitting.describe_splits(
        splitting.split_by_pair(read_table(spark, data_dir, "ratings"), weights, seed)
    )


def holdout_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each user's two most recently rated movies, to evaluate a model on future ratings."""
    return splitting.split_by_recency(read_table(spark, data_dir, "ratings"))


def fold_cold_start_report(
    spark: SparkSession, data_dir: str, n_folds: int = 3
) -> DataFrame:
    """Count the cold-start rows that a factor model cannot score, by cross-validation fold and reason."""
    ratings_with_folds = splitting.assign_folds(
        read_table(spark, data_dir, "ratings"), n_folds
    )
    return splitting.count_fold_cold_starts(
        materialize(ratings_with_folds.select(*USER_MOVIE_KEYS, "fold"))
    )


def mean_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-split RMSE of a baseline that always predicts the training mean."""
    return mean_baseline_per_split(
        splitting.split_by_pair(read_table(spark, data_dir, "ratings"))
    )


def bias_baseline_rounds(
    spark: SparkSession, data_dir: str, offsets_dir: str | None = None
) -> DataFrame:
    """Fit user and movie biases and report RMSE per iteration. Write the biases to ``offsets_dir`` if given."""
    splits = build_rating_splits(spark, data_dir)
    model = fit_biases(splits.train)
    if offsets_dir is not None:
        write_table(model.user_offsets(), f"{offsets_dir}/users")
        write_table(model.movie_offsets(), f"{offsets_dir}/movies")
    return model.error_by_pass(train=splits.train, test=splits.test)


def popularity_ranking_quality(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Compute precision, recall and NDCG at ``k`` for the popularity baseline against liked movies in the test set."""
    splits = build_rating_splits(spark, data_dir)
    relevant_pairs = get_liked_pairs(splits.test)
    recommendations = recommend_popular_unseen(
        splits.train, relevant_pairs.select("user_id").distinct(), n=k
    )
    return mean_list_quality(recommendations, relevant_pairs, k)
