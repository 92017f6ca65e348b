"""Split ratings into train, validation and test sets."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    isnotnull,
    lit,
    pmod,
    rand,
    when,
    xxhash64,
)

from reelrank.functions.hashing import seeded_bucket
from reelrank.functions.ratings import USER_MOVIE_KEYS, cold_start_status
from reelrank.operators.joins import join_lookup
from reelrank.operators.ranking import get_top_k_per_group
from reelrank.operators.ratings import get_latest_ratings, filter_valid_ratings
from reelrank.sources.workspace import materialize_partitioned

DEFAULT_SPLIT_WEIGHTS = (0.6, 0.2, 0.2)
DEFAULT_SPLIT_SEED = 42

_NUM_BUCKETS = 100
_HASH_RANGE = 2**53


class Splits(NamedTuple):
    """Disjoint train, validation and test sets of ratings."""

    train: DataFrame
    validation: DataFrame
    test: DataFrame

    @classmethod
    def of(cls, split_ratings: DataFrame) -> Splits:
        """Build the three sets by filtering on the ``split`` column."""
        return cls(
            *(
                split_ratings.filter(col("split") == name).drop("split")
                for name in cls._fields
            )
        )


def _split_label_expr(
    uniform_value: Column, weights: Sequence[float], scale: float
) -> Column:
    """Map a value uniformly distributed in ``[0, scale)`` to a split label."""
    if len(weights) != len(Splits._fields) or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(
            f"Expected three non-negative weights with a positive sum, got {weights}."
        )
    train_end, validation_end = (
        round(scale * sum(weights[:end]) / sum(weights), 9) for end in (1, 2)
    )
    return (
        when(uniform_value < train_end, "train")
        .when(uniform_value < validation_end, "validation")
        .otherwise("test")
    )


def split_at_random(
    ratings: DataFrame,
    weights: Sequence[float] = DEFAULT_SPLIT_WEIGHTS,
    seed: int = DEFAULT_SPLIT_SEED,
    row_key: Sequence[str] = (),
) -> DataFrame:
    """Assign each row an independent random ``split`` that is stable across reads.

    If ``row_key`` names the columns that identify a row, the assignment is based on their hash and is
    independent of partitioning. Otherwise, it is generated randomly once and materialized.
    """
    uniform_value = (
        pmod(xxhash64(lit(seed), *row_key), _HASH_RANGE) / _HASH_RANGE
        if row_key
        else rand(seed)
    )
    split_ratings = ratings.withColumn("split", uniform_value).withColumn(
        "split", _split_label_expr(col("split"), weights, 1)
    )
    return split_ratings if row_key else materialize_partitioned(split_ratings, "split")


def split_by_pair(
    ratings: DataFrame,
    weights: Sequence[float] = DEFAULT_SPLIT_WEIGHTS,
    seed: int = DEFAULT_SPLIT_SEED,
) -> DataFrame:
    """Add ``bucket`` and ``split`` columns to the valid ratings by hashing the user-movie pair.

    All ratings of a pair land in the same split, so duplicates cannot leak from train into test, and
    new data never reassigns existing rows.
    """
    bucketed = filter_valid_ratings(ratings).withColumn(
        "bucket", seeded_bucket(seed, _NUM_BUCKETS, *USER_MOVIE_KEYS)
    )
    return bucketed.withColumn(
        "split", _split_label_expr(col("bucket"), weights, _NUM_BUCKETS)
    )


def materialize_splits(
    ratings: DataFrame,
    weights: Sequence[float] = DEFAULT_SPLIT_WEIGHTS,
    seed: int = DEFAULT_SPLIT_SEED,
) -> Splits:
    """Materialize the splits from ``split_by_pair`` so repeated reads do not recompute the hash."""
    return Splits.of(
        materialize_partitioned(
            split_by_pair(ratings, weights, seed).drop("bucket"), "split"
        )
    )


def split_by_recency(ratings: DataFrame) -> DataFrame:
    """Return the latest ratings with a ``split`` that holds out each user's two most recent movies.

    The most recent goes to test and the one before it to validation. Users with fewer than three
    movies stay entirely in train, so every test user also appears in the training data.
    """
    latest_ratings = get_latest_ratings(ratings)
    recent_per_user = get_top_k_per_group(
        latest_ratings, ["user_id"], [desc_nulls_last("rated_at"), "movie_id"], 3
    )
    held_out = (
        recent_per_user.withColumn(
            "n_recent", count("*").over(Window.partitionBy("user_id"))
        )
        .filter((col("n_recent") == 3) & (col("rank_no") < 3))
        .select(
            *USER_MOVIE_KEYS,
            when(col("rank_no") == 1, "test").otherwise("validation").alias("split"),
        )
    )
    return latest_ratings.join(held_out, list(USER_MOVIE_KEYS), "left").fillna(
        {"split": "train"}
    )


def describe_splits(split_ratings: DataFrame) -> DataFrame:
    """Return the row, user and movie counts and the mean rating of each non-empty ``split``."""
    return split_ratings.groupBy("split").agg(
        *_count_aggregates(), avg("rating").alias("avg_rating")
    )


def _count_aggregates() -> list[Column]:
    distinct_counts = [
        count_distinct(f"{side}_id").alias(f"n_{side}s") for side in ("user", "movie")
    ]
    return [count("*").alias("n_rows"), *distinct_counts]


def assign_folds(
    ratings: DataFrame, n_folds: int = 3, seed: int = DEFAULT_SPLIT_SEED
) -> DataFrame:
    """Add a cross-validation ``fold`` column to the valid ratings by hashing the user-movie pair."""
    return filter_valid_ratings(ratings).withColumn(
        "fold", seeded_bucket(seed, n_folds, *USER_MOVIE_KEYS)
    )


def count_fold_cold_starts(fold_ratings: DataFrame) -> DataFrame:
    """Count each fold's rows by cold-start status: whether the user or movie is absent from all other folds."""
    counts = _count_cold_starts_for_side(fold_ratings, "user", "movie").join(
        _count_cold_starts_for_side(fold_ratings, "movie", "user").drop("n_rows"),
        ["fold", "status"],
    )
    return counts.withColumn(
        "share", col("n_rows") / F.sum("n_rows").over(Window.partitionBy("fold"))
    )


def _count_cold_starts_for_side(
    fold_ratings: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Return ``fold, status, n_rows, n_<side>s``, pre-aggregating to a few rows per id to avoid sorting the ratings."""
    key, other_key = f"{side}_id", f"{other_side}_id"
    other_known_flags = fold_ratings.groupBy(other_key).agg(
        (F.min("fold") < F.max("fold")).alias(f"{other_side}_known")
    )
    flagged_ratings = join_lookup(
        fold_ratings.filter(isnotnull(key)),
        other_known_flags.hint("shuffle_hash"),
        other_key,
        "left",
    )
    key_counts = flagged_ratings.groupBy(key, "fold", f"{other_side}_known").count()
    key_window = Window.partitionBy(key)
    key_counts = key_counts.withColumn(
        f"{side}_known", F.min("fold").over(key_window) < F.max("fold").over(key_window)
    )
    status = cold_start_status(col("user_known"), col("movie_known"), "scorable").alias(
        "status"
    )
    grouped = key_counts.filter(isnotnull(f"{other_side}_known")).groupBy(
        "fold", status
    )
    return grouped.agg(F.sum("count").alias("n_rows"), count("*").alias(f"n_{side}s"))
