"""Filters and aggregations of the rating history that are shared across operators."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from reelrank.functions.ratings import (
    LIKE_THRESHOLD,
    USER_MOVIE_KEYS,
    finite_or_null,
    is_valid_rating,
    recency_key,
)


class MatrixShape(NamedTuple):
    """Rating matrix statistics: size, maximum rating counts per user and per movie, and mean rating."""

    n_users: int
    n_movies: int
    n_ratings: int
    most_per_user: int
    most_per_movie: int
    mean_rating: float | None


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with both ids and a finite rating. Duplicates and out-of-range ratings are retained."""
    return ratings.filter(is_valid_rating())


def global_mean(ratings: DataFrame) -> DataFrame:
    """Return the mean of the finite ratings as one ``mean_rating`` row. Use ``.scalar()`` for a scalar subquery."""
    return ratings.agg(avg(finite_or_null("rating")).alias("mean_rating"))


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and movie, breaking timestamp ties by the higher rating."""
    latest_df = (
        filter_valid_ratings(ratings)
        .groupBy(*USER_MOVIE_KEYS)
        .agg(F.max(recency_key()).alias("winner"))
    )
    return latest_df.select(*USER_MOVIE_KEYS, "winner.rating", "winner.rated_at")


def compute_pair_means(ratings: DataFrame) -> DataFrame:
    """Compute the rating matrix entries: ``n_ratings`` and the mean ``rating`` per user and movie."""
    return (
        filter_valid_ratings(ratings)
        .groupBy(*USER_MOVIE_KEYS)
        .agg(count("*").alias("n_ratings"), avg("rating").alias("rating"))
    )


def get_liked_pairs(
    ratings: DataFrame, like_threshold: float = LIKE_THRESHOLD
) -> DataFrame:
    """Return the distinct user-movie pairs with any rating of at least ``like_threshold``."""
    return (
        filter_valid_ratings(ratings)
        .filter(col("rating") >= like_threshold)
        .select(*USER_MOVIE_KEYS)
        .distinct()
    )


def explode_sides(pairs: DataFrame) -> DataFrame:
    """Emit each row twice with leading ``side, id`` columns: once for its user and once for its movie."""
    return pairs.selectExpr(
        "stack(2, 'user', bigint(user_id), 'movie', bigint(movie_id)) AS (side, id)",
        "*",
    )


def compute_support(ratings: DataFrame) -> DataFrame:
    """Count the valid ratings per user and per movie, returning ``side, id, n_ratings``."""
    return (
        explode_sides(filter_valid_ratings(ratings))
        .groupBy("side", "id")
        .agg(count("*").alias("n_ratings"))
    )


def compute_rating_totals(ratings: DataFrame) -> DataFrame:
    """Compute the same counts as ``compute_support``, plus each id's ``rating_sum``."""
    grouped = explode_sides(filter_valid_ratings(ratings)).groupBy("side", "id")
    return grouped.agg(
        count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )


def compute_matrix_shape(totals: DataFrame) -> MatrixShape:
    """Compute rating matrix statistics from the output of ``compute_rating_totals``."""
    stats_df = totals.selectExpr(
        "count_if(side = 'user')",
        "count_if(side = 'movie')",
        "zeroifnull(sum(n_ratings) FILTER (WHERE side = 'user'))",
        "zeroifnull(max(n_ratings) FILTER (WHERE side = 'user'))",
        "zeroifnull(max(n_ratings) FILTER (WHERE side = 'movie'))",
        "sum(rating_sum) / sum(n_ratings)",
    )
    return MatrixShape(*stats_df.first())
