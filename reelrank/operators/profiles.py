"""Per-user rating statistics, which show how much signal is available for collaborative filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from reelrank.functions.ratings import USER_MOVIE_KEYS
from reelrank.operators.joins import join_lookup
from reelrank.operators.ratings import filter_valid_ratings


def compute_user_medians(ratings: DataFrame) -> DataFrame:
    """Compute exact medians as ``user_id, median_rating`` from a histogram with one row per user and rating value."""
    histogram = (
        filter_valid_ratings(ratings)
        .groupBy("user_id", "rating")
        .agg(count("*").alias("size"))
    )
    running_window = Window.partitionBy("user_id").orderBy("rating")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("size").over(running_window),
            "total": F.sum("size").over(full_window),
        }
    )
    lower = F.min(when(2 * col("reached") >= col("total"), col("rating")))
    upper = F.min(when(2 * col("reached") > col("total"), col("rating")))
    return cumulative.groupBy("user_id").agg(
        ((lower + upper) / 2).alias("median_rating")
    )


def build_rating_profiles(ratings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build one profile row per user with an account or a valid rating.

    ``crowd_rating`` averages the mean ratings, across all users, of the movies that the user rated, so its
    difference from ``avg_rating`` shows the user's rating bias.
    """
    valid_ratings = filter_valid_ratings(ratings)
    movie_means = valid_ratings.groupBy("movie_id").agg(
        avg("rating").alias("movie_mean")
    )
    pair_stats = valid_ratings.groupBy(*USER_MOVIE_KEYS).agg(
        count("*").alias("size"),
        F.sum("rating").alias("total"),
        F.min("rated_at").alias("first"),
        F.max("rated_at").alias("last"),
    )
    user_stats = (
        join_lookup(pair_stats, movie_means, "movie_id")
        .groupBy("user_id")
        .agg(
            F.sum("size").alias("n_ratings"),
            count("*").alias("n_movies"),
            (F.sum("total") / F.sum("size")).alias("avg_rating"),
            (F.sum(col("size") * col("movie_mean")) / F.sum("size")).alias(
                "crowd_rating"
            ),
            F.min("first").alias("first_rated_at"),
            F.max("last").alias("last_rated_at"),
        )
        .join(compute_user_medians(valid_ratings), "user_id")
    )
    users = accounts.select("user_id", lit(True).alias("has_account")).join(
        user_stats, "user_id", "full"
    )
    return users.fillna({"has_account": False, "n_ratings": 0, "n_movies": 0}).select(
        "user_id",
        "has_account",
        "n_ratings",
        "n_movies",
        "avg_rating",
        "median_rating",
        "crowd_rating",
        "first_rated_at",
        "last_rated_at",
    )
