"""Jobs that rank movies by popularity and rating, and build user rating profiles."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import popularity
from reelrank.operators.popularity import DEFAULT_TOP_K, DEFAULT_MIN_SUPPORT
from reelrank.operators.profiles import build_rating_profiles
from reelrank.plans.loading import upsert_current_ratings
from reelrank.sources.tables import read_table, read_tables
from reelrank.sources.workspace import new_workspace_path
from reelrank.stores.merged import MovieTotals

END_OF_HISTORY = datetime(2025, 1, 1, tzinfo=timezone.utc)


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating for each movie."""
    return popularity.compute_movie_stats(read_table(spark, data_dir, "ratings"))


def most_rated_movies(
    spark: SparkSession,
    data_dir: str,
    more_than: int = DEFAULT_MIN_SUPPORT,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top ``k`` movies by rating count, with title and mean rating."""
    return popularity.most_rated(
        *read_tables(spark, data_dir, "ratings", "movies"), more_than, k
    )


def titled_movie_ranking(
    spark: SparkSession, data_dir: str, more_than: int = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Rank all rated movies in the catalogue by rating count."""
    return popularity.rank_all_movies(
        *read_tables(spark, data_dir, "ratings", "movies"), more_than
    )


def top_rated_movies(
    spark: SparkSession,
    data_dir: str,
    min_ratings: int = DEFAULT_MIN_SUPPORT,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top ``k`` movies by mean rating among those with at least ``min_ratings`` ratings."""
    return popularity.get_top_rated(
        *read_tables(spark, data_dir, "ratings", "movies"), min_ratings, k
    )


def weighted_top_movies(
    spark: SparkSession,
    data_dir: str,
    prior_weight: float = DEFAULT_MIN_SUPPORT,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top ``k`` movies by Bayesian average rating."""
    return popularity.get_top_by_weighted_score(
        *read_tables(spark, data_dir, "ratings", "movies"), prior_weight, k
    )


def top_movies_per_genre_decade(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` movies for each genre and release decade."""
    return popularity.get_top_by_genre_and_decade(
        *read_tables(spark, data_dir, "ratings", "movies"), k=k
    )


def trending_movies(
    spark: SparkSession, data_dir: str, as_of: datetime = END_OF_HISTORY
) -> DataFrame:
    """Return the top movies by time-decayed rating count, using a 30-day half-life."""
    return popularity.get_trending_movies(read_table(spark, data_dir, "ratings"), as_of)


def popular_unseen_per_user(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Recommend to each account the ``n`` most rated catalogue movies that it has not rated."""
    return popularity.recommend_popular_unseen(
        *read_tables(spark, data_dir, "ratings", "user_accounts", "movies"), n
    )


def support_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many movies and ratings each candidate support threshold would retain."""
    return popularity.sweep_thresholds(read_table(spark, data_dir, "ratings"))


def refresh_movie_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update stored movie statistics from delivered ratings, and return before and after values."""
    work_dir = work_dir or new_workspace_path(spark, "stats")
    totals = MovieTotals(spark, f"{work_dir}/movie_totals")
    totals.catch_up(
        upsert_current_ratings(spark, data_dir, f"{work_dir}/current_ratings")
    )
    stats_before = totals.stats(as_of=0).toDF("movie_id", "n_before", "avg_before")
    stats_after = totals.stats().toDF("movie_id", "n_after", "avg_after")
    return stats_before.join(stats_after, "movie_id", "right").fillna({"n_before": 0})


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a rating profile for every user, including users with no ratings."""
    return build_rating_profiles(
        *read_tables(spark, data_dir, "ratings", "user_accounts")
    )
