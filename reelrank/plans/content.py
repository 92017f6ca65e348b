"""Content-based recommendation jobs using movie genres, directors and actors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.hashing import seeded_bucket
from reelrank.operators import content
from reelrank.operators.behaviour import watched_movies
from reelrank.operators.genres import build_genre_profiles
from reelrank.operators.popularity import compute_movie_stats
from reelrank.operators.ratings import get_liked_pairs, filter_valid_ratings
from reelrank.operators.splitting import DEFAULT_SPLIT_SEED
from reelrank.sources.tables import read_tables
from reelrank.sources.workspace import materialize


def user_genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's content profile from the genres of the movies they liked."""
    return build_genre_profiles(*read_tables(spark, data_dir, "ratings", "movies"))


def content_top_n(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Recommend unrated movies that match each user's genre profile, independently of other users."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return content.recommend_by_genres(
        get_liked_pairs(ratings), filter_valid_ratings(ratings), movies, n
    )


def similar_movies_by_content(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Find each movie's ``k`` most similar movies by genres and credits, including unrated movies."""
    return content.similar_by_content(
        *read_tables(spark, data_dir, "movies", "movie_credits"), k
    )


def watched_people_top_n(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Recommend movies based on the directors and actors in a user's watch history. Requires no ratings."""
    events, credits = read_tables(spark, data_dir, "watch_events", "movie_credits")
    watched = watched_movies(events)
    return content.recommend_by_people(watched, watched, credits, n)


def new_movie_rating_estimates(
    spark: SparkSession, data_dir: str, train_percent: int = 80
) -> DataFrame:
    """Estimate every movie's mean rating from genres and credits, with a holdout set for measuring error."""
    ratings, movies, credits = read_tables(
        spark, data_dir, "ratings", "movies", "movie_credits"
    )
    is_held_out = seeded_bucket(DEFAULT_SPLIT_SEED, 100, "movie_id") >= train_percent
    stats = materialize(compute_movie_stats(filter_valid_ratings(ratings)))
    estimates = content.estimate_mean_ratings(
        stats.filter(~is_held_out), movies, credits
    )
    return estimates.join(stats, "movie_id", "left").select(
        "movie_id", "avg_rating", is_held_out.alias("held_out"), "estimate"
    )
