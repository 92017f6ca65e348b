"""Jobs based on implicit feedback (watch events) rather than explicit ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.ratings import USER_MOVIE_KEYS
from reelrank.operators.behaviour import interactions, next_movies, watched_movies
from reelrank.operators.factorization import AlsConfig
from reelrank.operators.joins import join_lookup
from reelrank.operators.ratings import compute_pair_means
from reelrank.operators.recommend import top_movies
from reelrank.plans.models import get_model_registry
from reelrank.sources.tables import read_table, read_tables
from reelrank.sources.workspace import materialize


def interaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate watch events per user-movie pair and join the pair's mean rating, if any."""
    events, ratings = read_tables(spark, data_dir, "watch_events", "ratings")
    mean_ratings = compute_pair_means(
        join_lookup(ratings, watched_movies(events), USER_MOVIE_KEYS, "left_semi")
    )
    return interactions(events).join(
        mean_ratings.selectExpr(*USER_MOVIE_KEYS, "rating AS avg_rating"),
        list(USER_MOVIE_KEYS),
        "left",
    )


def implicit_top_n(
    spark: SparkSession, data_dir: str, n: int = 10, work_dir: str | None = None
) -> DataFrame:
    """Recommend unwatched movies using a persisted implicit ALS model trained on play counts."""
    play_counts = interactions(read_table(spark, data_dir, "watch_events"))
    play_counts = materialize(
        play_counts.selectExpr(*USER_MOVIE_KEYS, "CAST(n_plays AS DOUBLE) AS rating")
    )
    model = get_model_registry(spark, work_dir).fitted(
        "plays", play_counts, AlsConfig(implicit_alpha=1.0)
    )
    return top_movies(model, play_counts, n, seen_once=True)


def watch_next(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` movies most often played immediately after each movie."""
    return next_movies(read_table(spark, data_dir, "watch_events"), k)
