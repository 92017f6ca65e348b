"""Non-personalised recommendations: movies ranked by rating count and mean rating."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from reelrank.functions.ratings import finite_or_null
from reelrank.functions.scores import score_sort_keys, quantize_score, bayesian_average
from reelrank.functions.times import timestamp_literal, to_micros, micros_between
from reelrank.operators.catalogue import (
    get_catalogue_ids,
    get_movie_decades,
    get_movie_genres,
)
from reelrank.operators.ranking import (
    SortKeys,
    with_row_number,
    get_top_k_per_group,
    get_top_k,
)
from reelrank.operators.ratings import filter_valid_ratings
from reelrank.operators.unseen import first_unseen

# Below this many ratings a movie's mean says little about its broad appeal.
DEFAULT_MIN_SUPPORT = 500
DEFAULT_TOP_K = 20


def compute_movie_stats(ratings: DataFrame) -> DataFrame:
    """Aggregate finite ratings into ``movie_id, n_ratings, avg_rating``. Supports streaming DataFrames."""
    rating = finite_or_null("rating")
    return ratings.groupBy("movie_id").agg(
        count(rating).alias("n_ratings"), avg(rating).alias("avg_rating")
    )


def with_titles(stats: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner join per-movie rows to their titles, producing one row per matching catalogue row."""
    return movies.select("movie_id", "title").join(stats, "movie_id")


def get_top_with_titles(
    stats: DataFrame, movies: DataFrame, sort_keys: SortKeys, k: int
) -> DataFrame:
    """Return the top ``k`` catalogued movies, deduplicated by minimum title. Only their titles are shuffled."""
    top_movies = get_top_k(
        stats.join(get_catalogue_ids(movies), "movie_id"), sort_keys, k
    )
    titles = movies.select("movie_id", "title").join(broadcast(top_movies), "movie_id")
    deduplicated = titles.groupBy(*top_movies.columns).agg(
        F.min("title").alias("title")
    )
    return (
        deduplicated.select(
            "rank_no", "movie_id", "title", *stats.drop("movie_id").columns
        )
        .orderBy("rank_no")
        .limit(k)
    )


def _most_rated_sort_keys() -> list[Column]:
    return [desc("n_ratings"), asc("movie_id"), asc_nulls_last("title")]


def most_rated(
    ratings: DataFrame,
    movies: DataFrame,
    more_than: int = DEFAULT_MIN_SUPPORT,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the ``k`` most rated catalogue rows whose rating count is strictly greater than ``more_than``."""
    eligible = compute_movie_stats(ratings).filter(col("n_ratings") > more_than)
    return get_top_k(with_titles(eligible, movies), _most_rated_sort_keys(), k)


def rank_all_movies(
    ratings: DataFrame, movies: DataFrame, more_than: int = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Return all movie statistics with titles, ranked as in ``most_rated`` and with an ``above_threshold`` flag."""
    titled_stats = with_titles(compute_movie_stats(ratings), movies)
    ranked = with_row_number(titled_stats, _most_rated_sort_keys(), "rank_no")
    return ranked.select(
        "rank_no",
        *titled_stats.columns,
        (col("n_ratings") > more_than).alias("above_threshold"),
    )


def get_top_rated(
    ratings: DataFrame,
    movies: DataFrame,
    min_ratings: int = DEFAULT_MIN_SUPPORT,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top ``k`` catalogued movies by mean rating, among those with at least ``min_ratings`` ratings."""
    eligible = compute_movie_stats(ratings).filter(col("n_ratings") >= min_ratings)
    sort_keys = [
        quantize_score("avg_rating").desc(),
        desc("n_ratings"),
        asc("movie_id"),
    ]
    return get_top_with_titles(eligible, movies, sort_keys, k)


def compute_weighted_scores(
    ratings: DataFrame, prior_weight: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Return ``movie_id, n_ratings, score``, where the score is a Bayesian average shrunk towards the global mean."""
    per_movie = filter_valid_ratings(ratings).groupBy("movie_id")
    totals = per_movie.agg(
        count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )
    return compute_weighted_scores_from_totals(totals, prior_weight)


def compute_weighted_scores_from_totals(
    totals: DataFrame, prior_weight: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Compute the same scores as ``compute_weighted_scores`` from each movie's ``n_ratings, rating_sum``."""
    global_mean = totals.agg(F.sum("rating_sum") / F.sum("n_ratings")).scalar()
    score = bayesian_average(
        col("rating_sum"), col("n_ratings"), global_mean, prior_weight
    )
    return totals.select("movie_id", "n_ratings", score.alias("score"))


def get_top_by_weighted_score(
    ratings: DataFrame,
    movies: DataFrame,
    prior_weight: float = DEFAULT_MIN_SUPPORT,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top ``k`` catalogued movies by ``compute_weighted_scores``, which needs no minimum rating count."""
    return get_top_with_titles(
        compute_weighted_scores(ratings, prior_weight),
        movies,
        score_sort_keys("score", "movie_id"),
        k,
    )


def get_top_by_genre_and_decade(
    ratings: DataFrame,
    movies: DataFrame,
    prior_weight: float = DEFAULT_MIN_SUPPORT,
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` movies by ``compute_weighted_scores`` for each genre and release decade."""
    scores_with_decade = compute_weighted_scores(ratings, prior_weight).join(
        get_movie_decades(movies), "movie_id"
    )
    scores_with_genre = scores_with_decade.join(get_movie_genres(movies), "movie_id")
    return get_top_k_per_group(
        scores_with_genre, ["genre", "decade"], score_sort_keys("score", "movie_id"), k
    )


def get_trending_movies(
    ratings: DataFrame,
    as_of: datetime,
    half_life: timedelta = timedelta(days=30),
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top ``k`` movies by ``heat``, the exponentially decayed count of ratings before ``as_of``."""
    cutoff = timestamp_literal(as_of)
    weight = F.pow(0.5, micros_between("rated_at", cutoff) / to_micros(half_life))
    weighted = (
        filter_valid_ratings(ratings)
        .filter(col("rated_at") < cutoff)
        .withColumn("weight", weight)
    )
    trend_stats = weighted.groupBy("movie_id").agg(
        count("*").alias("n_ratings"),
        F.sum("weight").alias("heat"),
        try_divide(F.sum(col("weight") * col("rating")), F.sum("weight")).alias(
            "recent_rating"
        ),
    )
    return get_top_k(trend_stats, score_sort_keys("heat", "movie_id"), k)


def recommend_popular_unseen(
    ratings: DataFrame, users: DataFrame, movies: DataFrame | None = None, n: int = 10
) -> DataFrame:
    """Recommend to each user the ``n`` most rated movies they have not rated. ``users`` must be distinct.

    If ``movies`` is given, only catalogued movies are recommended.
    """
    valid_ratings = filter_valid_ratings(ratings)
    counts = valid_ratings.groupBy("movie_id").agg(count("*").alias("n_ratings"))
    if movies is not None:
        counts = counts.join(get_catalogue_ids(movies), "movie_id")
    ranking = with_row_number(counts, [desc("n_ratings"), "movie_id"], "position")
    return first_unseen(users.select("user_id"), ranking, valid_ratings, n)


def sweep_thresholds(
    ratings: DataFrame, thresholds: Sequence[int] = (0, 10, 50, 100, 500, 1000, 5000)
) -> DataFrame:
    """Report the movie count, rating count and best mean rating of the movies above each support threshold."""
    stats = compute_movie_stats(ratings.filter(isnotnull("movie_id")))
    n_ratings = col("n_ratings")
    threshold_aggs = [
        struct(
            lit(threshold).alias("more_than"),
            count_if(n_ratings > threshold).alias("n_movies"),
            zeroifnull(F.sum(when(n_ratings > threshold, n_ratings))).alias(
                "n_ratings"
            ),
            F.max(when(n_ratings > threshold, col("avg_rating"))).alias(
                "best_avg_rating"
            ),
        )
        for threshold in thresholds
    ]
    summary = stats.agg(
        F.sum(n_ratings).alias("total"), array(*threshold_aggs).alias("levels")
    ).select("total", inline("levels"))
    share = try_divide("n_ratings", "total").alias("share")
    return summary.select(
        "more_than", "n_movies", "n_ratings", share, "best_avg_rating"
    )
