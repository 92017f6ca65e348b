"""User genre profiles and affinity between genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    inline,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from reelrank.functions.ratings import LIKE_THRESHOLD
from reelrank.operators.catalogue import get_movie_genres
from reelrank.operators.joins import join_lookup
from reelrank.operators.ratings import get_liked_pairs, filter_valid_ratings
from reelrank.sources.workspace import materialize


def build_genre_profiles(
    ratings: DataFrame, movies: DataFrame, like_threshold: float = LIKE_THRESHOLD
) -> DataFrame:
    """Return ``user_id, genre, n_liked, weight``: liked movie counts per genre, raw and L2-normalised per user."""
    liked = join_lookup(
        get_liked_pairs(ratings, like_threshold), get_movie_genres(movies), "movie_id"
    )
    counts = liked.groupBy("user_id", "genre").agg(count("*").alias("n_liked"))
    l2_norm = sqrt(F.sum(col("n_liked") ** 2).over(Window.partitionBy("user_id")))
    return counts.withColumn("weight", col("n_liked") / l2_norm)


def compute_genre_affinity(
    ratings: DataFrame, movies: DataFrame, like_threshold: float = LIKE_THRESHOLD
) -> DataFrame:
    """For each ordered genre pair, count the fans of the first who like the second and those who never rated it.

    ``confidence`` is the fraction of the first genre's fans who are also fans of the second, and ``lift``
    divides it by the same fraction among fans of any genre. Users with identical liked and rated genres are
    pre-aggregated before genre pairs are generated.
    """
    genre_ratings = join_lookup(
        filter_valid_ratings(ratings), get_movie_genres(movies), "movie_id"
    )
    fan_flags = genre_ratings.groupBy("user_id", "genre").agg(
        (F.max("rating") >= like_threshold).alias("is_fan")
    )
    user_genres = fan_flags.groupBy("user_id").agg(
        sort_array(collect_list(when(col("is_fan"), col("genre")))).alias("liked"),
        sort_array(
            collect_list(struct(col("genre").alias("other_genre"), "is_fan"))
        ).alias("tried"),
    )
    profile_counts = materialize(
        user_genres.filter(size("liked") > 0)
        .groupBy("liked", "tried")
        .agg(count("*").alias("n_users"))
    )

    liked_genres = profile_counts.withColumn("genre", explode("liked"))
    fan_counts = liked_genres.groupBy("genre").agg(F.sum("n_users").alias("n_fans"))
    overlaps = (
        liked_genres.select("genre", "n_users", inline("tried"))
        .groupBy("genre", "other_genre")
        .agg(
            F.sum("n_users").alias("n_tried"),
            F.sum(when(col("is_fan"), col("n_users"))).alias("n_both"),
        )
    )
    all_genres = (
        fan_counts.toDF("other_genre", "n_other_fans")
        .agg(collect_list(struct("*")))
        .scalar()
    )
    genre_pairs = fan_counts.withColumn("others", all_genres).select(
        "genre", "n_fans", inline("others")
    )
    genre_pairs = genre_pairs.filter(col("genre") != col("other_genre")).join(
        overlaps, ["genre", "other_genre"], "left"
    )
    confidence = col("n_both") / col("n_fans")
    return genre_pairs.fillna(0, ["n_tried", "n_both"]).select(
        "genre",
        "other_genre",
        "n_fans",
        "n_both",
        (col("n_fans") - col("n_tried")).alias("n_untried"),
        confidence.alias("confidence"),
        (
            confidence
            * profile_counts.agg(F.sum("n_users")).scalar()
            / col("n_other_fans")
        ).alias("lift"),
    )
