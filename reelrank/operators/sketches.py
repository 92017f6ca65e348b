"""Approximate distinct counts and percentiles from fixed-size sketches, where exact results would shuffle every user."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    year,
)

from reelrank.functions.times import utc_date
from reelrank.operators.catalogue import get_movie_genres
from reelrank.operators.joins import join_lookup
from reelrank.operators.ratings import compute_support, filter_valid_ratings

# Sketches keep 2**15 registers or hashes, for a standard error of about 0.6%.
SKETCH_BITS = 15

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def build_yearly_rater_sketches(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``genre, rating_year, n_ratings, raters``, where ``raters`` is a HyperLogLog sketch of the user ids."""
    dated_ratings = filter_valid_ratings(ratings).filter(isnotnull("rated_at"))
    return (
        join_lookup(dated_ratings, get_movie_genres(movies), "movie_id")
        .groupBy("genre", year(utc_date("rated_at")).alias("rating_year"))
        .agg(
            count("*").alias("n_ratings"),
            hll_sketch_agg("user_id", SKETCH_BITS).alias("raters"),
        )
    )


def estimate_distinct_raters(sketches: DataFrame) -> DataFrame:
    """Estimate distinct raters per genre and year, and per genre (null ``rating_year``). Sketches may come from separate runs."""
    return sketches.groupingSets(
        [["genre", "rating_year"], ["genre"]], "genre", "rating_year"
    ).agg(
        F.sum("n_ratings").alias("n_ratings"),
        hll_sketch_estimate(hll_union_agg("raters")).alias("approx_raters"),
    )


def estimate_support_percentiles(
    ratings: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the number of ratings per user and per movie."""
    estimates = percentile_approx(
        "n_ratings",
        [percentile / 100 for percentile in percentiles],
        PERCENTILE_ACCURACY,
    )
    percentile_entries = arrays_zip(
        lit(list(percentiles)).alias("percentile"), col("values").alias("n_ratings")
    )
    side_stats = (
        compute_support(ratings)
        .groupBy("side")
        .agg(count("*").alias("n_ids"), estimates.alias("values"))
    )
    return side_stats.select("side", "n_ids", inline(percentile_entries)).select(
        "side", "percentile", "n_ids", "n_ratings"
    )


def estimate_audience_overlap(ratings: DataFrame, k: int = 20) -> DataFrame:
    """Estimate the audience union size and Jaccard similarity for each pair of the ``k`` most rated movies.

    Each audience is aggregated into one theta sketch, so only ``k`` sketches are compared pairwise.
    """
    valid_ratings = filter_valid_ratings(ratings)
    top_movies = (
        valid_ratings.groupBy("movie_id")
        .count()
        .orderBy(desc("count"), "movie_id")
        .limit(k)
    )
    audiences = valid_ratings.join(
        broadcast(top_movies), "movie_id", "left_semi"
    ).groupBy("movie_id")
    audiences = audiences.agg(theta_sketch_agg("user_id", SKETCH_BITS).alias("users"))
    pairs = (
        audiences.agg(
            sort_array(collect_list(struct("movie_id", "users"))).alias("all")
        )
        .select("all", posexplode("all").alias("place", "one"))
        .select("one", explode(F.slice("all", col("place") + 2, k)).alias("other"))
    )
    union_size = theta_sketch_estimate(
        theta_union("one.users", "other.users", SKETCH_BITS)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("one.users", "other.users")
    )
    return pairs.select(
        "one.movie_id",
        col("other.movie_id").alias("other_id"),
        union_size.alias("approx_reach"),
        least(intersection_size / union_size, lit(1.0)).alias("approx_overlap"),
    )
