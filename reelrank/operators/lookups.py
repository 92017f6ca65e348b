"""Previews and exact-match lookups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, lit

from reelrank.functions.ratings import USER_MOVIE_KEYS, recency_key
from reelrank.operators.checks import row_count
from reelrank.operators.joins import join_lookup
from reelrank.operators.ranking import get_top_k
from reelrank.operators.ratings import filter_valid_ratings


def equals(**filters: object) -> Column:
    """Build a predicate that every named column equals its value. Strings must match exactly."""
    return reduce(
        and_, (col(name) == lit(value) for name, value in filters.items()), lit(True)
    )


def lookup(df: DataFrame, **filters: object) -> DataFrame:
    """Return the rows in which every named column equals its value."""
    return df.filter(equals(**filters))


def preview(df: DataFrame, order_by: Sequence[str], n: int = 3) -> DataFrame:
    """Return the first ``n`` rows in ascending order, nulls last, with ``row_no`` and the total count ``n_rows``."""
    top_rows = get_top_k(df, [asc_nulls_last(name) for name in order_by], n)
    return top_rows.select(
        col("rank_no").alias("row_no"),
        row_count(df).scalar().alias("n_rows"),
        *df.columns,
    )


def get_ratings_by_title(
    ratings: DataFrame, movies: DataFrame, title: str
) -> DataFrame:
    """Return all ratings of movies with exactly this title. A range filter on their ids enables data skipping."""
    movie_ids = lookup(movies, title=title).select("movie_id").distinct()
    in_range = col("movie_id").between(
        *movie_ids.agg(F.min("movie_id"), F.max("movie_id")).first()
    )
    return join_lookup(ratings.filter(in_range), movie_ids, "movie_id", "left_semi")


def lookup_current_ratings(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add the rating count, the latest rating and its timestamp to each requested user-movie pair."""
    requested_ratings = filter_valid_ratings(ratings).join(
        requests.select(*USER_MOVIE_KEYS).distinct(), list(USER_MOVIE_KEYS), "left_semi"
    )
    matches = requested_ratings.groupBy(*USER_MOVIE_KEYS).agg(
        count("*").alias("n_matches"), F.max(recency_key()).alias("current")
    )
    return requests.join(matches, list(USER_MOVIE_KEYS), "left").select(
        *requests.columns,
        coalesce("n_matches", lit(0)).alias("n_matches"),
        "current.rating",
        "current.rated_at",
    )
