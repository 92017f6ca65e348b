"""Cleaned views of a movie catalogue that may contain null or duplicate ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, struct

from reelrank.functions.titles import genre_list, release_year


def _drop_null_movie_ids(df: DataFrame) -> DataFrame:
    return df.filter(col("movie_id").isNotNull())


def get_catalogue_ids(movies: DataFrame) -> DataFrame:
    """Return the distinct non-null ``movie_id`` values."""
    return _drop_null_movie_ids(movies).select("movie_id").distinct()


def deduplicate_movies(movies: DataFrame) -> DataFrame:
    """Keep the first row per ``movie_id``, ordered by title and then genres, with nulls last."""
    sort_key = struct(
        isnull("title").alias("no_title"),
        "title",
        isnull("genres").alias("no_genres"),
        "genres",
    )
    deduplicated = (
        _drop_null_movie_ids(movies)
        .groupBy("movie_id")
        .agg(F.min(sort_key).alias("first"))
    )
    return deduplicated.select("movie_id", "first.title", "first.genres")


def get_movie_titles(movies: DataFrame) -> DataFrame:
    """Return ``movie_id, title`` with each movie's first title in sort order, or null if it has none."""
    return (
        _drop_null_movie_ids(movies)
        .groupBy("movie_id")
        .agg(F.min("title").alias("title"))
    )


def get_movie_genres(movies: DataFrame) -> DataFrame:
    """Return the distinct ``movie_id, genre`` pairs across all catalogue rows."""
    return (
        _drop_null_movie_ids(movies)
        .select("movie_id", explode(genre_list("genres")).alias("genre"))
        .distinct()
    )


def get_movie_people(credits: DataFrame) -> DataFrame:
    """Return the distinct ``movie_id, person_id`` pairs, regardless of role."""
    return (
        _drop_null_movie_ids(credits)
        .filter(col("person_id").isNotNull())
        .select("movie_id", "person_id")
        .distinct()
    )


def get_movie_decades(movies: DataFrame) -> DataFrame:
    """Return ``movie_id, decade`` from the earliest year in each movie's titles, omitting movies without a year."""
    years = (
        _drop_null_movie_ids(movies)
        .groupBy("movie_id")
        .agg(F.min(release_year("title")).alias("year"))
    )
    return years.filter(col("year").isNotNull()).selectExpr(
        "movie_id", "year - year % 10 AS decade"
    )
