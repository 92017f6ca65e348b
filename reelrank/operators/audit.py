"""Detect data quality issues in ratings, the catalogue and input files before they affect statistics or models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from reelrank.functions.parsing import (
    is_plain_decimal,
    parse_rating,
    parse_whole_number,
)
from reelrank.functions.ratings import USER_MOVIE_KEYS, has_both_ids, is_on_scale
from reelrank.operators.catalogue import get_catalogue_ids
from reelrank.operators.joins import join_lookup
from reelrank.sources.csv_files import FIELD, RATING_FIELDS, type_rating_fields
from reelrank.sources.line_archive import split_fields

# Two fields, each optionally quoted and followed by a comma, which implies a third field.
_THREE_FIELDS_PATTERN = rf"\A{FIELD},{FIELD},"


def audit_ratings(
    ratings: DataFrame, movies: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return ``finding, n_rows, share`` for ten data quality metrics. A row may count towards several."""
    n_rows = col("copies")
    distinct_rows = ratings.groupBy(*USER_MOVIE_KEYS, "rating", "rated_at").agg(
        count("*").alias("copies")
    )
    pairs = distinct_rows.groupBy(*USER_MOVIE_KEYS).agg(
        F.sum(n_rows).alias("copies"),
        count("*").alias("n_distinct"),
        F.sum(when(isnull("rating"), n_rows)).alias("null_rating"),
        F.sum(when(isnull("rated_at"), n_rows)).alias("null_time"),
        F.sum(when(~is_on_scale(col("rating")), n_rows)).alias("off_scale"),
    )
    pairs = join_lookup(
        pairs,
        get_catalogue_ids(movies).withColumn("catalogued", lit(True)),
        "movie_id",
        "left",
    )
    pairs = join_lookup(
        pairs,
        accounts.select("user_id", lit(True).alias("has_account")),
        "user_id",
        "left",
    )
    metrics = {
        "all_rows": n_rows,
        "null_user": when(isnull("user_id"), n_rows),
        "null_movie": when(isnull("movie_id"), n_rows),
        "null_rating": col("null_rating"),
        "null_time": col("null_time"),
        "off_scale": col("off_scale"),
        "exact_repeat": n_rows - col("n_distinct"),
        "repeated_pair": when(has_both_ids(), n_rows - 1),
        "unknown_movie": when(isnotnull("movie_id") & isnull("catalogued"), n_rows),
        "unknown_user": when(isnotnull("user_id") & isnull("has_account"), n_rows),
    }
    totals = pairs.agg(
        *(coalesce(F.sum(expr), lit(0)).alias(name) for name, expr in metrics.items())
    )
    report = totals.withColumn("total", col("all_rows")).unpivot(
        "total", list(metrics), "finding", "n_rows"
    )
    return report.select(
        "finding", "n_rows", try_divide("n_rows", "total").alias("share")
    )


def find_catalogue_mismatches(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the movies that a catalogue join would drop (uncatalogued, unrated) or duplicate (repeated)."""
    rating_counts = ratings.groupBy("movie_id").agg(count("*").alias("n_rating_rows"))
    catalogue_counts = movies.groupBy("movie_id").agg(
        count("*").alias("n_catalogue_rows"), count_distinct("title").alias("n_titles")
    )
    count_cols = ["n_rating_rows", "n_catalogue_rows", "n_titles"]
    joined = (
        rating_counts.join(catalogue_counts, "movie_id", "full")
        .filter(isnotnull("movie_id"))
        .fillna(0, count_cols)
    )
    problem = (
        when(col("n_catalogue_rows") == 0, "uncatalogued")
        .when(col("n_catalogue_rows") > 1, "repeated")
        .when(col("n_rating_rows") == 0, "unrated")
    )
    return joined.select("movie_id", problem.alias("problem"), *count_cols).filter(
        isnotnull("problem")
    )


def validate_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse archived rating lines into typed fields and add the first rejection ``reason``, or null if valid."""
    rating = col("rating")
    reason = (
        when(
            isnull(rating) & ~col("line_text").rlike(_THREE_FIELDS_PATTERN),
            "too_few_fields",
        )
        .when(isnull(parse_whole_number(col("user_id"))), "bad_user_id")
        .when(isnull(parse_whole_number(col("movie_id"))), "bad_movie_id")
        .when(isnull(rating), "missing_rating")
        .when(~is_plain_decimal(rating), "bad_rating")
        .when(~is_on_scale(parse_rating(rating)), "off_scale")
    )
    return type_rating_fields(
        split_fields(lines, RATING_FIELDS).withColumn("reason", reason)
    )


def get_accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the typed rating rows that passed ``validate_rating_lines``."""
    return validated.filter(isnull("reason")).select(
        "file_name", "line_no", *USER_MOVIE_KEYS, "rating", "rated_at"
    )


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the raw lines rejected by ``validate_rating_lines``, with their file name, line number and reason."""
    return validated.filter(isnotnull("reason")).select(
        "file_name", "line_no", "reason", "line_text"
    )
