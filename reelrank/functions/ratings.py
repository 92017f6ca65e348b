"""Rating scale constants and validation rules for rating rows."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

USER_MOVIE_KEYS = ("user_id", "movie_id")

MIN_RATING = 0.5
MAX_RATING = 5.0
RATING_MIDPOINT = (MIN_RATING + MAX_RATING) / 2
HALF_STARS = [step / 2 for step in range(1, 11)]
LIKE_THRESHOLD = 4.0


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinite values, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(col_name), col(col_name))


def has_both_ids() -> Column:
    """Check that ``user_id`` and ``movie_id`` are both non-null."""
    return col("user_id").isNotNull() & col("movie_id").isNotNull()


def is_valid_rating() -> Column:
    """Check that the row is usable for training: it has both ids and a finite rating."""
    return has_both_ids() & is_finite("rating")


def is_on_scale(rating: Column) -> Column:
    """Check that the rating is one of the ten half-star values."""
    return rating.isin(HALF_STARS)


def clip(value: Column, low: float = MIN_RATING, high: float = MAX_RATING) -> Column:
    """Clip a value to a range, by default the rating scale. Nulls are preserved."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def recency_key(rated_at_col: str = "rated_at", rating_col: str = "rating") -> Column:
    """Build a key that orders a user-movie pair's ratings by timestamp (null is oldest), then by rating."""
    return struct(col(rated_at_col).alias("rated_at"), col(rating_col).alias("rating"))


def cold_start_status(
    user_known: Column, movie_known: Column, known_label: str = "scored"
) -> Column:
    """Return ``new_user``, ``new_movie`` or ``both_new``, or ``known_label`` if the model has seen both ids."""
    return (
        when(user_known & movie_known, known_label)
        .when(movie_known, "new_user")
        .when(user_known, "new_movie")
        .otherwise("both_new")
    )
