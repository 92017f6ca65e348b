"""Tests for popularity rankings on a dataset small enough to verify by hand."""

from __future__ import annotations

from datetime import timedelta

import pytest

from reelrank.operators import popularity
from reelrank.operators.ratings import global_mean
from tests.awkward_tables import utc_datetime
from tests.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def ratings(spark):
    ratings_by_movie = {
        1: [5.0, 3.0, 1.0],
        2: [4.5, 4.5],
        3: [2.0, 4.0, None],
        9: [4.0],
    }
    rows = [
        (user, movie, rating)
        for movie, values in ratings_by_movie.items()
        for user, rating in enumerate(values)
    ]
    return spark.createDataFrame(rows, "user_id int, movie_id int, rating double")


@pytest.fixture(scope="module")
def movies(spark):
    return spark.createDataFrame(
        [(1, "Alpha"), (2, "Beta"), (3, "Gamma"), (4, "Unrated")],
        "movie_id int, title string",
    )


def collect_ranked_movie_ids(ranking) -> list[int]:
    return [
        movie_id
        for _, movie_id in collect_sorted_rows(ranking.select("rank_no", "movie_id"))
    ]


def test_statistics_skip_null_ratings(ratings):
    assert collect_sorted_rows(popularity.compute_movie_stats(ratings)) == [
        (1, 3, 3.0),
        (2, 2, 4.5),
        (3, 2, 3.0),
        (9, 1, 4.0),
    ]
    assert collect_sorted_rows(global_mean(ratings)) == [(3.5,)]


def test_most_rated_uses_exclusive_threshold_and_breaks_ties_by_id(ratings, movies):
    assert collect_ranked_movie_ids(
        popularity.most_rated(ratings, movies, more_than=2)
    ) == [1]
    assert collect_ranked_movie_ids(
        popularity.most_rated(ratings, movies, more_than=0)
    ) == [1, 2, 3]


def test_top_rated_uses_inclusive_threshold_and_breaks_ties_by_count(ratings, movies):
    assert collect_ranked_movie_ids(
        popularity.get_top_rated(ratings, movies, min_ratings=2)
    ) == [2, 1, 3]


def test_weighted_scores_lie_between_movie_mean_and_global_mean(ratings, movies):
    ranking = popularity.get_top_by_weighted_score(ratings, movies, prior_weight=2)
    assert collect_sorted_rows(ranking.select("rank_no", "movie_id", "score")) == [
        (1, 2, 4.0),
        (2, 3, 3.25),
        (3, 1, 3.2),
    ]


def test_trending_score_halves_every_half_life(spark):
    rows = [
        (1, 1, 4.0, utc_datetime(2024, days=-1)),
        (2, 1, 1.0, utc_datetime(2024, days=-2)),
        (3, 1, 5.0, utc_datetime(2024)),
        (4, 2, 5.0, utc_datetime(1990)),
    ]
    ratings = spark.createDataFrame(
        rows, "user_id long, movie_id long, rating double, rated_at timestamp"
    )
    assert collect_sorted_rows(
        popularity.get_trending_movies(ratings, utc_datetime(2024), timedelta(days=1))
    ) == [(1, 1, 2, 0.75, 3.0), (2, 2, 1, 0.0, None)]
