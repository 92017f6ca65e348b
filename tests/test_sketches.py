"""Tests that sketch-based estimates are within tolerance of the exact values."""

from __future__ import annotations

import numpy as np
import pytest

from reelrank.operators import sketches
from reelrank.plans import sketches as jobs
from reelrank.plans.shared_sql import MOVIE_GENRES_CTE, VALID_RATINGS_CTE
from tests.brute_force import load_labelled_ratings, to_pandas
from tests.compare import collect_sorted_rows, run_sql


def assert_close(estimates, exact) -> None:
    assert (
        np.abs(np.subtract(estimates, exact)) <= np.maximum(3, 0.05 * np.asarray(exact))
    ).all()


@pytest.fixture(scope="module")
def crowd(spark):
    """Return ratings for two movies with 300,000 raters each, 100,000 of whom rated both.

    These cardinalities are far above what a sketch can count exactly.
    """
    columns = (
        "id - 100000 * (id DIV 300000) AS user_id",
        "id DIV 300000 AS movie_id",
        "4D AS rating",
    )
    return spark.range(600_000).selectExpr(
        *columns, "timestamp_seconds(id * 100) AS rated_at"
    )


def test_approx_distinct_raters_per_genre_and_year(spark, on_all_data):
    sql = f"""
    WITH {VALID_RATINGS_CTE}, {MOVIE_GENRES_CTE}
    SELECT genre, year(rated_at) AS rating_year, count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters
    FROM usable JOIN movie_genres USING (movie_id) WHERE rated_at IS NOT NULL
    GROUP BY GROUPING SETS ((genre, rating_year), (genre)) ORDER BY genre, rating_year NULLS FIRST"""

    def check(data_dir):
        actual = collect_sorted_rows(jobs.approx_distinct_raters(spark, data_dir))
        expected = run_sql(data_dir, sql)
        assert [
            (genre, year or 0, n_ratings) for genre, year, n_ratings, _ in actual
        ] == list(
            zip(expected.genre, expected.rating_year.fillna(0), expected.n_ratings)
        )
        assert_close([row[3] for row in actual], expected.n_raters)

    on_all_data(check)


def test_merges_sketches_from_separate_runs(spark, crowd):
    movies = spark.range(2).selectExpr("id AS movie_id", "'Drama' AS genres")
    first, second = (
        sketches.build_yearly_rater_sketches(
            crowd.where(f"movie_id = {movie_id}"), movies
        )
        for movie_id in (0, 1)
    )
    overall = (
        sketches.estimate_distinct_raters(first.union(second))
        .where("rating_year IS NULL")
        .first()
    )
    assert (overall.n_ratings, overall.approx_raters) == (
        600_000,
        pytest.approx(500_000, rel=0.03),
    )


def test_support_percentiles(spark, on_all_data):
    def check(data_dir):
        ratings = load_labelled_ratings(data_dir)
        actual = to_pandas(jobs.approx_support_quantiles(spark, data_dir))
        assert len(actual) == (12 if len(ratings) else 0)
        for row in actual.itertuples():
            counts = ratings[f"{row.side}_id"].value_counts()
            assert row.n_ids == len(counts) and row.n_ratings in counts.to_numpy()
            assert (counts < row.n_ratings).mean() <= row.percentile / 100 + 0.001
            assert (counts <= row.n_ratings).mean() >= row.percentile / 100 - 0.001

    on_all_data(check)


def test_audience_overlap(spark, on_all_data):
    def check(data_dir):
        ratings = load_labelled_ratings(data_dir)
        actual = collect_sorted_rows(jobs.approx_audience_overlap(spark, data_dir))
        top_ids = sorted(
            ratings.movie_id.value_counts().sort_index().nlargest(20).index
        )
        assert [row[:2] for row in actual] == [
            (left, right) for left in top_ids for right in top_ids if left < right
        ]
        audiences = ratings.groupby("movie_id").user_id.agg(set)
        for left, right, reach, overlap in actual:
            union_size = len(audiences[left] | audiences[right])
            assert_close(reach, union_size)
            assert overlap == pytest.approx(
                len(audiences[left] & audiences[right]) / union_size, abs=0.05
            )

    on_all_data(check)


def test_overlap_of_large_audiences(crowd):
    assert collect_sorted_rows(sketches.estimate_audience_overlap(crowd)) == [
        (0, 1, pytest.approx(500_000, rel=0.03), pytest.approx(0.2, abs=0.02))
    ]
