"""Tests that recompute recommendations by brute force from a job's saved vectors, clusters or neighbours."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from reelrank.plans import behaviour, content
from reelrank.plans.content_sql import CONTENT_TOP_N
from reelrank.plans.shared_sql import VALID_RATINGS_CTE
from tests.brute_force import (
    assert_top_k_lists,
    to_pandas,
    get_factor_matrices,
    rms,
    load_saved_model,
    compute_score_matrix,
)
from tests.compare import assert_matches_sql, run_sql

CATALOGUE_IDS_SQL = "SELECT movie_id FROM movies WHERE movie_id IS NOT NULL"
TITLES_SQL = "SELECT movie_id, min(title) AS title FROM movies WHERE movie_id IS NOT NULL GROUP BY movie_id"
PEOPLE_SQL = "SELECT DISTINCT movie_id, person_id AS feature FROM movie_credits WHERE person_id IS NOT NULL"
WATCHED_SQL = "SELECT DISTINCT user_id, movie_id FROM watch_events WHERE user_id IS NOT NULL AND movie_id IS NOT NULL"

AGGREGATED_LISTS_CTE = """
lists AS (
    SELECT user_id, list(movie_id ORDER BY round(score, 9) DESC, movie_id)[:10] AS movie_ids,
           list(score ORDER BY round(score, 9) DESC, movie_id)[:10] AS scores
    FROM scored ANTI JOIN usable USING (user_id, movie_id) GROUP BY user_id
)"""


def test_implicit_top_n_is_personalized_and_excludes_watched_movies(
    spark, on_rated_data, sample_dir, work_dirs
):
    def check(data_dir):
        recommendations = to_pandas(
            behaviour.implicit_top_n(spark, data_dir, work_dir=work_dirs[data_dir])
        )
        users, movies = get_factor_matrices(
            load_saved_model(spark, work_dirs[data_dir], "plays").vectors
        )
        watched = run_sql(data_dir, WATCHED_SQL)
        assert (set(users.index), set(movies.index)) == (
            set(watched.user_id),
            set(watched.movie_id),
        )
        assert_top_k_lists(
            recommendations,
            compute_score_matrix(users, movies, watched.user_id, watched.movie_id),
            "user_id",
            "movie_id",
            10,
        )
        if data_dir == sample_dir and len(movies) >= 500:
            viewer_counts = watched.movie_id.value_counts()
            assert (
                viewer_counts[recommendations.movie_id].mean()
                >= 3 * viewer_counts.mean()
            )
            assert (
                recommendations.groupby("user_id").movie_id.agg(frozenset).nunique()
                >= len(users) / 4
            )

    on_rated_data(check)


def compute_content_cosines(
    interactions: pd.DataFrame, features: pd.DataFrame, template: pd.DataFrame
) -> pd.DataFrame:
    """Return cosine similarities between user feature counts and movie features, reindexed to match ``template``."""
    movie_vectors = pd.crosstab(features.movie_id, features.feature)
    profiles = (
        interactions.merge(features)
        .groupby(["user_id", "feature"])
        .size()
        .unstack(fill_value=0)
    )
    profiles, movie_vectors = (
        df.div(np.linalg.norm(df, axis=1), axis=0) for df in (profiles, movie_vectors)
    )
    return (
        compute_score_matrix(profiles, movie_vectors[profiles.columns])
        .reindex_like(template)
        .fillna(0)
    )


def test_estimates_beat_mean_baseline_on_held_out_movies(
    spark, on_all_data, sample_dir
):
    sql = f"""
    WITH {VALID_RATINGS_CTE}
    SELECT movie_id, avg(rating) AS avg_rating,
           CAST('0x' || substr(md5('42:' || movie_id), 1, 8) AS BIGINT) % 100 >= 80 AS held_out
    FROM (SELECT DISTINCT * FROM ({CATALOGUE_IDS_SQL})) LEFT JOIN usable USING (movie_id) GROUP BY movie_id"""

    def check(data_dir):
        result = content.new_movie_rating_estimates(spark, data_dir).toArrow()
        assert_matches_sql(result.drop_columns("estimate"), data_dir, sql)
        movies = result.to_pandas()
        assert movies.estimate.between(0.5, 5).all()
        held_out = movies[movies.held_out].dropna()
        train_mean = movies[~movies.held_out].avg_rating.mean()
        if data_dir == sample_dir and len(held_out) >= 100:
            assert rms(held_out.estimate - held_out.avg_rating) < 0.97 * rms(
                train_mean - held_out.avg_rating
            )

    on_all_data(check)


@pytest.mark.parametrize(
    "job",
    [
        behaviour.implicit_top_n,
    ],
)
def test_empty_input_returns_no_recommendations(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
