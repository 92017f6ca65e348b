"""Tests for shuffle volume and disk usage in large jobs. All ratings and vectors are synthetic."""

from __future__ import annotations

import time

import numpy as np
import pytest

from reelrank.operators import alternation, joins
from reelrank.operators.clustering import recommend_by_cluster
from reelrank.operators.factorization import (
    AlsConfig,
    FactorModel,
    fit_als,
    fold_in,
    upsert_vectors,
)
from reelrank.operators.search import dense
from reelrank.plans import models
from reelrank.sources.workspace import materialize
from tests.compare import assert_same_rows
from tests.test_search import brute_force_top_k, make_pair_df, make_vector_df


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def measure_shuffle_writes(spark, action) -> tuple[int, int]:
    """Run ``action`` and return the shuffle records and bytes written by its Spark jobs."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    job_group = f"measured-{time.time_ns()}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return sum(stage.shuffleWriteRecords() for stage in stages), sum(
        stage.shuffleWriteBytes() for stage in stages
    )


def make_small_model(spark) -> FactorModel:
    """Build a model of ten users and ten movies with factors ``(id, 1)``. Movie 3 has most of the ratings."""
    ids = spark.range(20).selectExpr(
        "IF(id < 10, 'user', 'movie') AS side", "id % 10 AS id"
    )
    vectors = ids.selectExpr(
        "*", "IF(id = 3, 91L, 1L) AS n_ratings", "array(double(id), 1D) AS factors"
    )
    return FactorModel(materialize(vectors), AlsConfig(rank=2), 3.0, 10, 10, 100)


@pytest.fixture
def large_fits(spark, monkeypatch):
    """Treat every ratings table as large and stub model fitting to record start and end events."""
    events, model = [], make_small_model(spark)

    def fake_fit(_):
        events.append("start")
        time.sleep(1)
        events.append("end")
        return model

    for name in ("fit_als", "fit_biases"):
        monkeypatch.setattr(models, name, fake_fit)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    return events


def test_large_fit_materializes_between_iterations_to_free_shuffle_files(
    spark, monkeypatch
):
    ratings = spark.range(300).selectExpr(
        "id % 31 AS user_id", "id % 20 AS movie_id", "1D + id % 7 / 2 AS rating"
    )
    config = AlsConfig(rank=2, max_iter=3)
    materialized_counts = []
    baseline_model = fit_als(ratings, config)

    def materialize_spy(df):
        materialized_df = materialize(df)
        if "ids" in materialized_df.columns:
            materialized_counts.append(
                materialized_df.selectExpr("sum(length(ids)) / 8").first()[0]
            )
        return materialized_df

    monkeypatch.setattr(alternation, "materialize", materialize_spy)
    monkeypatch.setattr(alternation, "SHUFFLE_BYTES_PER_PLAN", 1, raising=False)
    assert_same_rows(fit_als(ratings, config).vectors, baseline_model.vectors)
    assert materialized_counts == [20, 20]


def test_large_serving_and_candidate_models_are_fitted_sequentially(
    spark, awkward_dir, large_fits
):
    assert models.als_retrain_and_promote(spark, awkward_dir).count() == 2
    assert large_fits == ["start", "end"] * 2


def test_large_predictors_are_fitted_sequentially(spark, awkward_dir, large_fits):
    assert models.compare_predictors(spark, awkward_dir).count() == 4
    assert large_fits == ["start", "end"] * 2


def measure_search_shuffle_rows(
    spark, monkeypatch, exclusion_mask: np.ndarray, k: int
) -> int:
    """Verify a region-based search where the first 60 targets score far higher, and return its shuffle row count."""
    monkeypatch.setattr(dense, "DIRECT_PRODUCTS", 0)
    monkeypatch.setattr(dense, "REGION_SIZE", 128)
    rng = np.random.default_rng(0)
    queries, targets = (1 + rng.random((size, 3)) for size in exclusion_mask.shape)
    targets[:60] *= 10
    vector_dfs = make_vector_df(spark, "query_id", queries), make_vector_df(
        spark, "target_id", targets
    )
    exclusions_df = make_pair_df(spark, exclusion_mask)
    expected = brute_force_top_k(queries @ targets.T, ~exclusion_mask, k)
    return measure_shuffle_writes(
        spark,
        lambda: assert_same_rows(
            dense.best_dot_products(*vector_dfs, k, exclusions_df), expected
        ),
    )[0]


def test_exclusions_in_pruned_regions_are_not_shuffled(cluster, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 500 * 32)
    exclusion_mask = np.zeros((50, 1000), bool)
    exclusion_mask[:, 30:] = True
    assert (
        measure_search_shuffle_rows(cluster, monkeypatch, exclusion_mask, 3)
        < exclusion_mask.sum() * 0.75
    )


@pytest.fixture(scope="module")
def wide_model(cluster):
    """Return a model with 5,000 users and 10 movies."""
    ids = cluster.range(5010).selectExpr("IF(id < 10, 'movie', 'user') AS side", "id")
    vectors = materialize(
        ids.selectExpr("*", "1L AS n_ratings", "array(double(id), 1D) AS factors")
    )
    return FactorModel(vectors, AlsConfig(rank=2), 3.0, 5000, 10, 5000)


def test_small_upsert_does_not_shuffle_unchanged_vectors(cluster, wide_model):
    updates_df = cluster.range(5008, 5012).selectExpr(
        "id AS user_id", "2L AS n_ratings", "array(0D, 0D) AS factors"
    )

    def run_upsert():
        model = upsert_vectors(wide_model, "user", updates_df)
        assert (
            model.n_users == 5002 and model.users.filter("n_ratings = 2").count() == 4
        )

    assert measure_shuffle_writes(cluster, run_upsert)[0] < 100


@pytest.mark.parametrize("n_broadcast", [0, 2, 10])
def test_predictions_are_independent_of_broadcast_threshold(
    cluster, monkeypatch, n_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", n_broadcast * 64)
    pairs = cluster.range(144).selectExpr(
        "nullif(id DIV 12, 11) AS user_id", "nullif(id % 12, 11) AS movie_id"
    )
    expected = pairs.selectExpr(
        "*",
        "IF(user_id < 10 AND movie_id < 10, user_id * movie_id + 1D, NULL) AS prediction",
    )
    assert_same_rows(make_small_model(cluster).predict(pairs).drop("status"), expected)


def test_popular_movie_vectors_are_not_shuffled_per_request(cluster, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 300 * 368)
    ids = cluster.range(800).selectExpr(
        "IF(id < 400, 'user', 'movie') AS side", "id % 400 AS id"
    )
    factors_expr = (
        "transform(sequence(1, 40), place -> sin(id * 40 + place)) AS factors"
    )
    vectors = materialize(
        ids.selectExpr("*", "IF(id < 200, 99L, 1L) AS n_ratings", factors_expr)
    )
    model = FactorModel(vectors, AlsConfig(rank=40), 3.0, 400, 400, 20_000)
    pairs = cluster.range(20_000).selectExpr(
        "pmod(xxhash64(id), 400) AS user_id", "id % 201 AS movie_id"
    )
    assert (
        measure_shuffle_writes(cluster, lambda: model.predict(pairs).toArrow())[1]
        < 20_000 * 60
    )


def test_fold_in_shuffles_existing_users_at_most_once(cluster, wide_model):
    ratings = cluster.range(5008, 5013).selectExpr(
        "id AS user_id", "3L AS movie_id", "4D AS rating"
    )

    def run_fold_in():
        model = fold_in(wide_model, ratings)
        assert model.n_users == model.users.count() == 5003

    assert measure_shuffle_writes(cluster, run_fold_in)[0] < 1.1 * wide_model.n_users


def test_top_k_results_resolved_in_one_region_are_not_shuffled(cluster, monkeypatch):
    assert (
        measure_search_shuffle_rows(
            cluster, monkeypatch, np.eye(200, 1000, dtype=bool), 40
        )
        < 200 * 40 / 2
    )


@pytest.mark.parametrize("implicit_alpha", [None, 2.0])
def test_block_count_increases_only_for_side_exceeding_memory_limit(
    spark, monkeypatch, implicit_alpha
):
    ratings = spark.range(3000).selectExpr(
        "id AS user_id",
        "IF(id < 300, id % 100, -1) AS movie_id",
        "1D + id % 7 / 2 AS rating",
    )
    config = AlsConfig(rank=3, max_iter=1, implicit_alpha=implicit_alpha)
    baseline_model = fit_als(ratings, config)
    n_blocks = {}
    original_lay_out = alternation._lay_out

    def lay_out_spy(ratings, side, *args):
        slices = original_lay_out(ratings, side, *args)
        n_blocks[side] = slices.rdd.getNumPartitions()
        return slices

    monkeypatch.setattr(alternation, "_lay_out", lay_out_spy)
    monkeypatch.setattr(alternation, "VECTOR_BYTES_PER_BLOCK", 110 * 32)
    assert_same_rows(fit_als(ratings, config).vectors, baseline_model.vectors)
    assert n_blocks == {"user": 1, "movie": 3}


def test_predict_with_user_activity_adds_no_shuffle(cluster, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    model = make_small_model(cluster)
    pairs = cluster.range(12).selectExpr("id AS user_id", "11 - id AS movie_id")
    expected = pairs.selectExpr(
        "*", "IF(user_id < 10, IF(user_id = 3, 91L, 1L), NULL) AS user_n_ratings"
    )
    baseline_df, with_activity_df = (
        model.predict(pairs, with_activity=enabled) for enabled in (False, True)
    )
    assert (
        measure_shuffle_writes(cluster, with_activity_df.toArrow)[0]
        == measure_shuffle_writes(cluster, baseline_df.toArrow)[0]
    )
    assert_same_rows(with_activity_df.drop("status", "prediction"), expected)


def test_ratings_are_joined_to_cluster_assignments_once(cluster):
    ratings = cluster.range(5000).selectExpr(
        "id % 20 AS user_id", "id % 30 AS movie_id", "1D + id % 7 / 2 AS rating"
    )
    assignments = cluster.range(20).selectExpr(
        "id AS user_id", "int(id % 2) AS cluster_id"
    )

    def recommend():
        assert recommend_by_cluster(ratings, assignments, n=2).toArrow().num_rows == 40

    assert measure_shuffle_writes(cluster, recommend)[0] < 1.8 * 5000


def test_materialized_requests_shuffle_only_required_vectors(
    cluster, wide_model, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 9 * 64)
    pairs = cluster.range(48).selectExpr(
        "int(nullif(id DIV 2, 23)) AS user_id", "nullif(id % 12, 11) AS movie_id"
    )
    predictions = wide_model.predict(pairs, is_stored=True)
    assert (
        measure_shuffle_writes(cluster, predictions.toArrow)[0]
        < wide_model.n_users / 10
    )
    assert_same_rows(predictions, wide_model.predict(pairs))
