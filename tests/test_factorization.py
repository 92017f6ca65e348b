"""Tests for both ALS solvers, model persistence, the model registry and resuming from checkpoints."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from reelrank.functions.arrays import packed_rows, to_matrix
from reelrank.operators import convergence, least_squares
from reelrank.operators.factorization import (
    AlsConfig,
    FactorModel,
    fit_als,
    fit_als_models,
    solve_vectors,
)
from reelrank.plans.splitting import build_rating_splits
from reelrank.stores.registry import ModelRegistry
from tests.brute_force import to_pandas, get_factor_matrices, to_factor_matrix
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def splits(spark, small_dir):
    return build_rating_splits(spark, small_dir)


@pytest.fixture(scope="module")
def model(splits):
    return fit_als(splits.train, AlsConfig(rank=4))


@pytest.mark.parametrize("implicit_alpha", [None, 2.0])
def test_salted_half_step_matches_mllib_user_factors(splits, implicit_alpha):
    train = (
        splits.train.where("rating > 0")
        .dropDuplicates(["user_id", "movie_id"])
        .checkpoint()
    )
    mllib_model = fit_als(
        train,
        AlsConfig(rank=3, max_iter=2, implicit_alpha=implicit_alpha, solver="mllib"),
    )
    user_factors = to_factor_matrix(
        to_pandas(solve_vectors(mllib_model, train)), "user_id"
    )
    pd.testing.assert_frame_equal(
        user_factors, get_factor_matrices(mllib_model.vectors)[0], atol=1e-4
    )


def test_size_limits_and_batched_fitting_do_not_change_factors(splits, monkeypatch):
    configs = [
        AlsConfig(rank=2, max_iter=2),
        AlsConfig(rank=3, max_iter=2, seed=7, implicit_alpha=1.0),
    ]
    individual_models = [fit_als(splits.train, config) for config in configs]
    monkeypatch.setattr(least_squares, "RATINGS_PER_PART", 20)
    monkeypatch.setattr("reelrank.operators.joins.BROADCAST_BYTES", 0)
    for expected, actual in zip(
        individual_models, fit_als_models(splits.train.repartition(5), configs)
    ):
        assert_same_rows(actual.vectors, expected.vectors)


def test_packed_rows_round_trip_after_slicing_and_chunking():
    matrix = np.random.default_rng(0).normal(size=(9, 3))
    packed = packed_rows(matrix)
    np.testing.assert_array_equal(to_matrix(packed[2:5]), matrix[2:5])
    np.testing.assert_array_equal(
        to_matrix(pa.chunked_array([packed[1:4], packed[:0], packed[4:]])), matrix[1:]
    )
    assert (
        packed_rows(matrix[:, :0]).to_pylist() == [b""] * 9
        and len(packed_rows(matrix[:0])) == 0
    )


def test_packed_factors_of_salted_ids_match_unsalted_factors(
    splits, model, monkeypatch
):
    monkeypatch.setattr(least_squares, "RATINGS_PER_PART", 20)
    layout = least_squares.build_layout(splits.train, "user_id")
    joined = least_squares.with_factors(layout, model.movies, broadcast=True)
    actual = (
        least_squares.solve_side(layout, joined, [model.config.objective], packed=True)
        .toArrow()
        .sort_by("user_id")
    )
    expected = model.users.toArrow().sort_by("user_id")
    assert layout.has_split_ids
    np.testing.assert_allclose(
        to_matrix(actual["factors"]), to_matrix(expected["factors"]), atol=1e-9
    )


def test_cached_layout_avoids_sort_and_shuffle_and_is_unpersisted(
    splits, model, capsys
):
    layout = least_squares.build_layout(splits.train, "user_id")
    with least_squares.cached(layout):
        joined = least_squares.with_factors(layout, model.movies, broadcast=True)
        least_squares.solve_side(layout, joined, [model.config.objective]).explain()
    downstream_plan, _ = capsys.readouterr().out.split("InMemoryTableScan")
    assert "Sort" not in downstream_plan and "Exchange" not in downstream_plan
    assert not layout.rows.storageLevel.useMemory


def test_salting_distributes_duplicate_rows_of_hot_key(spark, monkeypatch):
    monkeypatch.setattr(least_squares, "RATINGS_PER_PART", 100)
    ratings = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS user_id", "7 AS movie_id", "4D AS rating"
    )
    bucket_counts = (
        least_squares.build_layout(ratings, "user_id")
        .rows.groupBy("id", "salt")
        .count()
    )
    assert to_pandas(bucket_counts)["count"].max() < 150


def test_fit_is_independent_of_partitioning(splits, model):
    refitted = fit_als(splits.train.repartition(7), model.config)
    for actual, expected in zip(
        get_factor_matrices(refitted.vectors), get_factor_matrices(model.vectors)
    ):
        pd.testing.assert_frame_equal(actual, expected, atol=1e-9)


def test_predict_clips_to_bounds_and_preserves_nulls(splits, model):
    raw, clipped = (
        to_pandas(model.predict(splits.test, bounds)).prediction
        for bounds in (None, (3.0, 3.5))
    )
    np.testing.assert_array_equal(np.sort(clipped), np.sort(raw.clip(3.0, 3.5)))
    assert raw.isna().any() and raw.max() > 3.5


def test_model_save_load_round_trip(spark, splits, model, tmp_path):
    model.save(f"{tmp_path}/model")
    loaded = FactorModel.load(spark, f"{tmp_path}/model")
    assert replace(loaded, vectors=None) == replace(model, vectors=None)
    assert_same_rows(loaded.predict(splits.test), model.predict(splits.test))


def test_registry_ignores_incomplete_save_and_supports_rollback(spark, model, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    model.vectors.write.parquet(f"{tmp_path}/versions/old/interrupted/vectors")
    assert registry.find("old") is None and registry.live_version() is None
    with pytest.raises(LookupError):
        registry.promote("old")
    for version in ("old", "new"):
        registry.get_or_fit(version, lambda: model)
        registry.promote(version)
    assert registry.get_or_fit("new", pytest.fail).config == model.config
    assert registry.live_version() == "new"
    registry.promote("old")
    assert registry.live_version() == "old"
    with pytest.raises(ValueError, match="cannot name a folder"):
        registry.find("../old")


@pytest.mark.parametrize(
    "setting", [{"rank": 0}, {"reg_param": 0.0}, {"solver": "other"}]
)
def test_als_config_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        AlsConfig(**setting)


def test_resumed_trace_matches_uninterrupted_trace(splits, tmp_path, monkeypatch):
    full_trace = convergence.trace_als(
        splits.train, f"{tmp_path}/whole", n_iterations=3
    )
    convergence.trace_als(splits.train, f"{tmp_path}/stopped", n_iterations=1)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(convergence.files, "write_record")
        convergence.trace_als(splits.train, f"{tmp_path}/stopped", n_iterations=3)
    assert_same_rows(
        convergence.trace_als(splits.train, f"{tmp_path}/stopped", n_iterations=3),
        full_trace,
    )
    assert len(list(tmp_path.glob("stopped/vectors-000001-*"))) == 1
    assert len(collect_sorted_rows(full_trace)) == 3
    with pytest.raises(ValueError, match="other settings"):
        convergence.trace_als(splits.train, f"{tmp_path}/stopped", rank=5)
