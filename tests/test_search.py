"""Tests comparing top-k search with brute force, using low size limits to exercise every large-data code path."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from reelrank.operators.search import blocks, dense, regions
from tests.compare import assert_same_rows


def make_ids(n: int) -> np.ndarray:
    """Return ascending ids that include negative values, zero and values outside the 32-bit range."""
    return (np.arange(n) - 3) * 2**31


def make_vector_df(spark, id_col: str, matrix: np.ndarray):
    return spark.createDataFrame(
        pa.table({id_col: make_ids(len(matrix)), "vector": matrix.tolist()})
    )


def make_sparse_entry_df(spark, matrix: np.ndarray):
    rows, features = np.nonzero(~np.isnan(matrix))
    entries = {
        "id": make_ids(len(matrix))[rows],
        "feature": features,
        "weight": matrix[rows, features],
    }
    return spark.createDataFrame(pa.table(entries))


def make_pair_df(spark, mask: np.ndarray):
    rows, columns = np.nonzero(mask)
    pairs = {
        "query_id": make_ids(mask.shape[0])[rows],
        "target_id": make_ids(mask.shape[1])[columns],
    }
    return spark.createDataFrame(pa.table(pairs))


def brute_force_top_k(
    scores: np.ndarray, allowed: np.ndarray, k: int, **extra_columns: np.ndarray
) -> pa.Table:
    matches = [
        (row, rank, column)
        for row in range(len(scores))
        for rank, column in enumerate(
            sorted(
                np.flatnonzero(allowed[row]), key=lambda c: -round(scores[row, c], 9)
            )[:k],
            1,
        )
    ]
    rows, ranks, columns = np.array(matches).T
    return pa.table(
        {
            "query_id": make_ids(scores.shape[0])[rows],
            "rank_no": ranks.astype(np.int32),
            "target_id": make_ids(scores.shape[1])[columns],
            **{
                name: values[rows, columns]
                for name, values in {"score": scores, **extra_columns}.items()
            },
        }
    )


def make_sparse_matrix(
    seed: int, n_rows: int, n_features: int, density: float
) -> np.ndarray:
    """Generate sparse weights with ties, zeros and negative values, using NaN for missing entries.

    To simulate skew, one feature appears in nearly every row and one row has every feature.
    """
    rng = np.random.default_rng(seed)
    present = rng.random((n_rows, n_features)) < density
    present[rng.random(n_rows) < 0.9, 0] = present[1] = True
    return np.where(
        present,
        rng.choice(
            [-1.0, 0.0, 1.0, 2.0, 2.5], present.shape, p=[0.05, 0.05, 0.4, 0.3, 0.2]
        ),
        np.nan,
    )


def compute_dot_products(
    queries: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    shared_feature_counts = (~np.isnan(queries)).astype(np.int64) @ (
        ~np.isnan(targets)
    ).T
    return np.nan_to_num(queries) @ np.nan_to_num(targets).T, shared_feature_counts


@pytest.fixture
def small_regions(monkeypatch):
    limits = {
        "DIRECT_PRODUCTS": 0,
        "REGION_SIZE": 16,
        "SHARD_SIZE": 24,
        "LANE_SIZE": 40,
        "CELL_SIZE": 6,
    }
    for name, value in limits.items():
        monkeypatch.setattr(dense, name, value)


def make_dense_case() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(1)
    queries = rng.normal(0.5, 1, (90, 3))
    targets = rng.normal(0.5, 1, (400, 3))
    targets[::3] = [2.0, 2.0, 2.0]
    queries[0] = targets[1] = 0
    excluded = rng.random((90, 400)) < 0.1
    excluded[2], excluded[3, 2:] = True, True
    return queries, targets, excluded


@pytest.mark.parametrize("limits", ["direct", "cells", "sharded", "regions"])
def test_dense_search_matches_brute_force(spark, request, monkeypatch, limits):
    if limits == "regions":
        request.getfixturevalue("small_regions")
    if limits == "cells":
        monkeypatch.setattr(dense, "CELL_SIZE", 8)
    if limits == "sharded":
        monkeypatch.setattr(dense, "SHARD_SIZE", 64)
    queries, targets, excluded = make_dense_case()
    vector_dfs = make_vector_df(spark, "query_id", queries), make_vector_df(
        spark, "target_id", targets
    )
    actual = dense.best_dot_products(*vector_dfs, 5, make_pair_df(spark, excluded))
    assert_same_rows(actual, brute_force_top_k(queries @ targets.T, ~excluded, 5))


def test_dense_search_on_unit_vectors_applies_score_threshold(spark, small_regions):
    vectors = np.random.default_rng(2).normal(size=(300, 4))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vector_dfs = make_vector_df(spark, "query_id", vectors), make_vector_df(
        spark, "target_id", vectors
    )
    scores = vectors @ vectors.T
    actual = dense.best_dot_products(
        *vector_dfs, 30, admission=dense.MatchCriteria(above=0.7)
    )
    assert_same_rows(actual, brute_force_top_k(scores, scores > 0.7, 30))


def test_region_upper_bounds_are_valid_and_prune_most_candidates(spark):
    rng = np.random.default_rng(3)
    queries = rng.normal(1, 0.3, (50, 4))
    targets = rng.normal(1, 0.3, (6000, 4))
    targets[::3] = 1.0
    assignments, bounding_boxes = regions.partition_into_regions(
        make_vector_df(spark, "target_id", targets), len(targets), 64
    )
    region_ids = assignments.toArrow().sort_by("target_id")["region"].to_numpy()
    scores = queries @ targets.T
    bounds = bounding_boxes.upper_bounds(queries)
    assert (scores <= bounds[:, region_ids] + 1e-12).all()
    assert bounding_boxes.sizes[region_ids[0]] == 2000
    assert (bounds[:, region_ids] >= np.sort(scores)[:, [-10]]).mean() < 0.1


def test_top_k_dense_treats_scores_equal_to_nine_decimals_as_ties():
    scores = np.tile([1.0, 1.0 + 1e-12, 0.5, -np.inf], (1, 20))
    rows, columns, ranks = blocks.top_k_dense(scores, 3, np.array([-np.inf]))
    assert (rows.tolist(), columns.tolist(), ranks.tolist()) == (
        [0, 0, 0],
        [0, 1, 4],
        [1, 2, 3],
    )


TILE_LIMITS = {
    "one shard": {},
    "several shards": {"TILE_BYTES": 2400},
    "by load": {"TILE_BYTES": 4000, "MAX_SHARDS": 2},
}
