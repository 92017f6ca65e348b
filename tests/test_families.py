"""Tests for dense search with many duplicate target vectors."""

from __future__ import annotations

import numpy as np

from reelrank.operators.search import dense, families
from reelrank.operators.unseen import first_unseen
from tests.compare import assert_same_rows
from tests.test_search import brute_force_top_k, make_ids, make_pair_df, make_vector_df


def test_fallback_scan_runs_only_for_queries_with_leading_duplicates_excluded(
    spark, monkeypatch
):
    monkeypatch.setattr(dense, "DIRECT_PRODUCTS", 0)
    monkeypatch.setattr(dense, "REGION_SIZE", 16)
    rng = np.random.default_rng(0)
    fallback_query_ids = set()
    queries = rng.integers(0, 3, (40, 3)) * 1.0
    targets = rng.integers(0, 2, (300, 3)) * 1.0
    excluded = np.zeros((40, 300), bool)
    excluded[:, :3] = excluded[5, :250] = excluded[6] = True

    def first_unseen_spy(users, *args):
        fallback_query_ids.update(row.user_id for row in users.collect())
        return first_unseen(users, *args)

    monkeypatch.setattr(families, "first_unseen", first_unseen_spy)
    vector_dfs = make_vector_df(spark, "query_id", queries), make_vector_df(
        spark, "target_id", targets
    )
    actual = families.find_top_targets(*vector_dfs, 4, make_pair_df(spark, excluded))
    assert_same_rows(actual, brute_force_top_k(queries @ targets.T, ~excluded, 4))
    assert fallback_query_ids == set(make_ids(40)[[5, 6]])
