"""Tests for connected components and for holdout leakage in new-movie rating estimates."""

from __future__ import annotations

import random

import pytest

from reelrank.operators.components import find_connected_components
from reelrank.plans import content
from tests import awkward_tables
from tests.brute_force import to_pandas
from tests.compare import assert_same_rows, collect_sorted_rows


def union_find(edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parents[high] = low
    return {node: find_root(node) for node in list(parents)}


def test_connected_components_resolve_long_chains_in_any_order(spark):
    shuffled = random.Random(1).sample(range(1000, 1300), 300)
    edges = [
        (max(pair), min(pair))
        for chain in (range(300), shuffled)
        for pair in zip(chain, chain[1:])
    ]
    roots = find_connected_components(
        spark.createDataFrame(edges, "high long, low long")
    )
    assert dict(collect_sorted_rows(roots)) == {
        node: root for node, root in union_find(edges).items() if node != root
    }


def test_held_out_ratings_do_not_leak_into_estimates(spark, awkward_dir, tmp_path):
    before = content.new_movie_rating_estimates(spark, awkward_dir)
    held_out_ids = set(to_pandas(before.where("held_out")).movie_id)
    tables = awkward_tables.build()
    tables["ratings"] += [(1, movie_id, 0.5, None) for movie_id in held_out_ids] * 20
    after = content.new_movie_rating_estimates(
        spark, awkward_tables.write(tmp_path, **tables)
    )
    assert_same_rows(after.drop("avg_rating"), before.drop("avg_rating"))
