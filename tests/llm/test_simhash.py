import itertools
import random

import numpy as np
import pytest

from reelrank.llm import hamming
from reelrank.llm.simhash import find_near_duplicates
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_text,
    table,
    make_dirty_df,
)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def flip_bits(value: int, bit_positions: list[int]) -> int:
    return value ^ sum(1 << bit for bit in bit_positions)


def test_near_duplicate_groups_match_brute_force(spark):
    near_duplicates = [
        f"{random_text(seed % 4, 300)} {random_text(seed, seed % 9)}"
        for seed in range(40)
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *near_duplicates,
                "a b c",
                "A  B\nC",
                random_text(9, 40_000),
            ],
            -3,
        )
    )
    fingerprints = {doc_id: plain.simhash(text) for doc_id, text in rows}
    groups = plain.find_connected_components(fingerprints, 4)
    assert len(set(groups.values())) < len(set(fingerprints.values()))
    assert collect_by_id(find_near_duplicates(make_dirty_df(spark, rows))) == {
        doc_id: (to_signed_int64(fingerprints[doc_id]), groups[doc_id])
        for doc_id in fingerprints
    }


@pytest.mark.parametrize(
    ("max_distance", "n_partitions", "tile_rows"),
    [(4, None, 40), (4, 2, 4096), (6, 4, 200)],
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, max_distance, n_partitions, tile_rows
):
    rng, codes = random.Random(max_distance), set()
    for _ in range(60):
        code = rng.getrandbits(rng.choice([24, 64]))
        for _ in range(8):
            codes.add(
                code := flip_bits(
                    code, rng.sample(range(64), max_distance + rng.randrange(2))
                )
            )
    codes |= {flip_bits(2**64 - 1, rng.sample(range(0, 64, 5), 3)) for _ in range(300)}
    codes = dict(enumerate(sorted(codes)))

    codes_df = table(
        spark,
        [(node, to_signed_int64(code)) for node, code in codes.items()],
        "node bigint, code bigint",
    )
    components = {node: {node} for node in codes}
    for src, dst in hamming.build_hamming_edges(
        codes_df, max_distance, n_partitions, tile_rows
    ).collect():
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    assert {
        node: min(component) for node, component in components.items()
    } == plain.find_connected_components(codes, max_distance)


def test_threshold_allocation_is_exact_and_minimizes_cost():
    costs = np.random.default_rng(0).exponential(size=(3, 50, 6)).cumsum(axis=2)
    thresholds = hamming.allocate_thresholds(costs)
    allocations = [
        allocation
        for allocation in itertools.product(range(6), repeat=3)
        if sum(allocation) == 5
    ]
    assert (thresholds.sum(axis=0) == 4 - 3 + 1).all()
    for code_index in range(50):
        min_cost = min(
            costs[range(3), code_index, allocation].sum() for allocation in allocations
        )
        assert costs[
            range(3), code_index, thresholds[:, code_index] + 1
        ].sum() == pytest.approx(min_cost)


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    bits = (
        np.tile(rng.random((2000, 4)) < 0.5, 16) ^ (rng.random((2000, 64)) < 0.1)
    ).astype(float)
    groups = hamming.group_correlated_bits(bits.T @ bits / len(bits), 4)
    assert sorted(sorted(group) for group in groups) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]


def test_bit_partition_count_decreases_with_corpus_size():
    assert [
        hamming.choose_partition_count(10**exponent, 4) for exponent in (3, 8, 11)
    ] == [5, 3, 2]
