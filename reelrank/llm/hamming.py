"""Link 64-bit codes within a Hamming distance using the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into ``m`` partitions and assign each a threshold of at least -1, so that the thresholds
sum to ``max_distance - m + 1``. Two codes within ``max_distance`` are then within the threshold on
at least one partition. Any such allocation gives exact results, so each code uses its cheapest one:
it skips partitions where it has many candidates and probes a larger radius where it has few.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    when,
    xxhash64,
)

from reelrank.functions.arrays import concat_ranges, rebatch_by_key
from reelrank.functions.hashing import hash_partition_id
from reelrank.llm.batches import slice_by_weight
from reelrank.llm.scratch import join_stored_lookup, materialize_table

BITS = 64

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 50

# Buckets with more rows than this are split into multiple tiles for verification.
TILE_ROWS = 4096

_HISTOGRAM_BITS = 13
_PAIR_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions, split into ``blocks`` that are narrow enough for a histogram.

    ``nearby[block][value, distance]`` is the fraction of all codes at that Hamming distance from a block value.
    """

    blocks: list[np.ndarray]
    nearby: list[np.ndarray]

    @property
    def bits(self) -> np.ndarray:
        """The bit positions in this partition."""
        return np.concatenate(self.blocks)

    def candidate_shares(self, codes: np.ndarray) -> np.ndarray:
        """Estimate the fraction of codes in range for each ``[code, threshold]``, assuming independent blocks."""
        total_pmf, *other_pmfs = (
            nearby[_project_bits(codes, block)]
            for block, nearby in zip(self.blocks, self.nearby)
        )
        for pmf in other_pmfs:
            convolved = [
                (total_pmf[:, : dist + 1] * pmf[:, dist::-1]).sum(axis=1)
                for dist in range(total_pmf.shape[1])
            ]
            total_pmf = np.stack(convolved, axis=1)
        return total_pmf.cumsum(axis=1)


def build_hamming_edges(
    codes: DataFrame,
    max_distance: int,
    n_partitions: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Build ``high, low`` edges between nodes from a materialized ``node, code`` table of distinct codes.

    The edges have the same connected components as the graph of all pairs within ``max_distance``. Each task
    emits a spanning forest of its verified pairs, so the edge count of a dense cluster is linear in its
    size. ``n_partitions`` and ``tile_rows`` affect performance only, not the components.
    """
    if not 0 <= max_distance < BITS or (
        n_partitions is not None and not 2 <= n_partitions <= BITS
    ):
        raise ValueError(
            f"max_distance must be from 0 to {BITS - 1}, and n_partitions from 2 to {BITS}."
        )
    n_codes = codes.count()
    bit_groups = group_correlated_bits(
        _compute_bit_cooccurrence(codes, n_codes),
        n_partitions or choose_partition_count(n_codes, max_distance),
    )
    partitions = _build_bit_partitions(codes, n_codes, bit_groups, max_distance)

    def emit_bucket_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _emit_entries_and_probes(
                batch, partitions, n_codes, max_distance
            )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _build_spanning_forest(tiles, max_distance)
            for tiles in rebatch_by_key(batches, "tile")
        )

    bucket_rows = codes.mapInArrow(
        emit_bucket_rows, "bucket bigint, node bigint, code bigint, is_probe boolean"
    )
    tiled_rows = (
        _split_buckets_into_tiles(bucket_rows, tile_rows)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiled_rows.mapInArrow(verify_candidates, "high bigint, low bigint")


def choose_partition_count(n_codes: int, max_distance: int) -> int:
    """Choose the cheapest partition count assuming uniform codes. More codes favour fewer, wider partitions."""

    def estimate_cost(n_partitions: int) -> float:
        thresholds = [
            len(units) - 1
            for units in np.array_split(range(max_distance + 1), n_partitions)
        ]
        n_probes = sum(
            _hamming_ball_size(BITS // n_partitions, threshold)
            for threshold in thresholds
        )
        return n_probes * (PROBE_COST + n_codes / 2 ** (BITS / n_partitions))

    return min(range(2, max(max_distance, 1) + 2), key=estimate_cost)


def group_correlated_bits(joint: np.ndarray, n_partitions: int) -> list[np.ndarray]:
    """Split the bits into evenly sized groups. ``joint[i, j]`` is the fraction of codes with both bits set.

    Each group greedily takes the bit that adds the least entropy. Low-entropy and correlated bits thus end
    up together, where a single threshold of -1 skips them all, and the other groups stay selective.
    """

    def entropy(*probabilities: np.ndarray) -> np.ndarray:
        return -sum(p * np.log2(np.maximum(p, 1e-12)) for p in probabilities)

    p_set = np.diag(joint)
    bit_entropy = entropy(p_set, 1 - p_set)
    cond_entropy = (
        entropy(
            joint,
            p_set[:, None] - joint,
            p_set - joint,
            1 - p_set[:, None] - p_set + joint,
        )
        - bit_entropy[:, None]
    )
    unassigned, groups = np.ones(BITS, bool), []
    for slots in np.array_split(range(BITS), n_partitions):
        added_entropy, group = bit_entropy, []
        for _ in slots:
            group.append(int(np.argmin(np.where(unassigned, added_entropy, np.inf))))
            unassigned[group[-1]] = False
            added_entropy = np.minimum(added_entropy, cond_entropy[group[-1]])
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost exact thresholds ``[partition, code]`` by dynamic programming over the partitions.

    ``costs[partition, code, units]`` is the cost of the threshold ``units - 1``. Each code's units
    must sum to ``max_distance + 1``, the last index of that axis.
    """
    n_partitions, n_codes, n_budgets = costs.shape
    min_costs, choices = costs[0], [
        np.broadcast_to(np.arange(n_budgets), (n_codes, n_budgets))
    ]
    for partition_costs in costs[1:]:
        options = [
            partition_costs[:, : budget + 1] + min_costs[:, budget::-1]
            for budget in range(n_budgets)
        ]
        choices.append(np.stack([option.argmin(axis=1) for option in options], axis=1))
        min_costs = np.stack([option.min(axis=1) for option in options], axis=1)

    units = np.empty((n_partitions, n_codes), int)
    remaining = np.full(n_codes, n_budgets - 1)
    for partition in reversed(range(n_partitions)):
        units[partition] = choices[partition][np.arange(n_codes), remaining]
        remaining -= units[partition]
    return units - 1


def _compute_bit_cooccurrence(codes: DataFrame, n_codes: int) -> np.ndarray:
    """Compute, for each pair of bits, the fraction of codes in which both are set."""

    def count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_counts = np.zeros((BITS, BITS))
        for batch in batches:
            bits = ((batch["code"].to_numpy()[:, None] >> np.arange(BITS)) & 1).astype(
                float
            )
            pair_counts += bits.T @ bits
        cells = np.flatnonzero(pair_counts)
        yield pa.record_batch({"cell": cells, "n": pair_counts.ravel()[cells]})

    totals = (
        codes.select("code")
        .mapInArrow(count_bit_pairs, "cell bigint, n double")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
    )
    return _to_dense_histogram(totals, BITS * BITS).reshape(BITS, BITS) / max(
        n_codes, 1
    )


def _build_bit_partitions(
    codes: DataFrame, n_codes: int, bit_groups: list[np.ndarray], max_distance: int
) -> list[BitPartition]:
    """Build the partitions from per-block value histograms, whose size is independent of the number of codes."""
    layout = [
        np.array_split(bits, math.ceil(len(bits) / _HISTOGRAM_BITS))
        for bits in bit_groups
    ]
    block_values = (
        _project_bits_expr("code", block) for blocks in layout for block in blocks
    )
    cells = array(
        *(
            value + (block_id << _HISTOGRAM_BITS)
            for block_id, value in enumerate(block_values)
        )
    )
    counts = (
        codes.select(explode(cells).alias("cell"))
        .groupBy("cell")
        .agg(count("*").alias("n"))
    )
    n_blocks = sum(map(len, layout))
    histograms = iter(
        _to_dense_histogram(counts, n_blocks << _HISTOGRAM_BITS).reshape(n_blocks, -1)
        / max(n_codes, 1)
    )
    return [
        BitPartition(
            blocks,
            [
                _compute_mass_by_distance(next(histograms), len(block), max_distance)
                for block in blocks
            ],
        )
        for blocks in layout
    ]


def _to_dense_histogram(counts: DataFrame, size: int) -> np.ndarray:
    table = counts.toArrow()
    return np.bincount(table["cell"].to_numpy(), table["n"].to_numpy(), size)


def _compute_mass_by_distance(
    histogram: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    """Compute the histogram mass at each ``[value, distance]`` by dynamic programming over the bits."""
    values = np.arange(2**width)
    mass = np.zeros((len(values), max_distance + 1), np.float32)
    mass[:, 0] = histogram[values]
    for bit in range(width):
        mass[:, 1:] += mass[values ^ (1 << bit), :-1]
    return mass


def _emit_entries_and_probes(
    batch: pa.RecordBatch,
    partitions: list[BitPartition],
    n_codes: int,
    max_distance: int,
) -> Iterator[pa.RecordBatch]:
    """For each code and partition, emit an index entry and a probe for every bucket within the threshold."""
    codes = batch["code"].to_numpy()
    nodes = batch["node"].to_numpy()
    costs = np.zeros((len(partitions), len(codes), max_distance + 2))
    for cost, partition in zip(costs, partitions):
        n_probes = np.array(
            [
                _hamming_ball_size(len(partition.bits), radius)
                for radius in range(max_distance + 1)
            ]
        )
        cost[:, 1:] = (
            n_codes * partition.candidate_shares(codes) + PROBE_COST * n_probes
        )

    def build_batch(
        buckets: np.ndarray, indices: np.ndarray, is_probe: bool
    ) -> pa.RecordBatch:
        flags = np.full(len(indices), is_probe)
        return pa.record_batch(
            {
                "bucket": buckets,
                "node": nodes[indices],
                "code": codes[indices],
                "is_probe": flags,
            }
        )

    for partition_id, (partition, thresholds) in enumerate(
        zip(partitions, allocate_thresholds(costs))
    ):
        bucket_ids = _project_bits(codes, partition.bits) | (partition_id << BITS // 2)
        yield build_batch(bucket_ids, np.arange(len(codes)), False)
        for dist in range(thresholds.max(initial=-1) + 1):
            masks = np.array(
                [
                    sum(1 << bit for bit in bits)
                    for bits in combinations(range(len(partition.bits)), dist)
                ]
            )
            probe_indices = np.flatnonzero(thresholds >= dist)
            for chunk in np.array_split(
                probe_indices,
                math.ceil(len(probe_indices) * len(masks) / _PAIR_BATCH_SIZE),
            ):
                yield build_batch(
                    (bucket_ids[chunk, None] ^ masks).ravel(),
                    np.repeat(chunk, len(masks)),
                    True,
                )


def _split_buckets_into_tiles(df: DataFrame, tile_rows: int) -> DataFrame:
    """Replace ``bucket`` with ``tile``, salting skewed buckets into a grid that covers each probe-entry pair once."""
    skewed_buckets = (
        df.groupBy("bucket")
        .agg(ceil(count("*") / tile_rows).alias("side"))
        .filter(col("side") > 1)
    )
    df = join_stored_lookup(
        df, materialize_table(skewed_buckets, "crowded-buckets"), "bucket", "left"
    ).fillna(1, "side")
    df = df.withColumn("other", explode(sequence(lit(0), col("side") - 1)))
    salt = hash_partition_id(col("side"), "code")
    replica = col("other")
    grid_size = col("side")
    grid_cell = when(col("is_probe"), salt * grid_size + replica).otherwise(
        replica * grid_size + salt
    )
    return df.select(
        xxhash64("bucket", grid_cell).alias("tile"), "node", "code", "is_probe"
    )


def _build_spanning_forest(table: pa.Table, max_distance: int) -> pa.RecordBatch:
    """Verify each tile's probes against its entries, and link every node to the smallest node in its component."""
    tiles, codes, is_probe = (
        table[name].to_numpy() for name in ("tile", "code", "is_probe")
    )
    nodes, node_indices = np.unique(table["node"].to_numpy(), return_inverse=True)
    probes = np.flatnonzero(is_probe)
    entries = np.flatnonzero(~is_probe)
    starts = np.searchsorted(tiles[entries], tiles[probes], "left")
    counts = np.searchsorted(tiles[entries], tiles[probes], "right") - starts

    roots = np.arange(len(nodes))
    for chunk in slice_by_weight(counts, _PAIR_BATCH_SIZE):
        left = np.repeat(probes[chunk], counts[chunk])
        right = entries[concat_ranges(starts[chunk], counts[chunk])]
        is_match = (
            np.bitwise_count((codes[left] ^ codes[right]).view(np.uint64))
            <= max_distance
        )
        roots = _union_pairs(
            roots, node_indices[left[is_match]], node_indices[right[is_match]]
        )
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch({"high": nodes[has_parent], "low": nodes[roots[has_parent]]})


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find: attach larger roots to smaller ones, then apply path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _project_bits(codes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return ((codes[:, None] >> bits) & 1) @ (1 << np.arange(len(bits)))


def _project_bits_expr(column: str, bits: np.ndarray) -> Column:
    """Build the Spark expression equivalent to ``_project_bits``."""
    return expr(
        " + ".join(
            f"getbit({column}, {bit}) * {1 << position}"
            for position, bit in enumerate(bits)
        )
    )


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, dist) for dist in range(radius + 1))
