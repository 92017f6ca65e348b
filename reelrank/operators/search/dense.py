"""Exact top-k maximum inner product search between two large sets of low-dimensional vectors.

MLlib's ``recommendForAllUsers`` scores every user against every movie and cannot exclude movies a user
has already rated. This module partitions the targets into regions. Each query first searches its home
region, the one with the highest upper bound, to get a score threshold. It then searches only the regions
whose upper bound exceeds that threshold. Each task applies the same pruning to the cells of a region,
so regions can be large. The result matches a brute-force search regardless of the sizes.
"""

from __future__ import annotations

import json
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    from_json,
    lit,
    sequence,
)

from reelrank.functions.arrays import concat_ranges, find_run_starts, to_matrix
from reelrank.functions.hashing import hash_partition_id
from reelrank.functions.scores import SCORE_ROUNDING_SCALE
from reelrank.operators.joins import broadcast_if_small, is_broadcastable, join_lookup
from reelrank.operators.search import blocks
from reelrank.operators.search.regions import (
    BoundingBoxes,
    partition_into_cells,
    partition_into_regions,
)
from reelrank.sources.tables import create_literal_df
from reelrank.sources.workspace import materialize

REGION_SIZE = 16_384
CELL_SIZE = 1024

# A block pairs at most one shard of a region's targets with one lane (hash bucket) of the queries routed to it.
SHARD_SIZE = 262_144
LANE_SIZE = 50_000

# Up to this many pairs, one region is cheaper than the shuffles that route queries among several.
DIRECT_PRODUCTS = 2**30

# With this many regions or fewer, pruning saves too little to justify those shuffles.
_FEW_REGIONS = 4

# A sentinel row with rank 0 marks a query that must search more blocks, and holds its score threshold.
_FIRST_MATCHES = f"{blocks.MATCHES_SCHEMA}, is_settled boolean"

_MIN_PRODUCTS_PER_BLOCK = 2**22
_SCORES_PER_STEP = 2**18


class MatchCriteria(NamedTuple):
    """A match needs a score greater than ``above`` and at least ``min_shared`` dimensions nonzero in both vectors."""

    above: float = -math.inf
    min_shared: int = 0


def best_dot_products(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    barred: DataFrame | None = None,
    admission: MatchCriteria = MatchCriteria(),
    sizes: tuple[int, int] | None = None,
    n_distinct: int | None = None,
    rivals: DataFrame | None = None,
    coarseness: int = 1,
    bars_repeat: bool = True,
) -> DataFrame:
    """Return ``query_id, rank_no, target_id, score`` for each query's top ``k`` targets by dot product.

    ``queries`` has ``query_id, vector`` and ``targets`` has ``target_id, vector``. Both are read
    more than once, and are counted unless their ``sizes`` are given. The ``query_id, target_id`` pairs
    in ``barred`` and those that fail the ``admission`` criteria are excluded. Ties go to the lower id.

    A task scores duplicate target vectors once, so passing their distinct count as ``n_distinct`` improves the
    cost estimate. ``rivals`` holds pre-scored pairs with additional targets to merge into the ranking.

    ``coarseness`` multiplies the region and lane sizes. Raising it helps when queries must search many
    regions: each query is replicated to fewer of them, and more pruning happens at cell level within a task.

    ``barred`` may contain duplicates. If it has none, pass ``bars_repeat=False`` to skip the deduplication shuffle.
    """
    n_queries, n_targets = sizes or (queries.count(), targets.count())
    queries, targets = blocks.with_long_ids(queries), blocks.with_long_ids(targets)
    queries = queries.withColumn("floor", lit(admission.above))
    if barred is None:
        barred = create_literal_df(
            queries.sparkSession, [], "query_id bigint, target_id bigint"
        )
    barred = blocks.with_long_ids(barred).dropna()
    if fits_single_region(n_queries, n_distinct or n_targets):
        queries, targets, barred = (
            df.withColumn("region", lit(0)) for df in (queries, targets, barred)
        )
        search = _RegionSearch(
            targets,
            barred,
            np.array([n_targets]),
            k,
            admission.min_shared,
            bars_repeat=bars_repeat,
        )
        matches = search.visit(search.to_every_shard(queries), np.array([n_queries]))
        return (
            matches
            if n_targets <= SHARD_SIZE and rivals is None
            else _merge_candidates(matches, rivals, k)
        )

    settled, candidates = _search_regions(
        queries,
        targets,
        barred,
        n_targets,
        k,
        admission.min_shared,
        coarseness,
        bars_repeat,
    )
    if rivals is not None:
        return _merge_candidates(settled.unionByName(candidates), rivals, k)
    return settled.unionByName(blocks.merge_top_k(candidates, k))


def _merge_candidates(
    matches: DataFrame, rivals: DataFrame | None, k: int
) -> DataFrame:
    return blocks.merge_top_k(
        (
            matches
            if rivals is None
            else matches.unionByName(rivals, allowMissingColumns=True)
        ),
        k,
    )


def fits_single_region(n_queries: int, n_targets: int) -> bool:
    """Return whether the search is small enough to put all targets in a single region."""
    return (
        n_queries * n_targets <= DIRECT_PRODUCTS
        or n_targets <= _FEW_REGIONS * REGION_SIZE
    )


def _search_regions(
    queries: DataFrame,
    targets: DataFrame,
    barred: DataFrame,
    n_targets: int,
    k: int,
    min_shared: int,
    coarseness: int,
    bars_repeat: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return the final matches of queries settled in the first pass, and unmerged candidates from both passes for the rest."""
    targets, boxes = partition_into_regions(
        targets, n_targets, REGION_SIZE * coarseness
    )
    search = _RegionSearch(
        targets, barred, boxes.sizes, k, min_shared, coarseness, bars_repeat
    )

    queries = materialize(queries.withColumn("home", _select_best_region(boxes)))
    home_shard = hash_partition_id(
        _lookup_region_value(search.shards), lit("first visit"), "query_id"
    )
    home_queries = queries.withColumnRenamed("home", "region").withColumn(
        "shard", home_shard
    )
    first_pass = materialize(
        search.visit(
            home_queries,
            _count_queries_per_region(home_queries, boxes) / search.shards,
            boxes,
        )
    )
    settled, unsettled = (
        first_pass.filter(col("is_settled") == value).drop("is_settled")
        for value in (True, False)
    )
    thresholds = unsettled.filter(col("rank_no") == 0).select(
        "query_id", col("score").alias("floor")
    )
    if not (n_unsettled := thresholds.count()):
        return settled, unsettled

    pending_queries = queries.drop("floor").join(
        broadcast_if_small(thresholds, n_unsettled), "query_id"
    )
    routes = materialize(
        pending_queries.withColumn("regions", _select_candidate_regions(boxes))
    )
    is_other_region = col("region") != col("home")
    rerouted = routes.withColumn("region", explode("regions")).filter(
        is_other_region | (_lookup_region_value(search.shards) > 1)
    )
    unvisited = search.to_every_shard(rerouted).filter(
        is_other_region | (col("shard") != home_shard)
    )
    return settled, unsettled.filter(col("rank_no") > 0).unionByName(
        search.visit(unvisited, _count_queries_per_region(rerouted, boxes))
    )


class _RegionSearch:
    """Search over targets partitioned by region. Large regions are split into shards.

    A lane holds up to ``n_batches`` batches of ``LANE_SIZE`` queries, which share one copy of the targets.
    """

    def __init__(
        self,
        targets: DataFrame,
        barred: DataFrame,
        region_sizes: np.ndarray,
        k: int,
        min_shared: int,
        n_batches: int = 1,
        bars_repeat: bool = True,
    ):
        self.targets = targets
        self.barred = barred
        self.region_sizes = region_sizes
        self.k = k
        self.min_shared = min_shared
        self.n_turns = n_batches
        self.bars_repeat = bars_repeat
        self.shards = np.ceil(region_sizes / SHARD_SIZE).clip(min=1).astype(np.int64)

    def to_every_shard(self, queries: DataFrame) -> DataFrame:
        return queries.withColumn(
            "shard", explode(sequence(lit(0), _lookup_region_value(self.shards) - 1))
        )

    def visit(
        self,
        queries: DataFrame,
        queries_per_shard: np.ndarray,
        boxes: BoundingBoxes | None = None,
    ) -> DataFrame:
        """Return the top targets for each ``query_id, vector, floor, region, shard`` row.

        ``queries_per_shard`` has one entry per region. To avoid skew, heavily queried regions get more lanes, each
        with its own copy of the targets. The first pass supplies ``boxes`` and gets the ``_FIRST_MATCHES`` schema.
        """
        n_products = queries_per_shard * self.region_sizes.astype(float)
        products_per_block = max(
            n_products.sum() / (2 * blocks.n_cores(queries)), _MIN_PRODUCTS_PER_BLOCK
        )
        lane_size = LANE_SIZE * self.n_turns
        lane_counts = np.ceil(
            np.maximum(
                n_products / self.shards / products_per_block,
                queries_per_shard / lane_size,
            )
        ).astype(np.int64)
        n_blocks = lane_counts * self.shards
        n_lanes = _lookup_region_value(lane_counts)
        shard_start = (
            _lookup_region_value(np.cumsum(n_blocks) - n_blocks)
            + col("shard") * n_lanes
        )
        query_block = (shard_start + hash_partition_id(n_lanes, "query_id")).alias(
            "block"
        )
        target_blocks = explode(sequence(shard_start, shard_start + n_lanes - 1)).alias(
            "block"
        )

        def assign_active_shards(df: DataFrame) -> DataFrame:
            return df.filter(n_lanes > 0).withColumn(
                "shard",
                hash_partition_id(_lookup_region_value(self.shards), "target_id"),
            )

        targets = assign_active_shards(self.targets).select(
            target_blocks, "target_id", "vector"
        )
        block_rows = queries.select(
            query_block, "query_id", "vector", "floor"
        ).unionByName(targets, allowMissingColumns=True)
        if len(self.region_sizes) > 1:
            sizes = (
                queries_per_shard @ self.shards,
                self.region_sizes[lane_counts > 0].sum(),
            )
            exclusions = _filter_relevant_exclusions(
                self.barred, queries, assign_active_shards(self.targets), *sizes
            )
        else:
            exclusions = assign_active_shards(self.barred)
        exclusions = exclusions.select(query_block, "query_id", "target_id")
        block_rows = blocks.with_exclusions(
            block_rows, exclusions.distinct() if self.bars_repeat else exclusions
        )
        k = self.k
        min_shared = self.min_shared
        shard_counts = self.shards
        search_block = _search_block if self.n_turns == 1 else _search_in_batches

        def process_block(block: pa.Table) -> pa.Table:
            matches = search_block(block, k, min_shared)
            if boxes is None:
                return matches
            home_region = np.cumsum(n_blocks).searchsorted(
                block["block"][0].as_py(), "right"
            )
            return _mark_settled(
                block,
                matches,
                k,
                boxes,
                (shard_counts > 1) | (np.arange(len(shard_counts)) != home_region),
            )

        schema = blocks.MATCHES_SCHEMA if boxes is None else _FIRST_MATCHES
        return blocks.apply_per_block(
            block_rows, int(n_blocks.sum()), process_block, schema
        )


def _mark_settled(
    block: pa.Table,
    matches: pa.Table,
    k: int,
    boxes: BoundingBoxes,
    is_unsearched: np.ndarray,
) -> pa.Table:
    """Build a block's ``_FIRST_MATCHES`` rows. A query is settled if no unsearched region can reach its k-th score."""
    queries = block.filter(pc.is_null(block["target_id"])).sort_by("query_id")
    if not queries.num_rows:
        return matches
    query_ids = queries["query_id"].to_numpy()
    vectors = to_matrix(queries["vector"])
    thresholds = queries["floor"].to_numpy().copy()
    match_columns = [column.to_numpy() for column in matches.columns]
    if match_columns:
        query_indices = query_ids.searchsorted(match_columns[0])
        ranks = match_columns[1]
        scores = match_columns[3]
        # A score just below the k-th may equal it after rounding and win the tie-break.
        np.maximum.at(
            thresholds,
            query_indices[ranks == k],
            scores[ranks == k] - 2 / SCORE_ROUNDING_SCALE,
        )
    chunks = _split_row_chunks(len(query_ids), len(boxes.sizes))
    bounds = [
        boxes.upper_bounds(vectors[chunk])[:, is_unsearched].max(axis=1)
        for chunk in chunks
    ]
    is_unsettled = np.concatenate(bounds) > thresholds
    zeros = np.zeros(is_unsettled.sum(), np.int64)
    sentinels = [
        query_ids[is_unsettled],
        zeros.astype(np.int32),
        zeros,
        thresholds[is_unsettled],
        zeros.astype(bool),
    ]
    return blocks.concat_batches(
        (
            [sentinels, [*match_columns, ~is_unsettled[query_indices]]]
            if match_columns
            else [sentinels]
        ),
        _FIRST_MATCHES,
    )


def _filter_relevant_exclusions(
    barred: DataFrame,
    routes: DataFrame,
    targets: DataFrame,
    n_routes: int,
    n_targets: int,
) -> DataFrame:
    """Keep exclusions whose query is routed to their target's ``region`` and ``shard``. Small sides are broadcast to avoid a shuffle."""
    if is_broadcastable(n_routes) and not is_broadcastable(n_targets):
        barred = barred.join(
            broadcast(routes.select("query_id")), "query_id", "left_semi"
        )
    target_shards = broadcast_if_small(
        targets.select("target_id", "region", "shard"), n_targets
    )
    routes = broadcast_if_small(
        routes.select("query_id", "region", "shard"), n_routes, row_bytes=96
    )
    return join_lookup(
        join_lookup(barred, target_shards, "target_id"),
        routes,
        routes.columns,
        "left_semi",
    )


def _lookup_region_value(values: np.ndarray) -> Column:
    """Return a column that indexes ``values`` by the row's ``region``."""
    return from_json(lit(json.dumps(values.tolist())), "array<bigint>")[col("region")]


def _count_queries_per_region(queries: DataFrame, boxes: BoundingBoxes) -> np.ndarray:
    counts = queries.groupBy("region").count().toArrow()
    return np.bincount(
        counts["region"].to_numpy(), counts["count"].to_numpy(), len(boxes.sizes)
    )


def _split_row_chunks(n_rows: int, n_columns: int) -> list[slice]:
    """Split a matrix's rows into slices small enough to fit in the CPU cache."""
    chunk_size = max(1, _SCORES_PER_STEP // n_columns)
    return [slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size)]


def _select_best_region(boxes: BoundingBoxes) -> Column:
    def select_region(vector_column: pa.Array) -> pa.Array:
        vectors = to_matrix(vector_column)
        regions = [
            boxes.upper_bounds(vectors[chunk]).argmax(axis=1)
            for chunk in _split_row_chunks(len(vectors), len(boxes.sizes))
        ]
        return pa.array(np.concatenate(regions), pa.int32())

    return arrow_udf(select_region, "int")("vector")


def _select_candidate_regions(boxes: BoundingBoxes) -> Column:
    def select_regions(vector_column: pa.Array, threshold_column: pa.Array) -> pa.Array:
        vectors = to_matrix(vector_column)
        thresholds = threshold_column.to_numpy()
        chunks = _split_row_chunks(len(vectors), len(boxes.sizes))
        is_candidate = np.concatenate(
            [
                boxes.upper_bounds(vectors[chunk]) > thresholds[chunk, None]
                for chunk in chunks
            ]
        )
        offsets = np.concatenate([[0], is_candidate.sum(axis=1).cumsum()])
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.nonzero(is_candidate)[1].astype(np.int32)
        )

    return arrow_udf(select_regions, "array<int>")("vector", "floor")


def _search_in_batches(block: pa.Table, k: int, min_shared: int) -> pa.Table:
    """Run ``_search_block`` on batches of ``LANE_SIZE`` queries and their exclusions."""
    targets = block.filter(pc.is_null(block["query_id"]))
    query_rows = block.filter(pc.is_valid(block["query_id"])).sort_by("query_id")
    offsets = [
        *find_run_starts(query_rows["query_id"].to_numpy())[::LANE_SIZE],
        query_rows.num_rows,
    ]
    batches = (
        pa.concat_tables([targets, query_rows[start:end]])
        for start, end in zip(offsets, offsets[1:])
    )
    results = (_search_block(batch, k, min_shared) for batch in batches)
    return blocks.concat_batches(
        [result.columns for result in results if result.num_rows], blocks.MATCHES_SCHEMA
    )


def _search_block(block: pa.Table, k: int, min_shared: int) -> pa.Table:
    """Group identical target vectors into families, search each family's lowest id, and expand the top matches to members."""
    queries = block.filter(pc.is_null(block["target_id"])).sort_by("query_id")
    targets = block.filter(pc.is_null(block["query_id"])).sort_by("target_id")
    if not (queries.num_rows and targets.num_rows):
        return blocks.concat_batches([], blocks.MATCHES_SCHEMA)
    query_ids = queries["query_id"].to_numpy()
    query_vectors = to_matrix(queries["vector"])
    target_ids = targets["target_id"].to_numpy()
    target_vectors = to_matrix(targets["vector"])
    excluded_indices = blocks.find_excluded_cells(block, query_ids, target_ids)
    excluded_rows, excluded_columns = np.divmod(excluded_indices, len(target_ids))
    thresholds = queries["floor"].to_numpy().copy()

    vector_bytes = (
        np.ascontiguousarray(target_vectors)
        .view(f"V{target_vectors[0].nbytes}")
        .ravel()
    )
    _, first_indices, inverse = np.unique(
        vector_bytes, return_index=True, return_inverse=True
    )
    representatives, family_ids, family_sizes = np.unique(
        first_indices[inverse], return_inverse=True, return_counts=True
    )
    is_representative = (
        representatives[family_ids[excluded_columns]] == excluded_columns
    )
    distinct_vectors = target_vectors[representatives]
    rows = excluded_rows[is_representative]
    families = family_ids[excluded_columns[is_representative]]
    candidates = [
        _search_cells(
            query_vectors, distinct_vectors, rows, families, thresholds, k, min_shared
        )
    ]

    # The cell search breaks ties by a family's first target. If that target is excluded, score the family separately.
    rows = rows[family_sizes[families] > 1]
    families = families[family_sizes[families] > 1]
    for chunk in _split_row_chunks(len(rows), distinct_vectors.shape[1]):
        query_chunk = query_vectors[rows[chunk]]
        target_chunk = distinct_vectors[families[chunk]]
        scores = np.einsum("ij,ij->i", query_chunk, target_chunk)
        n_shared = ((query_chunk != 0) & (target_chunk != 0)).sum(axis=1)
        is_match = (scores > thresholds[rows[chunk]]) & (n_shared >= min_shared)
        candidates.append(
            (rows[chunk][is_match], families[chunk][is_match], scores[is_match])
        )

    rows, columns, scores = _expand_families(
        *map(np.concatenate, zip(*candidates)), family_ids, excluded_indices, k
    )
    top_k, ranks = blocks.top_k_sparse(rows, columns, scores, k)
    return blocks.concat_batches(
        [[query_ids[rows[top_k]], ranks, target_ids[columns[top_k]], scores[top_k]]],
        blocks.MATCHES_SCHEMA,
    )


def _expand_families(
    rows: np.ndarray,
    families: np.ndarray,
    scores: np.ndarray,
    family_ids: np.ndarray,
    barred: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expand each scored family to its first non-excluded columns, filling the top-k slots left by higher-scoring families."""
    rounded_scores = np.rint(scores * SCORE_ROUNDING_SCALE)
    order = np.lexsort((-rounded_scores, rows))
    rows = rows[order]
    families = families[order]
    scores = scores[order]
    rounded_scores = rounded_scores[order]
    sizes, (excluded_rows, excluded_columns) = np.bincount(family_ids), np.divmod(
        barred, len(family_ids)
    )
    excluded_keys = np.sort(excluded_rows * len(sizes) + family_ids[excluded_columns])
    candidate_keys = rows * len(sizes) + families
    n_excluded = excluded_keys.searchsorted(
        candidate_keys, "right"
    ) - excluded_keys.searchsorted(candidate_keys)

    n_eligible = sizes[families] - n_excluded
    n_preceding = np.cumsum(n_eligible) - n_eligible
    tie_starts = np.zeros(len(rows), np.int64)
    for starts in (find_run_starts(rows), find_run_starts(rounded_scores)):
        tie_starts[starts] = starts
    free_slots = k - (
        n_preceding[np.maximum.accumulate(tie_starts)]
        - n_preceding[rows.searchsorted(rows)]
    )
    n_selected = np.where(
        free_slots > 0, np.minimum(sizes[families], free_slots + n_excluded), 0
    )
    columns = np.argsort(family_ids, kind="stable")[
        concat_ranges((np.cumsum(sizes) - sizes)[families], n_selected)
    ]
    rows = np.repeat(rows, n_selected)
    scores = np.repeat(scores, n_selected)
    flat_indices = rows * len(family_ids) + columns
    is_eligible = barred.searchsorted(flat_indices, "right") == barred.searchsorted(
        flat_indices
    )
    return rows[is_eligible], columns[is_eligible], scores[is_eligible]


def _search_cells(
    query_vectors: np.ndarray,
    target_vectors: np.ndarray,
    excluded_rows: np.ndarray,
    excluded_columns: np.ndarray,
    thresholds: np.ndarray,
    k: int,
    min_shared: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Search the cell with the highest upper bound for each query, then the cells that can still beat its k-th score.

    Returns the rows, columns and scores of the top matches, and raises ``thresholds`` in place to just below that score.
    """
    cell_ids, boxes = partition_into_cells(target_vectors, CELL_SIZE)
    bounds = np.concatenate(
        [
            boxes.upper_bounds(query_vectors[chunk])
            for chunk in _split_row_chunks(len(thresholds), len(boxes.sizes))
        ]
    )
    home_cells = bounds.argmax(axis=1)
    exclusion_cell_ids = cell_ids[excluded_columns]
    matches = []

    def search_cell(cell: int, rows: np.ndarray) -> None:
        columns = np.flatnonzero(cell_ids == cell)
        is_in_cell = exclusion_cell_ids == cell
        excluded_indices = blocks.labels_to_flat_indices(
            rows, columns, excluded_rows[is_in_cell], excluded_columns[is_in_cell]
        )
        target_matrix = target_vectors[columns].T.copy()
        for chunk in _split_row_chunks(len(rows), len(columns)):
            query_chunk = query_vectors[rows[chunk]]
            scores = query_chunk @ target_matrix
            scores.ravel()[
                blocks.slice_cells(
                    excluded_indices, chunk.start * len(columns), scores.size
                )
            ] = -np.inf
            if min_shared:
                scores[
                    (query_chunk != 0).astype(np.float32) @ (target_matrix != 0)
                    < min_shared
                ] = -np.inf
            top_rows, top_columns, ranks = blocks.top_k_dense(
                scores, k, thresholds[rows[chunk]]
            )
            query_indices = rows[chunk][top_rows]
            top_scores = scores[top_rows, top_columns]
            np.maximum.at(
                thresholds,
                query_indices[ranks == k],
                top_scores[ranks == k] - 2 / SCORE_ROUNDING_SCALE,
            )
            matches.append((query_indices, columns[top_columns], top_scores))

    for cell in range(len(boxes.sizes)):
        search_cell(cell, np.flatnonzero(home_cells == cell))
    for cell in np.argsort(-bounds.mean(axis=0)):
        search_cell(
            cell, np.flatnonzero((home_cells != cell) & (bounds[:, cell] > thresholds))
        )

    rows, columns, scores = map(np.concatenate, zip(*matches))
    candidates = np.flatnonzero(scores >= thresholds[rows])
    top_k = candidates[
        blocks.top_k_sparse(
            rows[candidates], columns[candidates], scores[candidates], k
        )[0]
    ]
    return rows[top_k], columns[top_k], scores[top_k]
