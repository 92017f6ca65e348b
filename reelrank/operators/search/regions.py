"""Partition dense vectors into regions and compute an upper bound on each region's dot products."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, count, expr, xxhash64

from reelrank.functions.arrays import from_matrix, to_matrix
from reelrank.sources.workspace import materialize

# These two limit what is collected to the driver: a sample to build the regions from, and one bounding box per
# region. Larger inputs produce larger regions, which tasks partition further into cells.
MAX_DEPTH = 12
_SAMPLE_PER_REGION = 32


@dataclass(frozen=True)
class BoundingBoxes:
    """The vector count, bounding box along ``axes`` and maximum norm (``reach``) of each region."""

    axes: np.ndarray
    sizes: np.ndarray
    low: np.ndarray
    high: np.ndarray
    reach: np.ndarray

    def upper_bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return a query-by-region matrix of upper bounds on the dot product.

        Uses the tighter of two bounds. One is the score of the best corner of the box. The other is the score of
        the query-aligned vector with the region's maximum norm, minus a penalty for its distance from the box.
        """
        projected = queries @ self.axes
        corner_bound = (
            np.maximum(projected, 0) @ self.high.T
            + np.minimum(projected, 0) @ self.low.T
        )
        norms = np.linalg.norm(projected, axis=1, keepdims=True)
        directions = projected / np.where(norms > 0, norms, 1)
        max_norms = np.where(self.reach > 0, self.reach, 1)
        squared_distance = np.zeros_like(corner_bound)
        for axis in range(projected.shape[1]):
            optimum = directions[:, axis, None] * max_norms
            squared_distance += (
                optimum - optimum.clip(self.low[:, axis], self.high[:, axis])
            ) ** 2
        return np.where(
            self.sizes > 0,
            np.minimum(
                corner_bound, norms * (max_norms - squared_distance / (2 * max_norms))
            ),
            -np.inf,
        )


def partition_into_regions(
    vectors: DataFrame, n_vectors: int, region_size: int
) -> tuple[DataFrame, BoundingBoxes]:
    """Assign each row a ``region`` based on its ``vector``, and return the rows and the regions' bounding boxes.

    Regions are the leaves of a k-d tree built from a sample. A heavily duplicated vector, such as that of
    all users who gave one popular movie four stars, gets a dedicated region with an exact bound. The sample
    only determines the partitioning: bounding boxes are computed over all rows, so the bounds always hold.
    """
    depth = min(MAX_DEPTH, max(1, math.ceil(math.log2(n_vectors / region_size))))
    shuffled_df = vectors.orderBy(xxhash64(*vectors.columns)).select("vector")
    sample = to_matrix(
        shuffled_df.limit(_SAMPLE_PER_REGION << depth).toArrow()["vector"]
    )
    sample_hashes, first_indices, counts = np.unique(
        _hash_vectors(sample), return_index=True, return_counts=True
    )
    frequent_hashes = sample_hashes[counts >= _SAMPLE_PER_REGION // 4]
    sample = sample[first_indices]
    axes = _principal_axes(sample)
    depth = min(
        depth,
        max(
            1,
            math.ceil(math.log2(len(sample) / counts.sum() * n_vectors / region_size)),
        ),
    )
    split_dims, split_thresholds = _build_partition_tree(
        _project_onto_axes(sample, axes), depth
    )

    def assign_regions(vector_column: pa.Array) -> pa.Array:
        matrix = to_matrix(vector_column)
        points = _project_onto_axes(matrix, axes)
        hashes = _hash_vectors(matrix)
        leaves = len(frequent_hashes) + _assign_leaves(
            points, split_dims, split_thresholds
        )
        regions = np.where(
            np.isin(hashes, frequent_hashes),
            frequent_hashes.searchsorted(hashes),
            leaves,
        )
        return pa.StructArray.from_arrays(
            [pa.array(regions, pa.int32()), from_matrix(points)], ["region", "point"]
        )

    assignment = arrow_udf(assign_regions, "region int, point array<double>")("vector")
    assigned_df = materialize(
        vectors.withColumn("placement", assignment).select(
            *vectors.columns, "placement.*"
        )
    )
    return assigned_df.drop("point"), _compute_bounding_boxes(
        assigned_df, axes, len(frequent_hashes) + 2**depth
    )


def partition_into_cells(
    vectors: np.ndarray, cell_size: int
) -> tuple[np.ndarray, BoundingBoxes]:
    """Return each vector's cell id and the cells' bounding boxes. Task-local counterpart of ``partition_into_regions``."""
    axes = _principal_axes(vectors)
    points = _project_onto_axes(vectors, axes)
    depth = max(0, math.ceil(math.log2(len(vectors) / cell_size)))
    cell_ids = np.unique(
        _assign_leaves(points, *_build_partition_tree(points, depth)),
        return_inverse=True,
    )[1]
    sizes = np.bincount(cell_ids)
    sorted_points = points[np.argsort(cell_ids)]
    offsets = np.cumsum(sizes) - sizes
    low = np.minimum.reduceat(sorted_points, offsets)
    high = np.maximum.reduceat(sorted_points, offsets)
    return cell_ids, BoundingBoxes(axes, sizes, low[:, :-1], high[:, :-1], high[:, -1])


def _principal_axes(vectors: np.ndarray) -> np.ndarray:
    centred = vectors - vectors.mean(axis=0)
    return np.linalg.eigh(centred.T @ centred)[1]


def _assign_leaves(
    points: np.ndarray, split_dims: np.ndarray, split_thresholds: np.ndarray
) -> np.ndarray:
    """Return each point's 0-based leaf index in a tree from ``_build_partition_tree``."""
    nodes = np.ones(len(points), np.int64)
    for _ in range(len(split_dims).bit_length() - 1):
        nodes = 2 * nodes + (
            points[np.arange(len(points)), split_dims[nodes]] > split_thresholds[nodes]
        )
    return nodes - len(split_dims)


def _hash_vectors(vectors: np.ndarray) -> np.ndarray:
    """Hash each vector to detect duplicates. Collisions are harmless, as they only widen a bounding box."""
    return vectors.view(np.uint64) @ np.cumprod(
        np.full(vectors.shape[1], 1_000_003, np.uint64)
    )


def _project_onto_axes(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Project vectors onto the principal axes and append the norm as the last column."""
    return np.column_stack([vectors @ axes, np.linalg.norm(vectors, axis=1)])


def _build_partition_tree(
    points: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split dimension and threshold of each k-d tree node. Node ``n`` has children ``2n`` and ``2n + 1``.

    High-norm vectors produce most of the top dot products. If norms differ, the rightmost branch always
    splits on the norm, so that the many low-norm vectors end up in regions that queries can prune.
    """
    split_dims = np.zeros(1 << depth, np.int64)
    split_thresholds = np.zeros(1 << depth)
    norm_dim = points.shape[1] - 1
    norms_differ = np.median(points[:, norm_dim]) < 0.99 * points[:, norm_dim].max()
    points_by_node = {1: points}
    for node in range(1, 1 << depth):
        node_points = points_by_node.pop(node)
        if len(node_points):
            is_rightmost = node & (node + 1) == 0
            split_dims[node] = (
                norm_dim
                if is_rightmost and norms_differ
                else node_points[:, :norm_dim].var(axis=0).argmax()
            )
            values = node_points[:, split_dims[node]]
            median = np.median(values)
            ties_go_right = (values < median).sum() > (values > median).sum()
            split_thresholds[node] = (
                np.nextafter(median, -np.inf) if ties_go_right else median
            )
        right_mask = node_points[:, split_dims[node]] > split_thresholds[node]
        points_by_node[2 * node], points_by_node[2 * node + 1] = (
            node_points[~right_mask],
            node_points[right_mask],
        )
    return split_dims, split_thresholds


def _compute_bounding_boxes(
    assigned_df: DataFrame, axes: np.ndarray, n_regions: int
) -> BoundingBoxes:
    n_dims = len(axes) + 1
    min_max_exprs = [
        expr(
            f"array({', '.join(f'{agg_name}(point[{axis}])' for axis in range(n_dims))})"
        ).alias(agg_name)
        for agg_name in ("min", "max")
    ]
    region_stats = (
        assigned_df.groupBy("region")
        .agg(count("*").alias("size"), *min_max_exprs)
        .toArrow()
    )
    regions = region_stats["region"].to_numpy()
    sizes = np.zeros(n_regions, np.int64)
    low = np.zeros((n_regions, n_dims))
    high = np.zeros((n_regions, n_dims))
    sizes[regions] = region_stats["size"]
    low[regions], high[regions] = to_matrix(region_stats["min"]), to_matrix(
        region_stats["max"]
    )
    return BoundingBoxes(axes, sizes, low[:, :-1], high[:, :-1], high[:, -1])
