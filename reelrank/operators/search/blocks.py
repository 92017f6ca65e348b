"""Shared search utilities for distributing blocks to tasks and selecting the top scores within a task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, pmod

from reelrank.functions.scores import SCORE_ROUNDING_SCALE, score_sort_keys
from reelrank.operators.ranking import get_top_k_per_group

MATCHES_SCHEMA = "query_id bigint, rank_no int, target_id bigint, score double"

_MAX_TASKS = 100_000
_BLOCKS_PER_TASK = 4


def n_cores(df: DataFrame) -> int:
    """Return the cluster's default parallelism."""
    return df.sparkSession.sparkContext.defaultParallelism


def with_long_ids(df: DataFrame) -> DataFrame:
    """Cast id columns to long, so that an id hashes to the same block in every table."""
    id_columns = {"id", "query_id", "target_id"}
    return df.withColumns(
        {name: col(name).cast("long") for name in df.columns if name in id_columns}
    )


def apply_per_block(
    df: DataFrame, n_blocks: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each ``block``, numbered from 0 to ``n_blocks - 1``.

    Blocks are assigned to tasks round-robin. By default, Spark would size tasks by their input,
    which is small relative to the compute cost.
    """
    n_tasks = max(
        1, min(n_blocks, max(4 * n_cores(df), n_blocks // _BLOCKS_PER_TASK), _MAX_TASKS)
    )
    partitioned_df = df.withColumn(
        "task", pmod("block", n_tasks).cast("int")
    ).repartitionById(n_tasks, "task")
    return partitioned_df.groupBy("task", "block").applyInArrow(func, schema)


def merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Merge per-block matches into the overall top ``k`` for each query."""
    return get_top_k_per_group(
        matches, ["query_id"], score_sort_keys("score", "target_id"), k
    )


def with_exclusions(df: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Append ``block, query_id, target_id`` rows that each exclude one pair.

    Their array columns are empty rather than null, because Arrow takes quadratic time on consecutive null lists.
    """
    empty_arrays = {
        name: array().cast(dtype)
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    }
    return df.unionByName(
        exclusions.withColumns(empty_arrays), allowMissingColumns=True
    )


def find_excluded_cells(
    block: pa.Table, query_ids: np.ndarray, target_ids: np.ndarray
) -> np.ndarray:
    """Return the flat indices of a block's exclusions in the query-by-target matrix. Both id arrays must be sorted."""
    if "query_id" not in block.column_names:
        return np.zeros(0, np.int64)
    exclusions = block.select(["query_id", "target_id"]).drop_null()
    return labels_to_flat_indices(
        query_ids,
        target_ids,
        exclusions["query_id"].to_numpy(),
        exclusions["target_id"].to_numpy(),
    )


def labels_to_flat_indices(
    row_labels: np.ndarray,
    column_labels: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    """Convert label pairs to ascending flat indices in a matrix with sorted labels. Pairs with unknown labels are dropped."""
    if not (len(row_labels) and len(column_labels)):
        return np.zeros(0, np.int64)
    rows = _find_indices(row_labels, rows)
    columns = _find_indices(column_labels, columns)
    return np.sort((rows * len(column_labels) + columns)[(rows >= 0) & (columns >= 0)])


def _find_indices(sorted_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the index of each id in ``sorted_ids``, or -1 if it is missing."""
    indices = np.searchsorted(sorted_ids, ids).clip(max=len(sorted_ids) - 1)
    return np.where(sorted_ids[indices] == ids, indices, -1)


def slice_cells(sorted_indices: np.ndarray, offset: int, length: int) -> np.ndarray:
    """Return the flat indices in ``[offset, offset + length)``, relative to ``offset``."""
    start, stop = sorted_indices.searchsorted([offset, offset + length])
    return sorted_indices[start:stop] - offset


def top_k_sparse(
    rows: np.ndarray, columns: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of the top ``k`` entries per row of a COO matrix. Ties go to the lower column."""
    order = np.lexsort((columns, -np.rint(scores * SCORE_ROUNDING_SCALE), rows))
    sorted_rows = rows[order]
    ranks = np.arange(1, len(order) + 1) - np.searchsorted(sorted_rows, sorted_rows)
    return order[ranks <= k], ranks[ranks <= k].astype(np.int32)


def top_k_dense(
    scores: np.ndarray, k: int, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rows, columns and ranks of the top ``k`` scores per row that exceed the row's threshold.

    The k-th largest maximum of a row's slices is a lower bound on its k-th best score. Raising the
    threshold to just below that bound is cheap and leaves only a few entries to sort.
    """
    n_rows, n_columns = scores.shape
    n_slices = min(n_columns, 16 * k)
    if n_slices >= k:
        n_sliced_columns = n_columns - n_columns % n_slices
        slice_maxima = (
            scores[:, :n_sliced_columns].reshape(n_rows, -1, n_slices).max(axis=1)
        )
        kth_maximum = np.partition(slice_maxima, -k, axis=1)[:, -k]
        thresholds = np.maximum(
            thresholds, np.nextafter(kth_maximum - 2 / SCORE_ROUNDING_SCALE, -np.inf)
        )
    rows, columns = np.divmod(np.flatnonzero(scores > thresholds[:, None]), n_columns)
    top_indices, ranks = top_k_sparse(rows, columns, scores[rows, columns], k)
    return rows[top_indices], columns[top_indices], ranks


def concat_batches(batches: list[list[np.ndarray]], schema: str) -> pa.Table:
    """Concatenate batches of columns into one Arrow table, using the column names in ``schema``."""
    names = [field.split()[0] for field in schema.split(",")]
    tables = [pa.table(columns, names) for columns in batches if len(columns[0])]
    return pa.concat_tables(tables).combine_chunks() if tables else pa.table({})
