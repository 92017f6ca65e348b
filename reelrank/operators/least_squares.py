"""Run one ALS half-step: fit one side's vectors while the other side's are held fixed.

The normal equations of a vector are sums over its ratings. Ratings are partitioned by id, and each task
accumulates and solves the equations. Hot ids are salted across tasks and their partial sums are merged
afterwards, so a movie with a third of all ratings needs no more memory than any other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    zeroifnull,
)

from reelrank.functions.arrays import (
    from_matrix,
    packed_rows,
    find_run_starts,
    to_matrix,
    rebatch_by_key,
)
from reelrank.functions.hashing import hash_partition_id
from reelrank.operators.joins import join_lookup
from reelrank.session import run_concurrently
from reelrank.sources.workspace import materialize

OTHER_KEY = {"user_id": "movie_id", "movie_id": "user_id"}

# Approximate maximum number of ratings of a single id per task.
RATINGS_PER_PART = 250_000

# Fewer ratings than this do not justify the overhead of a separate task.
_RATINGS_PER_TASK = 50_000

# Up to this rank, the overhead of one solver call per id outweighs the arithmetic.
_SMALL_RANK = 24
_SYSTEMS_PER_STEP = 2048

_SOLVED = (
    "id bigint, n_ratings bigint, factors {}, squared_error double, sums array<double>"
)


class Objective(NamedTuple):
    """Loss for a vector of length ``rank``: squared error plus ``reg_param * n_ratings`` times its squared L2 norm.

    If ``implicit_alpha`` is set, ratings are interaction counts and every matrix entry is fitted: observed
    entries to 1 with confidence ``1 + alpha * count``, and the rest to 0 with confidence 1.
    """

    rank: int
    reg_param: float
    implicit_alpha: float | None = None

    @property
    def n_sums(self) -> int:
        """The number of terms in the normal equations: the matrix's lower triangle plus the right-hand side."""
        return self.rank * (self.rank + 3) // 2


@dataclass(frozen=True)
class RatingLayout:
    """Ratings sorted by ``key``, as ``id, salt, rating`` and the other side's id. Only hot ids have a salt above 0."""

    rows: DataFrame
    key: str
    has_split_ids: bool


def build_layout(
    ratings: DataFrame, key: str, sizes: tuple[int, int] | None = None
) -> RatingLayout:
    """Salt, partition and sort valid ratings for ALS half-steps.

    ``sizes``, if known, holds the total rating count and the maximum count per id.
    """
    keyed = ratings.select(
        col(key).cast("long").alias("id"), OTHER_KEY[key], col("rating").cast("double")
    )
    counts = keyed.groupBy("id").count()
    n_ratings, max_group_size = (
        sizes or counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    n_partitions = min(
        n_ratings // _RATINGS_PER_TASK + 1,
        int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    salted = keyed.withColumn("salt", lit(0))
    if max_group_size > RATINGS_PER_PART:
        # Materialized row ids spread even duplicate rows across salts and are stable across task retries.
        numbered = materialize(
            keyed.withColumn("serial", monotonically_increasing_id())
        )
        salt = zeroifnull(
            1 + hash_partition_id(ceil(col("count") / RATINGS_PER_PART), "serial")
        )
        hot_ids = counts.filter(col("count") > RATINGS_PER_PART)
        salted = join_lookup(numbered, hot_ids, "id", "left").select(
            *keyed.columns, salt.alias("salt")
        )
    partitioned = salted.repartition(n_partitions, "id", "salt").sortWithinPartitions(
        "id"
    )
    return RatingLayout(partitioned, key, max_group_size > RATINGS_PER_PART)


@contextmanager
def cached(*layouts: RatingLayout) -> Iterator[None]:
    """Persist the layouts within the context, so that half-steps do not shuffle or sort them again.

    Lineage is preserved, so partitions lost with an executor are recomputed from the ratings.
    """
    try:
        run_concurrently(
            layouts[0].rows.sparkSession,
            lambda layout: layout.rows.persist().count(),
            layouts,
        )
        yield
    finally:
        for layout in layouts:
            layout.rows.unpersist()


def with_factors(
    layout: RatingLayout, fixed_vectors: DataFrame, broadcast: bool = False
) -> DataFrame:
    """Join the layout's ratings to the ``factors`` of the fixed side, dropping unmatched ratings.

    Set ``broadcast`` if ``fixed_vectors`` is small enough, to avoid shuffling the ratings.
    """
    join_key = OTHER_KEY[layout.key]
    fixed_vectors = fixed_vectors.select(join_key, "factors")
    if broadcast:
        return layout.rows.join(F.broadcast(fixed_vectors), join_key)
    return join_lookup(layout.rows, fixed_vectors, join_key).repartition("id", "salt")


def solve_side(
    layout: RatingLayout,
    ratings_with_factors: DataFrame,
    objectives: Sequence[Objective],
    fixed_gram: np.ndarray | None = None,
    packed: bool = False,
) -> DataFrame:
    """Solve for each id's vector from ``with_factors`` output, returning ``<key>, n_ratings, factors, squared_error``.

    Multiple objectives share one pass, with their vectors concatenated in ``factors`` on both sides.
    ``squared_error`` is the residual sum of squares of the last objective, valid only if it is explicit. Implicit
    objectives require the ``gram_matrix`` of all fixed vectors. Vectors that only feed the next half-step can be
    ``packed`` into binary values, which are cheaper to pass to a task once per rating.
    """
    encode_factors = packed_rows if packed else from_matrix
    schema = _SOLVED.format("binary" if packed else "array<double>")

    def solve_batch(ids: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        factors, squared_error = solve_normal_equations(sums, objectives, fixed_gram)
        return _build_solution_batch(
            ids, sums[:, 0], encode_factors(factors), squared_error, sums[:, :0]
        )

    def aggregate_and_solve(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "id"):
            group_starts = find_run_starts(batch["id"].to_numpy())
            ids = batch["id"].to_numpy()[group_starts]
            is_partial = batch["salt"].to_numpy()[group_starts] > 0
            sums = compute_normal_equations(
                to_matrix(batch["factors"]),
                batch["rating"].to_numpy(),
                group_starts,
                objectives,
            )
            yield solve_batch(ids[~is_partial], sums[~is_partial])
            if is_partial.any():
                partials = sums[is_partial]
                yield _build_solution_batch(
                    ids[is_partial],
                    partials[:, 0],
                    encode_factors(partials[:, :0]),
                    partials[:, 1],
                    partials,
                )

    def solve_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            solve_batch(batch["id"].to_numpy(), to_matrix(batch["sums"]))
            for batch in batches
        )

    result = (
        ratings_with_factors.select("id", "salt", "rating", "factors")
        .sortWithinPartitions("id")
        .mapInArrow(aggregate_and_solve, schema)
    )
    if layout.has_split_ids:
        result = materialize(result)
        is_partial = size("sums") > 0
        sum_indices = range(2 + sum(objective.n_sums for objective in objectives))
        merged_sums = expr(
            f"array({', '.join(f'sum(sums[{i}])' for i in sum_indices)}) AS sums"
        )
        totals = result.filter(is_partial).groupBy("id").agg(merged_sums)
        result = result.filter(~is_partial).union(
            totals.mapInArrow(solve_totals, schema)
        )
    return result.select(
        col("id").alias(layout.key), "n_ratings", "factors", "squared_error"
    )


def gram_matrix(vectors: DataFrame, rank: int) -> np.ndarray:
    """Compute the Gram matrix: the sum of the outer products of all ``factors``."""
    rows, columns = np.tril_indices(rank)
    sum_exprs = ", ".join(
        f"zeroifnull(sum(factors[{row}] * factors[{column}]))"
        for row, column in zip(rows, columns)
    )
    gram = np.empty((rank, rank))
    gram[rows, columns] = gram[columns, rows] = vectors.agg(
        expr(f"array({sum_exprs})")
    ).first()[0]
    return gram


def compute_normal_equations(
    factors: np.ndarray,
    ratings: np.ndarray,
    group_starts: np.ndarray,
    objectives: Sequence[Objective],
    counts: np.ndarray | None = None,
) -> np.ndarray:
    """Return the rating count, sum of squared ratings and each objective's ``n_sums`` terms per contiguous group.

    If given, ``counts`` is the number of ratings that each row represents.
    """
    counts = np.ones(len(ratings)) if counts is None else counts.astype(np.float64)
    totals = counts * ratings
    sums = [np.add.reduceat([counts, totals * ratings], group_starts, axis=1)]
    end_offsets = np.cumsum([objective.rank for objective in objectives])
    for (rank, _, alpha), objective_factors in zip(
        objectives, np.split(factors.T.copy(), end_offsets)
    ):
        weights, targets = (
            (counts, totals)
            if alpha is None
            else (alpha * totals, counts + alpha * totals)
        )
        weighted = objective_factors * weights
        sums += [
            np.add.reduceat(
                weighted[row] * objective_factors[: row + 1], group_starts, axis=1
            )
            for row in range(rank)
        ]
        sums.append(np.add.reduceat(objective_factors * targets, group_starts, axis=1))
    return np.concatenate(sums).T


def solve_normal_equations(
    sums: np.ndarray, objectives: Sequence[Objective], fixed_gram: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Solve each row of ``compute_normal_equations``, returning the vectors and the last objective's squared error."""
    n_ratings = sums[:, 0]
    sum_squares = sums[:, 1]
    solutions = []
    offset = 0
    end_offsets = np.cumsum([objective.n_sums for objective in objectives])
    for (rank, reg_param, alpha), objective_sums in zip(
        objectives, np.hsplit(sums[:, 2:], end_offsets)
    ):
        rows, columns = np.tril_indices(rank)
        index_map = np.empty((rank, rank), int)
        index_map[rows, columns] = index_map[columns, rows] = range(len(rows))
        triangles = objective_sums[:, :-rank].T.copy()
        rhs = objective_sums[:, -rank:]
        ridge = reg_param * n_ratings[:, None]
        triangles[index_map.diagonal()] += ridge.T
        if alpha is not None:
            triangles += fixed_gram[offset + rows, offset + columns, None]
        solutions.append(_solve_symmetric(triangles, rhs, index_map))
        offset += rank
    # At the optimum x'Ax = x'b - ridge * x'x, which gives the error without a second pass.
    return np.hstack(solutions), sum_squares - (
        solutions[-1] * (rhs + ridge * solutions[-1])
    ).sum(axis=1)


def _solve_symmetric(
    triangles: np.ndarray, rhs: np.ndarray, index_map: np.ndarray
) -> np.ndarray:
    """Solve one symmetric system per column of ``triangles`` and row of ``rhs``.

    ``index_map`` maps each matrix entry to its index in the packed triangle.
    """
    solutions = np.full(rhs.shape, np.nan)
    if len(index_map) <= _SMALL_RANK:
        for start in range(0, len(rhs), _SYSTEMS_PER_STEP):
            chunk = slice(start, start + _SYSTEMS_PER_STEP)
            rows = [
                np.vstack([triangles[indices[row:], chunk], rhs[chunk, row]])
                for row, indices in enumerate(index_map)
            ]
            solutions[chunk] = _gaussian_eliminate(rows).T
    if len(unsolved := np.flatnonzero(~np.isfinite(solutions).all(axis=1))):
        solutions[unsolved] = np.linalg.solve(
            triangles.T[unsolved].take(index_map, axis=1), rhs[unsolved, :, None]
        )[:, :, 0]
    return solutions


def _gaussian_eliminate(rows: list[np.ndarray]) -> np.ndarray:
    """Solve a batch of symmetric systems by Gaussian elimination, returning NaN for any that is not positive definite.

    Each entry of ``rows`` is an augmented row from the diagonal to the right-hand side, with one column per system.
    """
    solutions = np.empty((len(rows), rows[0].shape[1]))
    with np.errstate(all="ignore"):
        for i, row in enumerate(rows):
            rows[i] = row / np.where(row[0] > 0, row[0], np.nan)
            for offset, lower_row in enumerate(rows[i + 1 :], 1):
                lower_row -= row[offset] * rows[i][offset:]
        for i, row in reversed(list(enumerate(rows))):
            solutions[i] = row[-1] - sum(row[1:-1] * solutions[i + 1 :])
    return solutions


def _build_solution_batch(
    ids: np.ndarray,
    n_ratings: np.ndarray,
    factors: pa.Array,
    squared_error: np.ndarray,
    sums: np.ndarray,
) -> pa.RecordBatch:
    columns = [
        ids,
        n_ratings.astype(np.int64),
        factors,
        squared_error,
        from_matrix(sums),
    ]
    return pa.record_batch(
        columns, names=[field.split()[0] for field in _SOLVED.split(", ")]
    )
