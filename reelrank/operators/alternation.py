"""Block-partitioned ALS iterations in which ratings stay in place and factor vectors are sent once per block.

Users and movies are each hash-partitioned into blocks. A block stores its ids' ratings as compressed slices. It
solves their vectors and sends one copy to each block of the other side that needs it, however many ratings use it.

The ratings of a hot key (a "busy" id with very many ratings) are not collected in one block. Its vector is sent to
every block, and each block returns partial sums of the key's normal equations. Ratings between two hot keys are
pre-aggregated into one matrix entry per pair.

A small fit shuffles these messages. In a large fit several blocks share an inbox, to which each vector is written
only once, so adding blocks to fit in memory causes almost no extra replication.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, flatten, pmod, transform, when

from reelrank.functions.arrays import (
    compress,
    decompress,
    from_matrix,
    concat_binary_values,
    pack_runs,
    find_run_starts,
)
from reelrank.operators.checks import union_tables
from reelrank.operators.inboxes import Inboxes, n_inboxes, n_lanes
from reelrank.operators.joins import broadcast_if_small
from reelrank.operators.least_squares import (
    Objective,
    compute_normal_equations,
    solve_normal_equations,
)
from reelrank.session import run_concurrently
from reelrank.sources.workspace import materialize

# Approximate upper limits on the ratings a block stores and the bytes of vectors it receives.
RATINGS_PER_BLOCK = 20_000_000
VECTOR_BYTES_PER_BLOCK = 256 * 2**20

RATINGS_PER_SLICE = 500_000

# Below this many ratings, a separate block is not worth the overhead.
MIN_RATINGS_PER_BLOCK = 50_000

# Shuffle files are released when they reach about this size, but at most once per iteration.
SHUFFLE_BYTES_PER_PLAN = 512 * 2**20

# Blocks share inboxes if an iteration would otherwise shuffle more than this.
SHARE_ABOVE_BYTES = 32 * 2**20

_ITERATIONS_PER_PLAN = 5
_IDS_PER_STEP = 2048
_CELLS_PER_STEP = 4096

_OTHER = {"user": "movie", "movie": "user"}
_SLICES = "block int, slice_no int, members array<bigint>, cells binary"
_VECTORS = "side string, id bigint, n_ratings bigint, factors array<double>"

# An entry's integer fields are passed to Python as one array, which is faster than one column per field.
_CELL_NUMBERS = ("slice_no", "id", "other", "other_is_busy", "other_block", "n_folded")

# A message's kind is "vectors", "sums", "gram", or the name of the side whose solved vectors it holds.
# The readers column is a bitmask of the destination lanes in the inbox, relative to the lane of the message's block.
_MESSAGES = (
    "block int, readers int, kind string, ids binary, vectors binary, figures binary"
)
_MESSAGE_TYPES = [
    pa.int32(),
    pa.int32(),
    pa.string(),
    pa.binary(),
    pa.binary(),
    pa.binary(),
]


class _RatingSlice(NamedTuple):
    """A sparse slice of the rating matrix, with ``ids`` as rows, ``others`` as columns and entries sorted by row."""

    ids: np.ndarray
    is_busy: np.ndarray
    others: np.ndarray
    other_is_busy: np.ndarray
    other_block: np.ndarray
    row: np.ndarray
    column: np.ndarray
    n_ratings: np.ndarray
    rating: np.ndarray


class _SideLayout(NamedTuple):
    """A side's block count, bytes received per block in a half step, and rating count threshold for hot keys."""

    n_blocks: int
    bytes_received: float
    busy_above: int


def run_als_iterations(
    ratings: DataFrame,
    support: DataFrame,
    objectives: Sequence[Objective],
    start: Callable[[Column], Column],
    n_iterations: int,
) -> DataFrame:
    """Refit movies and then users ``n_iterations`` times and return materialized ``side, id, n_ratings, factors``.

    ``ratings`` must be valid, and ``support`` holds their ``side, id, n_ratings``. ``start`` maps a user id to its
    initial vector. With multiple objectives, the vectors are concatenated.
    """
    spark = ratings.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    # The distinct counts sum to at most the number of ratings, so the histogram is small enough to collect.
    histogram = support.groupBy("side", "n_ratings").count().toArrow()
    sides, degrees, n_ids = (column.to_numpy() for column in histogram.columns)
    histograms = {
        side: (degrees[sides == side], n_ids[sides == side]) for side in _OTHER
    }
    n_ratings, plan = int(degrees @ n_ids) // 2, _plan_block_layouts(
        histograms, objectives, n_cores
    )
    bytes_per_iteration = sum(
        layout.n_blocks * layout.bytes_received for layout in plan.values()
    )
    shares_inboxes = bytes_per_iteration > SHARE_ABOVE_BYTES and any(
        n_lanes(plan[side].n_blocks) > 1 for side in plan
    )
    if shares_inboxes:
        plan = _plan_block_layouts(histograms, objectives, n_cores, shares_inboxes)
    n_blocks = {side: plan[side].n_blocks for side in _OTHER}
    checkpoint_interval = min(
        _ITERATIONS_PER_PLAN, max(1, int(SHUFFLE_BYTES_PER_PLAN / bytes_per_iteration))
    )

    hot_threshold = when(col("side") == "user", plan["user"].busy_above).otherwise(
        plan["movie"].busy_above
    )
    hot_keys = materialize(
        support.filter(col("n_ratings") > hot_threshold).select("side", "id")
    )
    n_hot_keys = sum(
        int(n_ids[(sides == side) & (degrees > plan[side].busy_above)].sum())
        for side in _OTHER
    )
    slices = {
        side: _lay_out(ratings, side, hot_keys, n_hot_keys, n_blocks, n_ratings)
        for side in _OTHER
    }
    if shares_inboxes:
        return _run_iterations_with_inboxes(
            slices, objectives, n_blocks, start, n_iterations
        )
    slices = {
        side: slices[side].repartitionById(n_blocks[side], "block") for side in _OTHER
    }
    slices = {side: df.sortWithinPartitions("block") for side, df in slices.items()}
    try:
        run_concurrently(spark, lambda df: df.persist().count(), slices.values())
        messages = _HalfStep("user", objectives, n_blocks).first(slices["user"], start)
        for iteration in range(1, n_iterations + 1):
            is_last = iteration == n_iterations
            movie_step, user_step = (
                _HalfStep(side, objectives, n_blocks, is_last)
                for side in ("movie", "user")
            )
            refit_movies = (
                movie_step.after
                if is_last or iteration % checkpoint_interval
                else movie_step.stored_after
            )
            messages = user_step.after(
                refit_movies(messages, slices["movie"]), slices["user"]
            )
        return materialize(messages.mapInArrow(_messages_to_rows, _VECTORS))
    finally:
        for df in slices.values():
            df.unpersist()


def _run_iterations_with_inboxes(
    slices: Mapping[str, DataFrame],
    objectives: Sequence[Objective],
    n_blocks: Mapping[str, int],
    start: Callable[[Column], Column],
    n_iterations: int,
) -> DataFrame:
    """Run a large fit through shared inboxes. Each half step releases the messages it has consumed."""
    spark = slices["user"].sparkSession
    with ExitStack() as stack:
        stored, inboxes = (
            {
                side: stack.enter_context(closing(Inboxes(spark, n_blocks[side])))
                for side in _OTHER
            }
            for _ in range(2)
        )

        def refit(side: str, is_last: bool) -> DataFrame:
            return _HalfStep(
                side, objectives, n_blocks, is_last, to_inboxes=True
            ).in_lanes(inboxes[side], stored[side])

        run_concurrently(spark, lambda side: stored[side].fill(slices[side]), _OTHER)
        messages = _HalfStep(
            "user", objectives, n_blocks, to_inboxes=True
        ).first_in_lanes(stored["user"], start)
        for iteration in range(1, n_iterations + 1):
            for side in ("movie", "user"):
                inboxes[side].fill(messages)
                inboxes[_OTHER[side]].close()
                messages = refit(side, iteration == n_iterations)
        return materialize(messages.mapInArrow(_messages_to_rows, _VECTORS))


def _count_sums(objectives: Sequence[Objective]) -> int:
    return 2 + sum(objective.n_sums for objective in objectives)


def _plan_block_layouts(
    histograms: Mapping[str, tuple[np.ndarray, np.ndarray]],
    objectives: Sequence[Objective],
    n_cores: int,
    shares_inboxes: bool = False,
) -> dict[str, _SideLayout]:
    """Choose the fewest blocks per side that use all cores and fit in memory, since more blocks add replication.

    Each side's histogram holds the distinct rating counts and the number of ids with each count.
    """
    n_ratings = int(np.dot(*histograms["user"]))
    n_sums = _count_sums(objectives)
    vector_bytes = 8 * (1 + sum(objective.rank for objective in objectives))
    sum_bytes = 8 * (1 + n_sums)
    parallelism = min(n_cores, n_ratings // MIN_RATINGS_PER_BLOCK + 1)
    n_blocks = dict.fromkeys(
        _OTHER, parallelism * math.ceil(n_ratings / RATINGS_PER_BLOCK / parallelism)
    )

    def choose_layout(side: str) -> _SideLayout:
        (degrees, n_ids), (other_degrees, n_others) = (
            histograms[side],
            histograms[_OTHER[side]],
        )
        n_own = n_blocks[side]
        n_senders = n_blocks[_OTHER[side]]
        layouts = []
        # Above the first threshold, an id's partial sums from all blocks contain fewer values than its ratings.
        # Lower thresholds send sums instead of vectors, which saves nothing if a shared inbox holds the vectors anyway.
        for threshold in (
            n_senders * n_sums // divisor
            for divisor in ((1,) if shares_inboxes else (1, 2, 4))
        ):
            is_hot = degrees > threshold
            bytes_sent = n_ids[is_hot].sum() * sum_bytes
            if not layouts or bytes_sent <= VECTOR_BYTES_PER_BLOCK:
                # A hot key's ratings are aggregated in the sending blocks, so they need no vector transfer.
                fraction = degrees[~is_hot] @ n_ids[~is_hot] / n_ratings
                n_needed = n_others @ (1 - (1 - fraction / n_own) ** other_degrees)
                layouts.append(
                    _SideLayout(
                        n_own,
                        n_needed * vector_bytes + bytes_sent * n_senders / n_own,
                        threshold,
                    )
                )
        return min(layouts, key=lambda layout: layout.bytes_received)

    while oversized := [
        side
        for side in _OTHER
        if choose_layout(side).bytes_received > VECTOR_BYTES_PER_BLOCK
    ]:
        n_blocks[oversized[0]] += parallelism
    return {side: choose_layout(side) for side in _OTHER}


def _lay_out(
    ratings: DataFrame,
    side: str,
    busy: DataFrame,
    n_busy: int,
    n_blocks: Mapping[str, int],
    n_ratings: int,
) -> DataFrame:
    """Build one side's rating slices, with one partition per slice."""
    df = ratings.selectExpr(
        f"bigint({side}_id)", f"bigint({_OTHER[side]}_id)", "double(rating)"
    )
    df = df.toDF("id", "other", "rating")
    for key, key_side in (("id", side), ("other", _OTHER[side])):
        flags = busy.filter(col("side") == key_side).selectExpr(
            f"id AS {key}", f"true AS {key}_is_busy"
        )
        df = df.join(broadcast_if_small(flags, n_busy), key, "left").fillna(
            {f"{key}_is_busy": False}
        )

    # An entry with a null other id is a placeholder for ratings aggregated elsewhere. It keeps its id in the slice.
    hot_other = when(col("other_is_busy"), col("other")).alias("other")
    aggregated = df.filter("id_is_busy").groupBy("id", hot_other, "other_is_busy")
    aggregated = aggregated.agg(
        avg("rating").alias("rating"), count("*").alias("n_folded")
    )
    entries = (
        df.filter("NOT id_is_busy")
        .drop("id_is_busy")
        .unionByName(aggregated, allowMissingColumns=True)
    )
    n_own = n_blocks[side]
    n_other = n_blocks[_OTHER[side]]
    n_slices = n_own * math.ceil(n_ratings / n_own / RATINGS_PER_SLICE)
    partition_cols = {
        "slice_no": pmod(F.hash("id"), n_slices),
        "other_block": pmod(F.hash("other"), n_other),
    }
    int_fields = array(*(col(name).cast("long") for name in _CELL_NUMBERS)).alias(
        "numbers"
    )
    partitioned = entries.repartition(n_slices, "id").withColumns(partition_cols)
    return partitioned.select(int_fields, "rating").mapInArrow(
        lambda batches: _build_slices(batches, n_own), _SLICES
    )


def _build_slices(
    batches: Iterator[pa.RecordBatch], n_blocks: int
) -> Iterator[pa.RecordBatch]:
    if not (unpacked := [_unpack_cells(batch) for batch in batches]):
        return
    partition = pa.Table.from_batches(unpacked)
    for slice_no in pc.unique(partition["slice_no"]).to_pylist():
        slice_ = _to_rating_slice(
            partition.filter(pc.equal(partition["slice_no"], slice_no))
        )
        key_columns = (
            pa.array([value], pa.int32()) for value in (slice_no % n_blocks, slice_no)
        )
        columns = [
            *key_columns,
            from_matrix(slice_.ids[None]),
            pa.array([compress(slice_._asdict())]),
        ]
        yield pa.record_batch(columns, ["block", "slice_no", "members", "cells"])


def _unpack_cells(batch: pa.RecordBatch) -> pa.RecordBatch:
    values = batch["numbers"].flatten()
    width = len(_CELL_NUMBERS)
    columns = [
        values.take(np.arange(offset, len(values), width)) for offset in range(width)
    ]
    return pa.record_batch([*columns, batch["rating"]], [*_CELL_NUMBERS, "rating"])


def _to_rating_slice(entries: pa.Table) -> _RatingSlice:
    ids, first_idx = np.unique(entries["id"].to_numpy(), return_index=True)
    is_hot = entries["n_folded"].is_valid().to_numpy()[first_idx]
    entries = entries.filter(entries["other"].is_valid())
    entries = entries.take(np.argsort(entries["id"].to_numpy()))
    other_ids, first_idx, column_idx = np.unique(
        entries["other"].to_numpy(), return_index=True, return_inverse=True
    )
    return _RatingSlice(
        ids,
        is_hot,
        other_ids,
        entries["other_is_busy"].to_numpy()[first_idx].astype(bool),
        entries["other_block"].to_numpy()[first_idx].astype(np.int32),
        ids.searchsorted(entries["id"].to_numpy()).astype(np.int32),
        column_idx.astype(np.int32),
        entries["n_folded"].fill_null(1).to_numpy(),
        entries["rating"].to_numpy(),
    )


@dataclass(frozen=True)
class _HalfStep:
    """An ALS half step that consumes the messages for one side's blocks and produces those for the other side."""

    side: str
    objectives: Sequence[Objective]
    n_blocks: Mapping[str, int]
    is_last: bool = False
    to_inboxes: bool = False

    def first(self, slices: DataFrame, start: Callable[[Column], Column]) -> DataFrame:
        return _with_initial_factors(slices, start).mapInArrow(self.begin, _MESSAGES)

    def first_in_lanes(
        self, slices: Inboxes, start: Callable[[Column], Column]
    ) -> DataFrame:
        """Like ``first``, for stored slices. Each block sends its partial sums once, even if it spans several files."""

        def initialize_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return self.begin(batches)

        lanes = (
            _with_initial_factors(slices.lane(lane), start).groupBy("inbox")
            for lane in range(slices.n_lanes)
        )
        return union_tables(
            [blocks.applyInArrow(initialize_block, _MESSAGES) for blocks in lanes]
        )

    def in_lanes(self, messages: Inboxes, slices: Inboxes) -> DataFrame:
        """Like ``after``, for stored messages and slices."""
        outgoing = []
        for lane in range(slices.n_lanes):
            lane_slices = slices.lane(lane).selectExpr(
                "inbox AS own_inbox", "block AS own_block", "slice_no", "cells"
            )
            blocks = lane_slices.groupBy("own_inbox").cogroup(
                messages.lane(lane).groupBy("inbox")
            )
            outgoing.append(
                blocks.applyInArrow(
                    lambda slice_rows, inbox: self._refit(slice_rows, inbox), _MESSAGES
                )
            )
        return union_tables(outgoing)

    def after(self, messages: DataFrame, slices: DataFrame) -> DataFrame:
        return self._deliver(messages, slices, self._refit)

    def stored_after(self, messages: DataFrame, slices: DataFrame) -> DataFrame:
        """Like ``after``, but materialize each vector before replicating it, which releases all earlier messages."""
        return self._deliver(
            materialize(self._deliver(messages, slices, self._keep)),
            slices,
            self._send_kept,
        )

    def _deliver(
        self,
        messages: DataFrame,
        slices: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
    ) -> DataFrame:
        blocks = slices.selectExpr("block AS own_block", "slice_no", "cells").groupBy(
            "own_block"
        )
        incoming = messages.repartitionById(self.n_blocks[self.side], "block").groupBy(
            "block"
        )
        return blocks.cogroup(incoming).applyInArrow(
            lambda slice_rows, inbox: func(slice_rows, inbox), _MESSAGES
        )

    def begin(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_initial_factors() -> Iterator[tuple[_RatingSlice, np.ndarray]]:
            for batch in batches:
                for compressed, initial_factors in zip(batch["cells"], batch["start"]):
                    slice_ = _RatingSlice(**decompress(compressed))
                    yield slice_, initial_factors.values.to_numpy().reshape(
                        len(slice_.ids), -1
                    )

        return self._send(iter_initial_factors())

    def _refit(self, slices: pa.Table, inbox: pa.Table) -> pa.Table:
        results = [
            _build_message(inbox["block"][0].as_py(), "movie", *payload)
            for payload in _decode_messages(inbox, "movie")
        ]
        if not slices.num_rows:
            return pa.Table.from_batches(results) if results else pa.table({})

        def iter_solved_factors() -> Iterator[tuple[_RatingSlice, np.ndarray]]:
            for slice_, solution in self._solve(slices, inbox):
                if self.is_last:
                    results.append(
                        _build_message(
                            slices["own_block"][0].as_py(),
                            self.side,
                            slice_.ids,
                            solution,
                        )
                    )
                if not (self.is_last and self.side == "user"):
                    yield slice_, solution[:, 1:]

        outgoing = list(self._send(iter_solved_factors()))
        return pa.Table.from_batches(outgoing + results)

    def _keep(self, slices: pa.Table, inbox: pa.Table) -> pa.Table:
        if not slices.num_rows:
            return pa.table({})
        block = slices["own_block"][0].as_py()
        solved = self._solve(slices, inbox)
        return pa.Table.from_batches(
            [
                _build_message(block, self.side, slice_.ids, solution)
                for slice_, solution in solved
            ]
        )

    def _send_kept(self, slices: pa.Table, stored_factors: pa.Table) -> pa.Table:
        vectors = {
            ids[0]: solution[:, 1:]
            for ids, solution in _decode_messages(stored_factors, self.side)
        }
        return pa.Table.from_batches(
            self._send(
                (slice_, vectors[slice_.ids[0]]) for slice_ in _iter_slices(slices)
            )
        )

    def _solve(
        self, slices: pa.Table, inbox: pa.Table
    ) -> Iterator[tuple[_RatingSlice, np.ndarray]]:
        """Yield each slice and its solution, which has one row per id: the rating count followed by the vector."""
        width = sum(objective.rank for objective in self.objectives)
        fixed = concat_binary_values(inbox["vectors"], np.float64).reshape(-1, width)
        fixed_ids = concat_binary_values(
            inbox["ids"].filter(pc.equal(inbox["kind"], "vectors")), np.int64
        )
        order = np.argsort(fixed_ids)
        fixed_ids = fixed_ids[order]
        gram = sum(
            partial_gram.reshape(width, width)
            for _, partial_gram in _decode_messages(inbox, "gram")
        )
        accumulator = _SumAccumulator(_count_sums(self.objectives))
        for payload in _decode_messages(inbox, "sums"):
            accumulator.add(*payload)

        for slice_ in _iter_slices(slices):
            indices = order[fixed_ids.searchsorted(slice_.others)][slice_.column]
            solution = np.empty((len(slice_.ids), 1 + width))
            for chunk, sums in self._add_up(
                len(slice_.ids),
                slice_.row,
                fixed,
                indices,
                slice_.n_ratings,
                slice_.rating,
            ):
                hot_rows = np.flatnonzero(slice_.is_busy[chunk])
                hot_rows = hot_rows[
                    np.isin(slice_.ids[chunk][hot_rows], accumulator.ids)
                ]
                sums[hot_rows] += accumulator.sums[
                    accumulator.ids.searchsorted(slice_.ids[chunk][hot_rows])
                ]
                solution[chunk, 0], solution[chunk, 1:] = (
                    sums[:, 0],
                    solve_normal_equations(sums, self.objectives, gram)[0],
                )
            yield slice_, solution

    def _send(
        self, solved: Iterable[tuple[_RatingSlice, np.ndarray]]
    ) -> Iterator[pa.RecordBatch]:
        n_receivers = self.n_blocks[_OTHER[self.side]]
        n_destinations = n_inboxes(n_receivers) if self.to_inboxes else n_receivers
        accumulators = [
            _SumAccumulator(_count_sums(self.objectives)) for _ in range(n_receivers)
        ]
        grams = []
        for slice_, vectors in solved:
            other_is_hot = slice_.other_is_busy[slice_.column]
            is_needed = np.tile(slice_.is_busy, (n_receivers, 1))
            is_needed[
                slice_.other_block[slice_.column[~other_is_hot]],
                slice_.row[~other_is_hot],
            ] = True
            yield from _route_vectors(slice_.ids, vectors, is_needed, n_destinations)

            entries = np.flatnonzero(other_is_hot & ~slice_.is_busy[slice_.row])
            entries = entries[np.argsort(slice_.column[entries])]
            columns, group_sizes = np.unique(slice_.column[entries], return_counts=True)
            group_ids = np.repeat(np.arange(len(columns)), group_sizes)
            terms = (
                slice_.row[entries],
                slice_.n_ratings[entries],
                slice_.rating[entries],
            )
            for chunk, sums in self._add_up(len(columns), group_ids, vectors, *terms):
                other_ids = slice_.others[columns[chunk]]
                blocks = slice_.other_block[columns[chunk]]
                for block in np.unique(blocks):
                    accumulators[block].add(
                        other_ids[blocks == block], sums[blocks == block]
                    )
            if any(
                objective.implicit_alpha is not None for objective in self.objectives
            ):
                grams.append(vectors.T @ vectors)

        for block, accumulator in enumerate(accumulators):
            if len(accumulator.ids):
                yield _build_message(block, "sums", accumulator.ids, accumulator.sums)
            if grams:
                yield _build_message(block, "gram", np.zeros(1, np.int64), sum(grams))

    def _add_up(
        self,
        n_groups: int,
        group_ids: np.ndarray,
        vectors: np.ndarray,
        vector_indices: np.ndarray,
        counts: np.ndarray,
        ratings: np.ndarray,
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield normal equation sums per group, in chunks that fit the CPU cache. ``group_ids`` must be ascending."""
        chunk_starts = range(0, n_groups, _IDS_PER_STEP)
        bounds = group_ids.searchsorted([*chunk_starts, n_groups])
        vectors = np.require(vectors, requirements="CA")
        for chunk_start, begin, end in zip(chunk_starts, bounds, bounds[1:]):
            sums = np.zeros(
                (
                    min(_IDS_PER_STEP, n_groups - chunk_start),
                    _count_sums(self.objectives),
                ),
                order="F",
            )
            for offset in range(begin, end, _CELLS_PER_STEP):
                entries = slice(offset, min(offset + _CELLS_PER_STEP, end))
                run_starts = find_run_starts(group_ids[entries])
                fixed = vectors.take(vector_indices[entries], axis=0)
                terms = compute_normal_equations(
                    fixed,
                    ratings[entries],
                    run_starts,
                    self.objectives,
                    counts[entries],
                )
                rows = group_ids[entries][run_starts] - chunk_start
                sums[
                    (
                        slice(rows[0], rows[-1] + 1)
                        if rows[-1] - rows[0] < len(rows)
                        else rows
                    )
                ] += terms
            yield slice(chunk_start, chunk_start + len(sums)), sums


class _SumAccumulator:
    """Accumulates ``sums`` by id, keeping ``ids`` in ascending order."""

    def __init__(self, width: int):
        self.ids = np.zeros(0, np.int64)
        self.sums = np.zeros((0, width))

    def add(self, distinct_ids: np.ndarray, sums: np.ndarray) -> None:
        if len(new_ids := np.setdiff1d(distinct_ids, self.ids)):
            indices = self.ids.searchsorted(new_ids)
            self.ids, self.sums = np.insert(self.ids, indices, new_ids), np.insert(
                self.sums, indices, 0, axis=0
            )
        self.sums[self.ids.searchsorted(distinct_ids)] += sums


def _with_initial_factors(
    slices: DataFrame, start: Callable[[Column], Column]
) -> DataFrame:
    return slices.withColumn("start", flatten(transform("members", start))).drop(
        "members"
    )


def _iter_slices(slices: pa.Table) -> Iterator[_RatingSlice]:
    """Iterate over a block's slices by ``slice_no``, so that vector order does not depend on file order."""
    return (
        _RatingSlice(**decompress(slices["cells"][i]))
        for i in pc.sort_indices(slices["slice_no"]).to_pylist()
    )


def _route_vectors(
    ids: np.ndarray, vectors: np.ndarray, is_needed: np.ndarray, n_destinations: int
) -> Iterator[pa.RecordBatch]:
    """Emit each vector once per destination where any block needs it, grouped by reader bitmask.

    Vectors have a dedicated column, so a block gets zero-copy access to all the vectors it receives.
    """
    for block in range(n_destinations):
        lanes = is_needed[block::n_destinations]
        readers = (1 << np.arange(len(lanes))) @ lanes
        if len(indices := np.flatnonzero(readers)):
            indices = indices[np.argsort(readers[indices], kind="stable")]
            run_starts = find_run_starts(readers[indices])
            packed = (
                pack_runs(values[indices], run_starts) for values in (ids, vectors)
            )
            n_rows = len(run_starts)
            yield _build_message_batch(
                [block] * n_rows,
                readers[indices[run_starts]],
                ["vectors"] * n_rows,
                *packed,
                [b""] * n_rows,
            )


def _build_message(
    block: int, kind: str, ids: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    return _build_message_batch(
        [int(block)], [1], [kind], [ids.tobytes()], [b""], [values.tobytes()]
    )


def _build_message_batch(*values: Sequence[object]) -> pa.RecordBatch:
    columns = [
        pa.array(column, column_type)
        for column, column_type in zip(values, _MESSAGE_TYPES)
    ]
    return pa.record_batch(
        columns, [field.split()[0] for field in _MESSAGES.split(", ")]
    )


def _decode_messages(
    messages: pa.Table | pa.RecordBatch, kind: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the decoded ``ids`` and ``figures`` (one row per id) of each message of the given kind."""
    matching = messages.select(["ids", "figures"]).filter(
        pc.equal(messages["kind"], kind)
    )
    for ids, values in zip(*matching.columns):
        ids = np.frombuffer(ids.as_buffer(), np.int64)
        yield ids, np.frombuffer(values.as_buffer()).reshape(len(ids), -1)


def _messages_to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for side in _OTHER:
            for ids, values in _decode_messages(batch, side):
                columns = [
                    pa.repeat(side, len(ids)),
                    ids,
                    values[:, 0].astype(np.int64),
                    from_matrix(values[:, 1:]),
                ]
                yield pa.record_batch(columns, ["side", "id", "n_ratings", "factors"])
