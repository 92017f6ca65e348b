import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from reelrank.llm.bin_packing import best_fit_decreasing, lower_bound
from reelrank.llm.packing import split_into_pieces, pack
from reelrank.llm.queries import get_default_tokenizer_path
from reelrank.llm.tokenization import TOKEN_ID_DTYPE, tokenize
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_text,
    table,
    make_dirty_df,
)


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    def count_next_fit_bins(permutation: tuple[int, ...]) -> int:
        n_bins, remaining = 0, 0
        for length in permutation:
            n_bins, remaining = (
                (n_bins, remaining - length)
                if length <= remaining
                else (n_bins + 1, capacity - length)
            )
        return n_bins

    return min(map(count_next_fit_bins, itertools.permutations(lengths)))


def validate_and_group_sequences(pieces: list, capacity: int) -> dict[int, list]:
    """Group pieces by sequence in offset order, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    return sequences


@pytest.mark.parametrize("capacity", [1, 2, 9, 10, 31])
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(capacity):
    rng = random.Random(capacity)
    for _ in range(60):
        lengths = np.array([rng.randint(1, capacity) for _ in range(6)])
        bins = best_fit_decreasing(lengths, capacity)
        assert np.bincount(bins, lengths).max() <= capacity
        optimum = optimal_bin_count(lengths.tolist(), capacity)
        assert (
            lengths.sum() / capacity
            <= lower_bound(lengths, capacity)
            <= optimum
            <= bins.max() + 1
        )


def test_lower_bound_accounts_for_unusable_capacity():
    assert lower_bound(np.full(30, 51), 100) == 30
    assert lower_bound(np.full(30, 34), 100) == 15
    assert lower_bound(np.array([70] * 10 + [40] * 10), 100) == 15


def test_packed_sequences_contain_every_token_exactly_once(spark):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a " * 63,
                "a " * 64,
                *(random_text(seed, seed) for seed in range(60)),
            ]
        )
    )
    packing = pack(
        split_into_pieces(
            tokenize(make_dirty_df(spark, rows), get_default_tokenizer_path(), 1), 64
        ),
        64,
        partition_pieces=40,
    )
    pieces = sorted(
        packing.pieces.collect(), key=lambda piece: (piece.doc_id, piece.piece)
    )
    actual = [
        (
            piece.doc_id,
            piece.piece,
            piece.start,
            np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist(),
        )
        for piece in pieces
    ]
    assert actual == [
        (doc_id, start // 64, start, token_ids[start : start + 64])
        for doc_id, token_ids in plain.encode_texts(
            dict(rows), get_default_tokenizer_path(), 1
        ).items()
        for start in range(0, len(token_ids), 64)
    ]
    assert collect_by_id(
        packing.sequences().select("sequence_id", "doc_ids", "ids")
    ) == {
        sequence_id: (
            [piece.doc_id for piece in sequence_pieces],
            b"".join(piece.ids for piece in sequence_pieces),
        )
        for sequence_id, sequence_pieces in validate_and_group_sequences(
            pieces, 64
        ).items()
    }


def test_cross_partition_exchanges_reduce_sequence_count(spark):
    rng = random.Random(3)
    rows = [(doc_id, 0, rng.randint(20, 55), -1) for doc_id in range(2000)]
    pieces = table(spark, rows, "doc_id bigint, piece int, length bigint, offset int")
    baseline, with_exchanges = (
        pack(pieces, 100, partition_pieces=100, max_exchanges=count) for count in (0, 3)
    )
    packed_pieces = with_exchanges.pieces.collect()
    assert sorted(piece.doc_id for piece in packed_pieces) == list(range(2000))
    assert len(validate_and_group_sequences(packed_pieces, 100)) < len(
        validate_and_group_sequences(baseline.pieces.collect(), 100)
    )
    certificates = with_exchanges.certificates.collect()
    assert all(row.lower_bound <= row.n_sequences for row in certificates)
    assert max(row.exchange for row in certificates) > 0
