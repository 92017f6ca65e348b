"""Executor-side helpers for Arrow batches of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.functions.arrays import find_run_starts

SLICE_BYTES = 4 * 2**20


def slice_by_weight(weights: np.ndarray | Sequence[int], limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding their first element, is at most ``limit``."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*find_run_starts(np.cumsum(weights) // limit), len(weights)]
        )
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``max_bytes`` in the ``text`` column."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]
            release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Python workers are reused and would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words, in order, and the word count per text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    cumulative_counts = np.concatenate([[0], np.cumsum(is_nonempty)])
    return words.filter(is_nonempty), np.diff(
        cumulative_counts[word_lists.offsets.to_numpy()]
    )


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode texts as UTF-8 bytes, whose ``split`` and ``lower`` methods are ASCII-only."""
    return texts.cast(pa.large_binary()).to_pylist()


def decode_utf8(texts: Sequence[bytes]) -> pa.StringArray:
    """Decode UTF-8 bytes into an Arrow string array. Inverse of ``encode_utf8``."""
    return pa.array(texts, pa.binary()).view(pa.string())
