"""Prefilter suffixes by fingerprint before building the corpus's suffix tree.

A suffix with a unique prefix attaches to a shallow node and cannot start a long repeat. This holds for most
suffixes and can be detected with a few bytes of fingerprint each, whereas inserting a suffix into a tree
requires shuffling its words. The filter only selects candidates: it has no false negatives, and its few
false positives are eliminated when the suffix trees compare the actual words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from reelrank.functions.arrays import concat_ranges, find_run_starts
from reelrank.llm.batches import slice_text_batches, encode_utf8

# Approximate bytes of input text per fingerprint bucket.
BUCKET_BYTES = 6 * 2**20

_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u4"), ("start", "<i4"), ("doc_id", "<i8"), ("is_repeated", "?")]
)
_PACKED_SCHEMA = "bucket bigint, entries binary"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_repeat_candidates(
    texts: DataFrame, min_words: int, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``doc_id, starts``: sorted candidate word offsets, including every repeated ``min_words``-word window."""
    n_buckets = math.ceil(
        (texts.agg(F.sum(octet_length("text"))).first()[0] or 1) / bucket_bytes
    )

    def bucket_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _bucket_suffix_entries(batch, min_words, n_buckets)
            for batch in slice_text_batches(batches)
        )

    # Sort for determinism, so that a retried task produces the same batch slices and entries.
    entries = texts.sortWithinPartitions("doc_id").mapInArrow(
        bucket_suffixes, _PACKED_SCHEMA
    )
    candidates = entries.groupBy("bucket").applyInArrow(
        lambda bucket: _find_repeated_entries(bucket, n_buckets), _PACKED_SCHEMA
    )
    return candidates.groupBy("bucket").applyInArrow(
        _group_starts_by_document, "doc_id bigint, starts array<int>"
    )


def _bucket_suffix_entries(
    batch: pa.RecordBatch, min_words: int, n_buckets: int
) -> pa.RecordBatch:
    """Fingerprint the suffixes of a batch of documents and return one packed array of entries per bucket.

    Only one occurrence of each fingerprint in the batch is bucketed by fingerprint. The rest are known
    duplicates and are bucketed by document id, so a passage found in every document does not cause skew.
    """
    fingerprints, text_indices, starts = compute_window_fingerprints(
        encode_utf8(batch["text"]), min_words
    )
    doc_ids = batch["doc_id"].to_numpy()[text_indices]
    previous_indices, duplicate_indices = _find_duplicate_indices(fingerprints)
    fingerprints[duplicate_indices] = _hash_doc_ids(doc_ids[duplicate_indices])

    entries = np.zeros(len(starts), _ENTRY_DTYPE)
    entries["fingerprint"], entries["start"], entries["doc_id"] = (
        fingerprints.astype(np.uint32),
        starts,
        doc_ids,
    )
    entries["is_repeated"][previous_indices] = entries["is_repeated"][
        duplicate_indices
    ] = True
    return _pack_entries(entries, fingerprints, n_buckets)


def compute_window_fingerprints(
    texts: list[bytes], min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fingerprint, text index and start offset of every sliding window of ``min_words`` words."""
    hashes_per_text = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
        for text in texts
    ]
    n_words = np.array([len(word_hashes) for word_hashes in hashes_per_text])
    word_hashes = np.concatenate([*hashes_per_text, np.zeros(min_words, np.uint64)])
    fingerprints = np.zeros(n_words.sum(), np.uint64)
    for offset in range(min_words):
        fingerprints += word_hashes[offset : offset + len(fingerprints)]
        fingerprints *= _HASH_MULTIPLIER

    n_windows = np.maximum(n_words - min_words + 1, 0)
    valid_indices = concat_ranges(np.cumsum(n_words) - n_words, n_windows)
    return (
        fingerprints[valid_indices],
        np.repeat(np.arange(len(texts)), n_windows),
        concat_ranges(0, n_windows),
    )


def _find_repeated_entries(bucket: pa.Table, n_buckets: int) -> pa.Table:
    """Return a bucket's repeated entries, rebucketed by document id."""
    entries = _unpack_entries(bucket)
    is_candidate = entries["is_repeated"].copy()
    is_candidate[
        np.concatenate(_find_duplicate_indices(entries["fingerprint"].copy()))
    ] = True
    entries = entries[is_candidate]
    entries["fingerprint"] = entries["is_repeated"] = 0
    return pa.table(_pack_entries(entries, _hash_doc_ids(entries["doc_id"]), n_buckets))


def _group_starts_by_document(bucket: pa.Table) -> pa.Table:
    entries = _unpack_entries(bucket)
    doc_ids, doc_indices, counts = np.unique(
        entries["doc_id"], return_inverse=True, return_counts=True
    )
    starts = np.sort(doc_indices << 32 | entries["start"]).astype(np.int32)
    return pa.table(
        {
            "doc_id": doc_ids,
            "starts": pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)), starts),
        }
    )


def _find_duplicate_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicated values: all but the last of each, and all but the first (tie order is arbitrary)."""
    order = np.argsort(values)
    is_duplicate = np.diff(values[order]) == 0
    return order[:-1][is_duplicate], order[1:][is_duplicate]


def _hash_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
    return doc_ids.astype(np.uint64) * _HASH_MULTIPLIER


def _pack_entries(
    entries: np.ndarray, hashes: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Serialize entries into one row per hash bucket, split into byte planes so that ids and offsets compress well."""
    buckets = ((hashes >> 32) % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    bucket_starts = find_run_starts(buckets[order])
    compressor = zstandard.ZstdCompressor(level=1)
    rows = entries.view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize).take(order, axis=0)
    packed = pa.array(
        [
            compressor.compress(chunk.T.tobytes())
            for chunk in np.split(rows, bucket_starts)[1:]
        ],
        pa.binary(),
    )
    return pa.record_batch(
        {"bucket": buckets[order[bucket_starts]].astype(np.int64), "entries": packed}
    )


def _unpack_entries(bucket: pa.Table) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    planes = (
        np.frombuffer(decompressor.decompress(packed.as_py()), np.uint8)
        for packed in bucket["entries"]
    )
    return np.frombuffer(
        b"".join(
            chunk.reshape(_ENTRY_DTYPE.itemsize, -1).T.tobytes() for chunk in planes
        ),
        _ENTRY_DTYPE,
    )
