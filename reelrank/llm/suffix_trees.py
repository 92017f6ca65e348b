"""Find repeated passages using a word-level suffix tree of the corpus, built as independent subtrees.

As in ERA (Mansour et al., 2011), suffixes are partitioned by variable-length prefixes: a prefix is extended
until its subtree fits in memory, and small subtrees are built together. A subtree is represented by its sorted
leaves and their longest common prefix (LCP) array, so an internal node of depth ``d`` is a range of leaves with
an LCP of at least ``d`` words. Every node of depth ``min_words`` or more represents a repeat, and its leaves are
the occurrences. The tree is truncated at a fixed depth; longer repeats are merged along its suffix links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    substring_index,
    when,
)

from reelrank.functions.arrays import concat_ranges, find_run_starts, rebatch_by_key
from reelrank.functions.hashing import hash_partition_id
from reelrank.llm.batches import decode_utf8, slice_text_batches, encode_utf8
from reelrank.llm.scratch import join_stored_lookup, fits_broadcast, materialize_table
from reelrank.llm.suffix_sieve import (
    find_repeat_candidates,
    compute_window_fingerprints,
)
from reelrank.operators.joins import join_lookup

# Approximate number of leaves in each group of subtrees that a task builds at once.
MAX_GROUP_LEAVES = 100_000

# Tree depth, in words, beyond the minimum repeat length.
EXTRA_DEPTH = 3

REPEATS_SCHEMA = (
    "doc_id bigint, start int, length int, source_id bigint, source_start int"
)

_REPEATS_COLUMNS = [field.split()[0] for field in REPEATS_SCHEMA.split(", ")]


def find_maximal_repeats(
    texts: DataFrame, min_words: int, max_group_leaves: int = MAX_GROUP_LEAVES
) -> DataFrame:
    """Return the passages in ``doc_id, text`` that also occur in a document with a smaller id, as ``REPEATS_SCHEMA``.

    The ``length`` words at ``start`` match those at ``source_start`` in document ``source_id``. Each passage
    has at least ``min_words`` words and is not contained in another returned passage. Together they cover
    exactly the windows of ``min_words`` words that occur in an earlier document. Words are compared bytewise.
    """
    if min_words < 1 or max_group_leaves < 1:
        raise ValueError("min_words and group_leaves must be positive.")
    # Force a sort-merge join: consecutive offsets compress so well that Spark would wrongly broadcast the table.
    candidates = texts.join(
        materialize_table(
            find_repeat_candidates(texts, min_words), "suffix-starts"
        ).hint("merge"),
        "doc_id",
    )

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_candidate_spans(batch, min_words)
            for batch in slice_text_batches(batches)
        )

    def build_leaf_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _build_leaves(batch, min_words)
            for batch in slice_text_batches(batches, 2**20)
        )

    def search_subtrees(group: pa.Table) -> pa.Table:
        return _find_longest_earlier_matches(group, min_words)

    def merge_match_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _merge_matches(matches.columns)
            for matches in rebatch_by_key(batches, "doc_id")
        )

    spans = candidates.mapInArrow(
        extract_spans, "doc_id bigint, start int, text string, likeness bigint"
    )
    spans = spans.hint("rebalance", "likeness").sortWithinPartitions("likeness")
    leaves = materialize_table(
        spans.mapInArrow(build_leaf_batches, f"{REPEATS_SCHEMA}, suffix string"),
        "leaves",
    )
    unmatched = leaves.filter(isnull("source_id")).select("doc_id", "start", "suffix")
    n_groups = max(math.ceil(unmatched.count() / max_group_leaves), 1)
    partitioned, skewed_prefix_matches = _partition_by_prefix(
        unmatched, min_words, max_group_leaves
    )
    groups = partitioned.select(
        *unmatched.columns, hash_partition_id(n_groups, "prefix").alias("group")
    ).groupBy("group")

    matches = groups.applyInArrow(search_subtrees, REPEATS_SCHEMA).union(
        leaves.filter(isnotnull("source_id")).drop("suffix")
    )
    if skewed_prefix_matches is not None:
        matches = matches.union(skewed_prefix_matches)
    return (
        matches.repartition("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(merge_match_batches, REPEATS_SCHEMA)
    )


def _extract_candidate_spans(batch: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Extract the space-joined words covered by each run of consecutive ``starts``. No repeat extends past its span.

    ``likeness`` is the span's minimum fingerprint (a MinHash), shared by identical spans and often by overlapping ones.
    """
    doc_ids, span_starts, texts = [], [], []
    for doc_id, text, candidate_starts in zip(
        batch["doc_id"].to_pylist(), encode_utf8(batch["text"]), batch["starts"]
    ):
        words = text.split()
        starts = candidate_starts.values.to_numpy()
        for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
            doc_ids.append(doc_id)
            span_starts.append(run[0])
            texts.append(b" ".join(words[run[0] : run[-1] + min_words]))
    fingerprints, span_indices, _ = compute_window_fingerprints(texts, min_words)
    min_hashes = np.minimum.reduceat(fingerprints, find_run_starts(span_indices)).view(
        np.int64
    )
    texts = decode_utf8(texts)
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": np.array(span_starts),
            "text": texts,
            "likeness": min_hashes,
        }
    )


def _build_leaves(spans: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Generate the suffixes of a batch of spans, truncated to the tree depth.

    Identical suffixes are deduplicated within the batch: only those of the earliest document go to the tree.
    The rest are matched to it here and emitted without their text, which is why similar spans are batched together.
    """
    spans = spans.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    joined_text = b" " + b" ".join(encode_utf8(spans["text"])) + b" "
    space_offsets = np.flatnonzero(np.frombuffer(joined_text, np.uint8) == ord(" "))
    n_words = pc.count_substring(spans["text"], " ").to_numpy() + 1
    n_suffixes = n_words - min_words + 1
    span_indices = np.repeat(np.arange(len(spans)), n_suffixes)
    offsets = concat_ranges(0, n_suffixes).astype(np.int32)
    doc_ids = spans["doc_id"].to_numpy()[span_indices]
    starts = spans["start"].to_numpy()[span_indices] + offsets
    lengths = np.minimum(n_words[span_indices] - offsets, min_words + EXTRA_DEPTH)
    word_indices = (np.cumsum(n_words) - n_words)[span_indices] + offsets
    byte_slices = map(
        slice,
        (space_offsets[word_indices] + 1).tolist(),
        space_offsets[word_indices + lengths].tolist(),
    )
    suffixes = decode_utf8([joined_text[byte_slice] for byte_slice in byte_slices])

    codes = suffixes.dictionary_encode().indices.to_numpy()
    earliest = np.unique(codes, return_index=True)[1][codes]
    is_unmatched = doc_ids[earliest] == doc_ids
    columns = [doc_ids, starts, lengths, doc_ids[earliest], starts[earliest]]
    matched = _merge_matches([values[~is_unmatched] for values in columns])
    matched = matched.append_column("suffix", pa.nulls(len(matched), pa.string()))
    null_source = [
        pa.nulls(is_unmatched.sum(), dtype) for dtype in (pa.int64(), pa.int32())
    ]
    unmatched = [
        doc_ids[is_unmatched],
        starts[is_unmatched],
        lengths[is_unmatched],
        *null_source,
        suffixes.filter(is_unmatched),
    ]
    return pa.concat_batches(
        [matched, pa.record_batch(unmatched, schema=matched.schema)]
    )


def _partition_by_prefix(
    leaves: DataFrame, min_words: int, max_group_leaves: int
) -> tuple[DataFrame, DataFrame | None]:
    """Assign each leaf the shortest ``prefix`` shared by at most ``max_group_leaves`` leaves.

    A skewed prefix that still exceeds the limit at ``min_words`` words is itself a repeat and needs no subtree.
    Matches for its leaves are returned as the second value, which is None if there is no such prefix.
    """
    leaves = leaves.withColumns({"prefix": lit(""), "is_crowded": lit(True)})
    for n_words in range(1, min_words + 1):
        next_prefix = when(
            col("is_crowded"), substring_index("suffix", " ", n_words)
        ).otherwise(col("prefix"))
        leaves = leaves.withColumn("prefix", next_prefix)
        skewed_prefixes = (
            leaves.filter("is_crowded")
            .groupBy("prefix")
            .agg((count("*") > max_group_leaves).alias("is_crowded"))
        )
        skewed_prefixes = materialize_table(
            skewed_prefixes.filter("is_crowded"), "crowded-prefixes"
        )
        if skewed_prefixes.isEmpty():
            return leaves, None
        can_broadcast = fits_broadcast(skewed_prefixes, 64 + octet_length("prefix"))
        leaves = join_stored_lookup(
            leaves.drop("is_crowded"), skewed_prefixes, "prefix", "left", can_broadcast
        )

    skewed_leaves = leaves.filter("is_crowded").select("prefix", "doc_id", "start")
    sources = skewed_leaves.groupBy("prefix").agg(
        F.min(struct("doc_id", "start")).alias("source")
    )
    matches = join_lookup(skewed_leaves, sources, "prefix").filter(
        col("doc_id") > col("source.doc_id")
    )
    matches = matches.select(
        "doc_id", "start", lit(min_words), "source.doc_id", "source.start"
    ).toDF(*_REPEATS_COLUMNS)
    return leaves.filter(isnull("is_crowded")), matches


def _find_longest_earlier_matches(group: pa.Table, min_words: int) -> pa.Table:
    """Build a group's subtrees and find each leaf's longest prefix match in an earlier document."""
    group = group.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    doc_ids = group["doc_id"].to_numpy()
    starts = group["start"].to_numpy()
    order, lcp = _sort_leaves_with_lcp(
        group["suffix"].combine_chunks(), min_words + EXTRA_DEPTH
    )

    lengths = np.zeros(len(order), np.int32)
    sources = order.copy()
    for depth in range(min_words, min_words + EXTRA_DEPTH + 1):
        is_node_start = lcp < depth
        earliest = np.minimum.reduceat(order, np.flatnonzero(is_node_start))[
            np.cumsum(is_node_start) - 1
        ]
        is_duplicate = doc_ids[earliest] < doc_ids[order]
        lengths[is_duplicate], sources[is_duplicate] = depth, earliest[is_duplicate]

    duplicates = order[lengths > 0]
    sources = sources[lengths > 0]
    lengths = lengths[lengths > 0]
    return pa.table(
        [
            doc_ids[duplicates],
            starts[duplicates],
            lengths,
            doc_ids[sources],
            starts[sources],
        ],
        _REPEATS_COLUMNS,
    )


def _sort_leaves_with_lcp(
    suffixes: pa.Array, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the leaves and each leaf's LCP with its predecessor, in words."""
    encoded = suffixes.dictionary_encode()
    words = pc.split_pattern(encoded.dictionary, " ")
    n_words = pc.list_value_length(words).to_numpy()
    word_ids = np.full((len(n_words), depth + 1), -1, np.int32)
    word_ids.ravel()[concat_ranges(np.arange(len(n_words)) * (depth + 1), n_words)] = (
        words.flatten().dictionary_encode().indices
    )

    suffix_codes = encoded.indices.to_numpy()
    suffix_ranks = np.argsort(
        np.argsort(word_ids.view(f"S{word_ids.strides[0]}").ravel())
    )
    order = np.argsort(suffix_ranks[suffix_codes])
    word_ids = word_ids[suffix_codes[order]]
    return order, np.append(
        0, ((word_ids[1:] != word_ids[:-1]) | (word_ids[1:] < 0)).argmax(axis=1)
    )


def _merge_matches(matches: Sequence[np.ndarray | pa.ChunkedArray]) -> pa.RecordBatch:
    """Merge matches that are aligned and contiguous in both documents, and drop repeats contained in another."""
    order = np.lexsort([matches[1], matches[0]])
    doc_ids, starts, lengths, source_ids, source_starts = (
        np.asarray(column)[order] for column in matches
    )
    same_documents = (doc_ids[1:] == doc_ids[:-1]) & (source_ids[1:] == source_ids[:-1])
    extends_previous = (
        same_documents
        & (np.diff(starts) == np.diff(source_starts))
        & (np.diff(starts) <= lengths[:-1])
    )
    run_starts = np.flatnonzero(np.append(True, ~extends_previous)[: len(order)])
    ends = np.maximum.reduceat(starts + lengths, run_starts)

    doc_end_keys = (np.unique(doc_ids[run_starts], return_inverse=True)[1] << 32) + ends
    maximal_indices = find_run_starts(np.maximum.accumulate(doc_end_keys))
    run_starts = run_starts[maximal_indices]
    ends = ends[maximal_indices]
    columns = [
        doc_ids[run_starts],
        starts[run_starts],
        ends - starts[run_starts],
        source_ids[run_starts],
        source_starts[run_starts],
    ]
    return pa.record_batch(columns, names=_REPEATS_COLUMNS)
