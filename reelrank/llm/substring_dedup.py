"""Exact substring deduplication: remove long passages that already occur in an earlier document."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_list

from reelrank.llm.batches import decode_utf8, slice_text_batches, encode_utf8
from reelrank.llm.corpus import normalize_documents
from reelrank.llm.scratch import materialize_table
from reelrank.llm.suffix_trees import MAX_GROUP_LEAVES, find_maximal_repeats

_WORD_AND_SPACING = re.compile(rb"\s*\S+\s*")


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    min_words: int = 13,
    max_group_leaves: int = MAX_GROUP_LEAVES,
) -> DataFrame:
    """Return ``doc_id, text, n_words, n_removed`` per document, with the ``find_maximal_repeats`` spans removed.

    Text is split on ASCII whitespace. A word is removed if it is in a sequence of ``min_words`` words that
    also occurs in the original text of a document with a smaller id. Repeats within one document are kept,
    and retained words keep their trailing whitespace. Null text is treated as empty, rows with a null id
    are dropped, and rows that share an id are treated as one document.
    """
    texts = normalize_documents(docs, id_col, text_col)
    repeats = find_maximal_repeats(texts, min_words, max_group_leaves)
    spans = materialize_table(
        repeats.groupBy("doc_id").agg(
            collect_list(array("start", "length")).alias("spans")
        ),
        "spans",
    )
    texts_with_spans = texts.join(spans.hint("merge"), "doc_id", "left")
    return texts_with_spans.mapInArrow(
        _remove_spans_from_batches,
        "doc_id bigint, text string, n_words bigint, n_removed bigint",
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        texts, n_words, n_removed = zip(
            *map(_remove_spans, encode_utf8(batch["text"]), batch["spans"].to_pylist())
        )
        texts = decode_utf8(texts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": texts,
                "n_words": n_words,
                "n_removed": n_removed,
            }
        )


def _remove_spans(text: bytes, spans: list[list[int]] | None) -> tuple[bytes, int, int]:
    if spans is None:
        return text, len(text.split()), 0
    words = _WORD_AND_SPACING.findall(text)
    for start, length in spans:
        words[start : start + length] = [b""] * length
    return b"".join(words), len(words), words.count(b"")
