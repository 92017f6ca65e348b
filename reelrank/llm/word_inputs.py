"""Word and character n-gram features for a text classifier.

The n-grams let the classifier recognise a stem in unseen inflections and spellings.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.batches import split_words

# N-gram lengths in UTF-8 bytes, including the spaces that pad the word. Each n-gram fits in a 64-bit integer.
NGRAM_BYTE_LENGTHS = (4, 6, 8)

_WILSON_Z_SCORE = 3.5
_MAX_OCCURRENCES_PER_DOCUMENT = 3


@dataclass(frozen=True)
class EncodedTexts:
    """Dictionary-encoded texts: flat ``codes`` indexing the ``distinct`` words, and word ``counts`` per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedTexts:
        """Split on whitespace, lowercase, and strip the punctuation around each word."""
        words, counts = split_words(texts)
        encoded = words.dictionary_encode()
        normalized = pc.ascii_trim(
            pc.utf8_lower(encoded.dictionary), string.punctuation
        ).dictionary_encode()
        return cls(
            normalized.dictionary.cast(pa.string()),
            normalized.indices.take(encoded.indices).to_numpy(),
            counts,
        )

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the n-grams of the distinct words and their source word indices."""
        padded = pc.binary_join_element_wise("", self.distinct, "", " ")
        lengths = pc.binary_length(padded).to_numpy()
        word_indices = np.repeat(np.arange(len(padded), dtype=np.int32), lengths)
        remaining_bytes = np.repeat(
            np.cumsum(lengths, dtype=np.int32), lengths
        ) - np.arange(len(word_indices), dtype=np.int32)
        buffer = bytes(padded.buffers()[2] or b"") + bytes(8)
        byte_windows = np.ndarray(len(word_indices), "<u8", buffer, strides=(1,))
        for size in NGRAM_BYTE_LENGTHS:
            yield byte_windows[remaining_bytes >= size] & np.uint64(
                256**size - 1
            ), word_indices[remaining_bytes >= size]


@dataclass(frozen=True)
class ModelInputs:
    """Texts encoded as ``codes`` of words with a word or n-gram match in the vocabulary; code 0 means no match.

    ``word_rows`` maps each code to its word embedding row. ``gram_rows`` holds the n-gram embedding rows, and
    ``gram_owners`` the code that each one belongs to.
    """

    codes: np.ndarray
    counts: np.ndarray
    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_owners: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """The ``words`` and character n-grams that have an embedding, and how strongly each predicts label 1."""

    words: pa.Array
    word_evidence: np.ndarray
    grams: pa.Array
    gram_evidence: np.ndarray

    @classmethod
    def learn(
        cls, sample: EncodedTexts, labels: np.ndarray, max_size: int
    ) -> Vocabulary:
        """Select up to ``max_size`` n-grams and words each by evidence, filling spare word slots by frequency."""
        total_counts, positive_counts = _count_independent_occurrences(sample, labels)
        base_rate = positive_counts.sum() / max(total_counts.sum(), 1)
        word_evidence = _compute_evidence_scores(
            positive_counts, total_counts, base_rate
        )
        top_words = np.lexsort([-total_counts, -word_evidence])[:max_size]

        grams, gram_evidence = [], []
        for values, word_indices in sample.grams():
            encoded = pa.array(values).dictionary_encode()
            gram_counts = (
                np.bincount(encoded.indices.to_numpy(), counts[word_indices])
                for counts in (positive_counts, total_counts)
            )
            evidence = _compute_evidence_scores(*gram_counts, base_rate)
            grams.append(encoded.dictionary.to_numpy()[evidence > 0])
            gram_evidence.append(evidence[evidence > 0])
        grams = np.concatenate(grams)
        gram_evidence = np.concatenate(gram_evidence)
        top_grams = np.argsort(-gram_evidence, kind="stable")[:max_size]
        return cls(
            sample.distinct.take(top_words),
            word_evidence[top_words],
            pa.array(grams[top_grams]),
            gram_evidence[top_grams],
        )

    @classmethod
    def from_lists(
        cls,
        words: list[str],
        word_evidence: list[float],
        grams: list[int],
        gram_evidence: list[float],
    ) -> Vocabulary:
        """Restore a vocabulary whose fields were stored as plain lists."""
        return cls(
            pa.array(words, pa.string()),
            np.array(word_evidence),
            pa.array(grams, pa.uint64()),
            np.array(gram_evidence),
        )

    def inputs(self, texts: EncodedTexts) -> ModelInputs:
        """Look up each distinct word and its n-grams once. Word row 0 is reserved for out-of-vocabulary words."""
        word_rows = (
            pc.index_in(texts.distinct, value_set=self.words).fill_null(-1).to_numpy()
            + 1
        )
        gram_rows, gram_word_indices = [], []
        for values, word_indices in texts.grams():
            rows = (
                pc.index_in(pa.array(values), value_set=self.grams)
                .fill_null(-1)
                .to_numpy()
            )
            gram_rows.append(rows[rows >= 0])
            gram_word_indices.append(word_indices[rows >= 0])
        gram_rows = np.concatenate(gram_rows)
        gram_word_indices = np.concatenate(gram_word_indices)

        is_known = word_rows > 0
        is_known[gram_word_indices] = True
        codes = (np.cumsum(is_known) * is_known).astype(np.int32)
        order = np.argsort(gram_word_indices, kind="stable")
        word_rows = np.append(0, word_rows[is_known])
        return ModelInputs(
            codes[texts.codes],
            texts.counts,
            word_rows,
            gram_rows[order],
            codes[gram_word_indices[order]],
        )


def _count_independent_occurrences(
    sample: EncodedTexts, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count each word's occurrences in all documents and in those with label 1.

    Occurrences are deduplicated by their neighbouring words and capped per document. Otherwise a heavily
    duplicated document or a repeated phrase would make all of its words look predictive.
    """
    codes = sample.codes.astype(np.int64)
    n_words = len(sample.distinct)
    context_keys = (np.roll(codes, 1) * n_words + codes) * n_words + np.roll(codes, -1)
    first_indices = np.unique(context_keys, return_index=True)[1]
    doc_indices = np.repeat(np.arange(len(labels)), sample.counts)
    word_doc_keys, counts = np.unique(
        codes[first_indices] * len(labels) + doc_indices[first_indices],
        return_counts=True,
    )
    (word_indices, doc_indices), counts = np.divmod(
        word_doc_keys, max(len(labels), 1)
    ), np.minimum(counts, _MAX_OCCURRENCES_PER_DOCUMENT)
    return np.bincount(word_indices, counts, n_words), np.bincount(
        word_indices, counts * labels[doc_indices], n_words
    )


def _compute_evidence_scores(
    positives: np.ndarray, totals: np.ndarray, base_rate: float
) -> np.ndarray:
    """Score from 0 to 1 how far the Wilson lower bound on the positive rate exceeds ``base_rate``."""
    z = _WILSON_Z_SCORE
    margin = z * np.sqrt(
        positives * (totals - positives) / np.maximum(totals, 1) + z * z / 4
    )
    lower_bound = (positives + z * z / 2 - margin) / (totals + z * z)
    return np.maximum(lower_bound - base_rate, 0) / max(1 - base_rate, 1e-9)
