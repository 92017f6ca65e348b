"""Cache token ids per distinct word to produce a tokenizer's exact output several times faster."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from reelrank.llm.batches import slice_by_weight, split_words

# A Python worker stops caching new words once the words and their token ids reach this size.
MEMO_BYTES = 96 * 2**20

_IDS = pa.list_(pa.uint32())
_BYTES_PER_CALL = 2**12

# Plain words are Latin letters with optional trailing punctuation. Normalizing them only requires lowercasing.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = ".,;:!?"

_SPACING_PROBE = " It's  one\ttext,\r\nin 2 lines\x0b\u0301and\x0cΟΔΟΣ more . "


class CachedTokenizer:
    """A tokenizer with a per-word cache. Tokenizers that preserve whitespace encode whole texts, with no speedup."""

    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _IDS)

        probe = pa.array([_SPACING_PROBE])
        self._by_word = (
            self._encode_each(probe).flatten()
            == self._encode_each(split_words(probe)[0]).flatten()
        )
        self._plain = _PlainWordEncoder(self._tokenizer)
        self._has_plain_words = self._plain.is_possible and all(
            self._plain.encode(words) == self._encode_each(words)
            for words in _PlainWordEncoder.probes()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, and each text's start offset followed by the final end offset."""
        if not self._by_word:
            ids = self._encode_each(texts)
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()
        words, counts = split_words(texts)
        encoded = words.dictionary_encode()
        ids = self._remembered(encoded.dictionary.cast(pa.string())).take(
            encoded.indices
        )
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.append(0, np.cumsum(counts))],
        )

    def _remembered(self, distinct_words: pa.Array) -> pa.ListArray:
        # Look up the cached words in the batch, not the reverse, to build the hash table on the smaller side.
        batch_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )

        misses = np.flatnonzero(cache_indices < 0)
        is_plain = (
            self._plain.accepts(distinct_words.take(misses)) & self._has_plain_words
        )
        plain_misses = misses[is_plain]
        other_misses = misses[~is_plain]
        cache_indices[np.append(plain_misses, other_misses)] = len(
            self._words
        ) + np.arange(len(misses))
        plain_misses = distinct_words.take(plain_misses)
        other_misses = distinct_words.take(other_misses)
        ids = pa.concat_arrays(
            [
                self._ids,
                self._plain.encode(plain_misses),
                self._encode_each(other_misses),
            ]
        )
        if (
            self._words.nbytes + plain_misses.nbytes + other_misses.nbytes + ids.nbytes
            <= MEMO_BYTES
        ):
            self._words, self._ids = (
                pa.concat_arrays([self._words, plain_misses, other_misses]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], _IDS)]
        for batch_slice in slice_by_weight(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            )
            chunks.append(pa.array([encoding.ids for encoding in encodings], _IDS))
        return pa.concat_arrays(chunks)


class _PlainWordEncoder:
    """Fast path that joins plain words into one string and passes it directly to a lowercasing tokenizer's model.

    Normalization and pre-tokenization take three quarters of the library's runtime, and plain words need neither.
    The model's end-of-word tokens mark the word boundaries in the resulting ids.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._bare = Tokenizer(tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._bare.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab() if suffix else {}
        self._word_ends = [
            token_id for token, token_id in vocabulary.items() if token.endswith(suffix)
        ]
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self.is_possible = bool(suffix) and not any(
            re.fullmatch(f"[{_LETTERS}{_MARKS}]+", token) for token in added_tokens
        )

    @staticmethod
    def probes() -> list[pa.Array]:
        """Return words covering every accepted character, to validate the fast path against the full tokenizer."""
        letters = re.findall(f"[{_LETTERS}]", "".join(map(chr, range(256))))
        return [
            pa.array([f"{letter}Word{letter}{marks}" for letter in letters])
            for marks in ("", _MARKS, *_MARKS)
        ]

    def accepts(self, words: pa.Array) -> np.ndarray:
        return pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_MARKS}]*$").to_numpy(
            zero_copy_only=False
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        pretokenized = pc.replace_substring_regex(
            pc.utf8_lower(words), f"[{_MARKS}]+", r" \0"
        )
        batch_slices = slice_by_weight(
            pc.binary_length(pretokenized).to_numpy(), _BYTES_PER_CALL
        )
        encodings = (
            self._bare.encode_batch_fast(
                [" ".join(pretokenized[batch_slice].to_pylist())]
            )[0]
            for batch_slice in batch_slices
        )
        ids = pa.array((encoding.ids for encoding in encodings), _IDS).flatten()
        offsets = np.append(
            0, np.flatnonzero(np.isin(ids.to_numpy(), self._word_ends)) + 1
        )
        n_pretokens = pc.count_substring(pretokenized, " ").to_numpy() + 1
        return pa.ListArray.from_arrays(
            offsets.take(np.append(0, np.cumsum(n_pretokens)), mode="clip"), ids
        )
