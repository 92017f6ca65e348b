"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from reelrank.llm.batches import slice_text_batches
from reelrank.llm.corpus import normalize_documents
from reelrank.llm.word_memo import CachedTokenizer

# Token ids are passed between operators as little-endian uint32 values packed into one binary value.
TOKEN_ID_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class Encoder:
    """A tokenizer for Spark tasks, broadcast once per executor and parsed once per Python worker."""

    shared: Broadcast
    end_id: int
    largest_id: int

    @classmethod
    def from_file(
        cls, spark: SparkSession, tokenizer_path: str, end_id: int
    ) -> Encoder:
        """Load a vocabulary file local to the driver. The encoder appends ``end_id`` to every document."""
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        largest_id = max(
            end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        return cls(
            spark.sparkContext.broadcast({"definition": tokenizer_json}),
            end_id,
            largest_id,
        )

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the document ids, flattened tokens and document offsets for each slice of ``doc_id, text`` batches."""
        state = self.shared.value
        if "memo" not in state:
            state["memo"] = CachedTokenizer(state["definition"])
        for batch in slice_text_batches(batches):
            tokens, offsets = state["memo"].encode(batch["text"])
            yield batch["doc_id"], np.insert(
                tokens, offsets[1:], self.end_id
            ), offsets + np.arange(len(offsets))


def tokenize(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id, ids`` per document: all its token ids followed by ``end_id``, packed as ``TOKEN_ID_DTYPE``.

    No other special tokens are added, so null or empty text yields only ``end_id``. Rows with a null id
    are dropped, and rows that share an id are treated as one document.
    """
    encoder = Encoder.from_file(docs.sparkSession, tokenizer_path, end_id)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, tokens, offsets in encoder.encode(batches):
            packed = [
                ids.tobytes()
                for ids in np.split(
                    tokens.astype(TOKEN_ID_DTYPE, copy=False), offsets[1:-1]
                )
            ]
            yield pa.record_batch(
                {"doc_id": doc_ids, "ids": pa.array(packed, pa.binary())}
            )

    return normalize_documents(docs, id_col, text_col).mapInArrow(
        encode_batches, "doc_id bigint, ids binary"
    )
