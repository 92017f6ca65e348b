"""Cluster near duplicates with SimHash (Charikar, 2002): similar texts get fingerprints with a low Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from reelrank.llm.batches import slice_text_batches, encode_utf8
from reelrank.llm.corpus import normalize_documents, exclude_documents
from reelrank.llm.hamming import build_hamming_edges
from reelrank.llm.scratch import materialize_table
from reelrank.operators.components import find_connected_components
from reelrank.operators.joins import join_lookup

_SHINGLE_BATCH_SIZE = 2**15


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every document.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and each connected component is
    labelled with its smallest document id. The search is exact and runs on deduplicated fingerprints.
    Null and blank texts have fingerprint 0 and are matched like any other. Rows with a null id are
    dropped, and rows that share an id are treated as one document.
    """
    fingerprints = materialize_table(
        compute_fingerprints(
            normalize_documents(docs, id_col, text_col), shingle_words
        ),
        "fingerprints",
    )
    nodes = materialize_table(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "distinct-fingerprints",
    )
    roots = find_connected_components(
        build_hamming_edges(
            nodes.withColumnRenamed("fingerprint", "code"), max_distance
        )
    )
    components = nodes.join(roots, "node", "left").withColumn(
        "component_id", coalesce("root", "node")
    )
    return join_lookup(fingerprints, components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` component, preserving all columns."""
    components = find_near_duplicates(docs, id_col, text_col, **options)
    return exclude_documents(
        docs, components.filter(col("doc_id") != col("component_id")), id_col, text_col
    )


def compute_fingerprints(
    texts: DataFrame, shingle_words: int = 4, seed: int = 42
) -> DataFrame:
    """Map ``doc_id, text`` to ``doc_id, fingerprint``, with the SimHash stored as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, including
    duplicates. Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than
    ``shingle_words`` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive.")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            packed = b"".join(
                _compute_simhash(text, shingle_words, seed)
                for text in encode_utf8(batch["text"])
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": np.frombuffer(packed, "<i8")}
            )

    return texts.mapInArrow(fingerprint_batches, "doc_id bigint, fingerprint bigint")


def _compute_simhash(text: bytes, shingle_words: int, seed: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(seed))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(chunk)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()
