"""Exact deduplication of document text in pure Spark SQL.

Documents are grouped by a 128-bit hash, so the first pass shuffles only ids and hashes. Texts that
share a hash are then compared byte by byte, so a hash collision never merges distinct texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    sha2,
    substring,
    when,
)

from reelrank.llm.corpus import ascii_lower, normalize_documents, exclude_documents
from reelrank.llm.scratch import join_stored_lookup, materialize_table
from reelrank.operators.joins import join_lookup

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    keep: str = "smallest",
    ignore_case: bool = False,
    hash_bits: int = 128,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every document.

    In each duplicate group, the document with the ``smallest`` or ``largest`` id is kept. ``ignore_case``
    lowercases ASCII letters first. The grouping hash is the first ``hash_bits`` bits of the SHA-256; fewer
    bits give the same result but require more comparisons. Null and empty texts are equal. Rows with a
    null id are dropped, and rows that share an id are treated as one document.
    """
    if keep not in _KEEP_AGGREGATES:
        raise ValueError(f"keep must be one of {sorted(_KEEP_AGGREGATES)}.")
    keep_id_agg = _KEEP_AGGREGATES[keep]("doc_id")
    texts = normalize_documents(docs, id_col, text_col)
    content = (ascii_lower("text") if ignore_case else col("text")).alias("content")

    digests = materialize_table(
        texts.select("doc_id", sha2(content, 256).alias("text_sha256")), "digests"
    )
    hashed = digests.select(
        "doc_id", substring("text_sha256", 1, hash_bits // 4).alias("hash")
    )
    duplicate_hashes = (
        hashed.groupBy("hash")
        .agg(keep_id_agg.alias("leader"), count("*").alias("size"))
        .filter(col("size") > 1)
    )
    candidates = materialize_table(
        join_lookup(hashed, duplicate_hashes, "hash").select("doc_id", "leader"),
        "suspects",
    )

    candidate_texts = materialize_table(
        join_stored_lookup(texts, candidates, "doc_id").select(
            "doc_id", "leader", content
        ),
        "suspect-texts",
    )
    resolved = materialize_table(_resolve_hash_collisions(candidate_texts), "compared")
    groups = resolved.groupBy("leader", "variant").agg(
        keep_id_agg.alias("keep_id"), count("*").alias("group_size")
    )
    group_assignments = join_lookup(resolved, groups, ["leader", "variant"])

    keep_id = coalesce("keep_id", "doc_id")
    return digests.join(group_assignments, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, preserving all columns."""
    return exclude_documents(
        docs,
        find_exact_duplicates(docs, id_col, text_col, **options).filter(~col("kept")),
        id_col,
        text_col,
    )


def _resolve_hash_collisions(candidate_texts: DataFrame) -> DataFrame:
    """Compare each text with its hash group's representative and return ``doc_id, leader, variant``.

    ``variant`` is empty for an exact match and contains the text for a hash collision.
    """
    representatives = candidate_texts.filter(col("doc_id") == col("leader")).select(
        "leader", col("content").alias("original")
    )
    variant = when(col("content") == col("original"), "").otherwise(
        concat(lit(":"), "content")
    )
    return join_lookup(candidate_texts, representatives, "leader").select(
        "doc_id", "leader", variant.alias("variant")
    )
