"""A positional inverted index with phrase and proximity search, implemented in pure Spark SQL.

The index is partitioned by document, as in a search engine: each task indexes its own documents into
one Parquet file. Building it needs no shuffle, and the postings of frequent terms are evenly distributed.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    posexplode,
    row_number,
    sequence,
    shiftright,
    split,
    struct,
    translate,
    zeroifnull,
)

from reelrank.llm.corpus import normalize_documents
from reelrank.llm.scratch import join_stored_lookup, fits_broadcast, materialize_table
from reelrank.sources.workspace import new_workspace_path

POSTINGS_SCHEMA = "term string, doc_id bigint, position int"

# Words are never empty, so the empty term is a safe end-of-document sentinel. Its position is the word count.
_END_MARKER = ""

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)

# Positions are binned by dropping this many low bits, so a position range maps to one or two join keys.
_BLOCK_BITS = 5


def extract_terms(text: Column | str) -> Column:
    """Split text into terms: runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased."""
    normalized = translate(
        text,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


@dataclass(frozen=True)
class PhraseIndex:
    """The persisted ``postings`` of every term in a corpus. Build it once and reuse it for any number of searches."""

    postings: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> PhraseIndex:
        """Write an index of the documents to a new directory, in the workspace by default.

        Null text has no terms. Rows with a null id are excluded, and rows that share an id are treated as one document.
        """
        path = path or new_workspace_path(docs.sparkSession, "postings")
        terms = posexplode(array_append(extract_terms("text"), _END_MARKER)).alias(
            "position", "term"
        )
        postings = normalize_documents(docs, id_col, text_col).select("doc_id", terms)
        # A numeric sort key lets Spark cluster each term's postings with a radix sort.
        postings.sortWithinPartitions(F.hash("term")).write.parquet(
            path, compression="zstd"
        )
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PhraseIndex:
        """Load an existing index."""
        return cls(spark.read.schema(POSTINGS_SCHEMA).parquet(path))

    @property
    def lengths(self) -> DataFrame:
        """The word count of every indexed document, as ``doc_id, n_words``."""
        end_markers = self.postings.filter(col("term") == _END_MARKER)
        return end_markers.select(
            "doc_id", col("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slack: int = 0) -> DataFrame:
        """Return ``phrase_id, doc_id, first, last, distance`` for every match of the ``phrase_id, text`` phrases.

        A match is an occurrence of the phrase's rarest term with every other term within ``slack`` positions
        of its expected position. ``distance`` is the largest such shift, so 0 is an exact match. ``first``
        and ``last`` are the zero-based outermost positions. A phrase with no terms matches nothing.
        Frequency ties resolve to the earlier term, and distance ties to the earlier position.

        Candidate start positions come from the rarest term's postings and are filtered by the second rarest.
        Postings of the more common terms are checked only for documents that pass both steps.
        """
        if slack < 0:
            raise ValueError("slack must not be negative.")
        terms = phrases.select(
            "phrase_id", posexplode(extract_terms("text")).alias("offset", "term")
        )
        can_broadcast = fits_broadcast(terms, 64 + 2 * octet_length("term"))
        terms = materialize_table(
            self._ranked_by_rarity(terms, can_broadcast), "phrase-terms"
        )

        rarest = terms.filter(col("rarity") == 1).select("term", "phrase_id", "offset")
        start = (col("position") - col("offset")).alias("start")
        starts = join_stored_lookup(
            self.postings, rarest, "term", small=can_broadcast
        ).select("phrase_id", "doc_id", start)
        second_rarest = terms.filter(col("rarity") == least(lit(2), "n_terms"))
        candidates = (
            _intersect_postings(
                starts, second_rarest, self.postings, slack, can_broadcast
            )
            .select(starts.columns)
            .distinct()
        )
        candidates = materialize_table(candidates, "phrase-starts")

        postings = join_stored_lookup(
            self.postings,
            materialize_table(candidates.select("doc_id").distinct(), "ids"),
            "doc_id",
            "left_semi",
        )
        term_hits = _intersect_postings(
            candidates, terms, postings, slack, can_broadcast
        )
        nearest = F.min(struct("shift", "position")).alias("nearest")
        nearest_hits = term_hits.groupBy(*candidates.columns, "n_terms", "offset").agg(
            nearest
        )
        matches = nearest_hits.groupBy(*candidates.columns, "n_terms").agg(
            count("*").alias("n_found"),
            F.min("nearest.position").alias("first"),
            F.max("nearest.position").alias("last"),
            F.max("nearest.shift").alias("distance"),
        )
        return matches.filter("n_found = n_terms").select(
            "phrase_id", "doc_id", "first", "last", "distance"
        )

    def _ranked_by_rarity(self, terms: DataFrame, can_broadcast: bool) -> DataFrame:
        """Rank each phrase's terms by corpus frequency, rarest first."""
        counts = self.postings.select("term")
        if can_broadcast:
            counts = counts.join(
                broadcast(terms.select("term").distinct()), "term", "left_semi"
            )
        counts = materialize_table(counts.groupBy("term").count(), "term-counts")
        phrase_window = Window.partitionBy("phrase_id")
        rarity = row_number().over(phrase_window.orderBy(zeroifnull("count"), "offset"))
        joined = join_stored_lookup(terms, counts, "term", "left", can_broadcast)
        return joined.select(
            *terms.columns,
            rarity.alias("rarity"),
            count("*").over(phrase_window).alias("n_terms"),
        )


def _intersect_postings(
    starts: DataFrame,
    terms: DataFrame,
    postings: DataFrame,
    slack: int,
    can_broadcast: bool,
) -> DataFrame:
    """Join each start to the postings of its phrase's ``terms`` within ``slack`` of their expected positions."""
    expected_pos = col("start") + col("offset")
    blocks = sequence(
        shiftright(expected_pos - slack, _BLOCK_BITS),
        shiftright(expected_pos + slack, _BLOCK_BITS),
    )
    expected = join_stored_lookup(
        starts, terms, "phrase_id", small=can_broadcast
    ).withColumn("block", explode(blocks))
    actual = join_stored_lookup(
        postings, terms.select("term").distinct(), "term", "left_semi", can_broadcast
    )
    actual = actual.withColumn("block", shiftright("position", _BLOCK_BITS))
    joined = expected.join(actual, ["doc_id", "term", "block"]).withColumn(
        "shift", F.abs(col("position") - expected_pos)
    )
    return joined.filter(col("shift") <= slack)
