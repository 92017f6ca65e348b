"""Find training documents that overlap with a benchmark, so that a model is not evaluated on its training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    when,
    zeroifnull,
)

from reelrank.llm.corpus import exclude_documents
from reelrank.llm.phrase_index import PhraseIndex, extract_terms
from reelrank.llm.scratch import materialize_table
from reelrank.operators.joins import join_lookup


def extract_item_ngrams(
    items: DataFrame, window_words: int, id_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """Return ``item, text`` with each item's distinct n-grams of ``window_words`` words.

    A shorter item yields a single n-gram, and an item with no words yields none. ``item`` is the id cast to
    a string, or the empty string for a null id. Rows that share an id are treated as one item.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive.")
    item_id = coalesce(col(id_col).cast("string"), lit(""))
    tokenized = items.select(
        item_id.alias("item"),
        extract_terms(col(text_col).cast("string")).alias("words"),
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    ngrams = tokenized.filter(size("words") > 0).withColumn("start", explode(starts))
    return ngrams.select(
        "item", array_join(F.slice("words", "start", window_words), " ").alias("text")
    ).distinct()


def detect_contamination(
    index: PhraseIndex, items: DataFrame, window_words: int = 10, slack: int = 0
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, items, near_items, contaminated`` for every indexed document.

    The ``items`` input has columns ``item_id, text``. ``n_hit`` counts the words covered by an exact match of an
    n-gram from ``extract_item_ngrams``, and any such match marks the document as contaminated. The ``items``
    column lists the ids of the items with an exact match, as sorted strings. ``near_items`` lists those with
    only approximate matches, where words are displaced by up to ``slack`` positions.
    """
    ngrams = extract_item_ngrams(items, window_words)
    phrases = (
        ngrams.select("text")
        .distinct()
        .withColumn("phrase_id", monotonically_increasing_id())
    )
    phrases = materialize_table(phrases, "windows")
    matches = materialize_table(index.search(phrases, slack), "window-matches")

    phrase_items = join_lookup(ngrams, phrases, "text").select("item", "phrase_id")
    best_matches = matches.groupBy("doc_id", "phrase_id").agg(
        (F.min("distance") == 0).alias("is_exact")
    )
    matched_items = join_lookup(best_matches, phrase_items, "phrase_id").groupBy(
        "doc_id"
    )
    matched_items = matched_items.agg(
        collect_set(when(col("is_exact"), col("item"))).alias("exact"),
        collect_set("item").alias("close"),
    )
    match_summary = matched_items.join(
        _count_covered_words(matches.filter(col("distance") == 0)), "doc_id", "left"
    )
    return index.lengths.join(match_summary, "doc_id", "left").select(
        "doc_id",
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        sort_array(coalesce("exact", array())).alias("items"),
        sort_array(coalesce(array_except("close", "exact"), array())).alias(
            "near_items"
        ),
        isnotnull("n_hit").alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_words: int = 10,
) -> DataFrame:
    """Drop documents that contain an n-gram from any benchmark item, preserving all columns."""
    report = detect_contamination(
        PhraseIndex.build(docs, None, id_col, text_col), items, window_words
    )
    return exclude_documents(docs, report.filter("contaminated"), id_col, text_col)


def _count_covered_words(matches: DataFrame) -> DataFrame:
    """Return ``doc_id, n_hit``, counting the words in the union of each document's match spans."""
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("first", "last")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_words = col("last") - greatest(
        col("first") - 1, F.max("last").over(preceding_window)
    )
    coverage_increments = matches.select(
        "doc_id", greatest(n_new_words, lit(0)).alias("added")
    )
    return coverage_increments.groupBy("doc_id").agg(F.sum("added").alias("n_hit"))
