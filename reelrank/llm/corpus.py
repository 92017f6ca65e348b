"""Read corpus tables and normalize documents to the input schema shared by all operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    row_number,
    struct,
    translate,
)

from reelrank.llm.scratch import join_stored_lookup, fits_broadcast, materialize_table


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` without enforcing a schema, so that extra columns pass through."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id, text`` with one row per id and no nulls.

    Ids are integers. Rows with a null id are dropped, and null text becomes an empty string. Rows are
    deduplicated by id, keeping the one with the greatest text in byte order.
    """
    return normalize_documents_with_rows(
        docs.select(id_col, text_col), id_col, text_col
    ).select("doc_id", "text")


def normalize_documents_with_rows(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Like ``normalize_documents``, but keep the original columns in a ``row`` struct to avoid name collisions."""
    normalized = docs.select(
        col(id_col).cast("long").alias("doc_id"),
        coalesce(col(text_col).cast("string"), lit("")).alias("text"),
        struct("*").alias("row"),
    ).filter(isnotnull("doc_id"))
    duplicate_ids = (
        normalized.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    if duplicate_ids.count() == 0:
        return normalized

    duplicate_ids = materialize_table(duplicate_ids, "repeated-ids")
    can_broadcast = fits_broadcast(duplicate_ids)
    dedup_window = Window.partitionBy("doc_id").orderBy(
        desc("text"), col("row").cast("string")
    )
    ranked = join_stored_lookup(
        normalized, duplicate_ids, "doc_id", "left_semi", can_broadcast
    ).withColumn("place", row_number().over(dedup_window))
    deduplicated = materialize_table(
        ranked.filter(col("place") == 1).drop("place"), "chosen-rows"
    )
    return join_stored_lookup(
        normalized, duplicate_ids, "doc_id", "left_anti", can_broadcast
    ).union(deduplicated)


def exclude_documents(
    docs: DataFrame,
    excluded_ids: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the documents whose id is not in ``excluded_ids.doc_id``, deduplicated by id and with all columns."""
    excluded_ids = materialize_table(excluded_ids.select("doc_id"), "dropped-ids")
    return join_stored_lookup(
        normalize_documents_with_rows(docs, id_col, text_col),
        excluded_ids,
        "doc_id",
        "left_anti",
    ).select("row.*")
