"""Intermediate tables for the corpus jobs, stored in the shared workspace so they survive executor loss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from reelrank.operators.joins import is_broadcastable, join_lookup
from reelrank.sources.workspace import new_workspace_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_table(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so it is computed only once.

    Its shuffle files are not needed after the write, so eager shuffle cleanup is enabled. The shuffle
    disk usage of a multi-step job is then that of its largest step rather than the sum of all steps.
    """
    spark = df.sparkSession
    path = new_workspace_path(spark, label)
    cleanup_was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
    if cleanup_was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        if cleanup_was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
    return spark.read.schema(df.schema).parquet(path)


def fits_broadcast(df: DataFrame, row_bytes: Column | int = 64) -> bool:
    """Return whether a materialized table fits within the broadcast threshold, given its size per row."""
    return is_broadcastable(df.agg(F.sum(lit(row_bytes))).first()[0] or 0, row_bytes=1)


def join_stored_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    small: bool | None = None,
) -> DataFrame:
    """Join a materialized ``lookup`` table to a large or wide ``df``.

    A small lookup is broadcast to avoid shuffling ``df``. Otherwise both sides are shuffled, with hot
    keys split. Pass ``small`` from ``fits_broadcast`` if the lookup's rows are wide or vary in size.
    """
    small = fits_broadcast(lookup) if small is None else small
    return (
        df.join(broadcast(lookup), on, how)
        if small
        else join_lookup(df, lookup, on, how)
    )
