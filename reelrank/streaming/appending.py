"""Append-only streams, with exactly-once output guaranteed by Spark's file sink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from reelrank.functions.ratings import USER_MOVIE_KEYS, is_valid_rating
from reelrank.operators.evaluation import fill_unscored
from reelrank.operators.factorization import FactorModel
from reelrank.sources.csv_files import type_rating_fields


class AppendOnlyTable:
    """An append-only Parquet table under ``path``, populated by a stream."""

    def __init__(
        self, stream_df: DataFrame, path: str, partition_by: str | None = None
    ):
        self.rows = stream_df
        self.path = path
        self.partition_by = partition_by

    def writer(self) -> DataStreamWriter:
        """Return the stream writer that appends to the table."""
        writer = self.rows.writeStream.format("parquet")
        writer = writer.options(
            path=f"{self.path}/rows", checkpointLocation=f"{self.path}/progress"
        )
        return writer.partitionBy(self.partition_by) if self.partition_by else writer

    def read(self) -> DataFrame:
        """Read the rows of all committed micro-batches."""
        return self.rows.sparkSession.read.schema(self.rows.schema).parquet(
            f"{self.path}/rows"
        )


class IngestedRatings(AppendOnlyTable):
    """Raw ratings cast to typed columns. Accepted and quarantined rows are two partitions of one atomic write."""

    def __init__(self, raw_df: DataFrame, path: str):
        typed_df = type_rating_fields(
            raw_df.withColumn(
                "as_delivered", struct(*USER_MOVIE_KEYS, "rating", "rated_at")
            )
        )
        is_valid = coalesce(is_valid_rating(), lit(False))
        validation_cols = {
            "as_delivered": when(~is_valid, col("as_delivered")),
            "status": when(is_valid, "accepted").otherwise("quarantined"),
        }
        super().__init__(
            typed_df.withColumns(validation_cols), path, partition_by="status"
        )

    def accepted(self) -> DataFrame:
        """Return the rows with both ids and a finite rating, including their ``file_name``."""
        return (
            self.read()
            .filter(col("status") == "accepted")
            .drop("as_delivered", "status")
        )

    def quarantined(self) -> DataFrame:
        """Return the rows that failed validation, with their raw string fields."""
        return (
            self.read()
            .filter(col("status") == "quarantined")
            .select("file_name", "as_delivered.*")
        )


def score_request_stream(
    requests: DataFrame, model: FactorModel, path: str
) -> AppendOnlyTable:
    """Score a stream of requests, falling back to the model's mean rating when there is no prediction."""
    scored_df = model.predict(requests.select("request_id", *USER_MOVIE_KEYS)).drop(
        "status"
    )
    return AppendOnlyTable(fill_unscored(scored_df, model.mean_rating), path)
