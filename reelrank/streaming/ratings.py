"""Tables maintained from a stream of ratings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, lit, trunc, when
from pyspark.sql.streaming import DataStreamWriter

from reelrank.functions.scores import squared_error
from reelrank.functions.times import timestamp_literal, utc_date
from reelrank.operators.factorization import FactorModel
from reelrank.operators.popularity import (
    DEFAULT_TOP_K,
    DEFAULT_MIN_SUPPORT,
    compute_movie_stats,
    get_top_with_titles,
)
from reelrank.operators.ratings import filter_valid_ratings
from reelrank.sources.workspace import materialize
from reelrank.stores.merged import CurrentRatings
from reelrank.stores.versioned import VersionedTable
from reelrank.streaming.feeds import for_each_batch


def upsert_ratings_stream(
    ratings: DataFrame, current_ratings: CurrentRatings
) -> DataStreamWriter:
    """Upsert each batch into the current ratings, keeping the latest rating regardless of arrival order."""
    return for_each_batch(
        ratings,
        current_ratings.path,
        lambda batch_df, _: current_ratings.merge(batch_df),
    )


class MostRatedList(VersionedTable):
    """The most rated movies with their titles, published as a full snapshot after every batch."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            "rank_no int, movie_id bigint, title string, n_ratings bigint, avg_rating double",
        )

    def follow(
        self,
        ratings: DataFrame,
        movies: DataFrame,
        more_than: int = DEFAULT_MIN_SUPPORT,
        k: int = DEFAULT_TOP_K,
    ) -> DataStreamWriter:
        """Keep a running count and mean per movie in Spark's state store.

        Counts only increase, so the new top k can be computed from the previous top k and the batch's updated movies.
        """

        def publish_top_k(updated_stats: DataFrame, batch_id: int) -> None:
            updated_stats = materialize(
                updated_stats.filter(col("n_ratings") > more_than)
            )
            unchanged_stats = (
                self.read()
                .select(*updated_stats.columns)
                .join(updated_stats, "movie_id", "left_anti")
            )
            self.upsert(
                get_top_with_titles(
                    unchanged_stats.union(updated_stats),
                    movies,
                    [desc("n_ratings"), "movie_id"],
                    k,
                ),
                batch_id,
            )

        return for_each_batch(compute_movie_stats(ratings), self.path, publish_top_k)


class MonthlyErrorMetrics(VersionedTable):
    """A frozen model's coverage and error per UTC month, stored as running sums."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            "month_start date, n_rows bigint, n_scored bigint, model double, baseline double",
        )

    def follow(
        self, ratings: DataFrame, model: FactorModel, since: datetime
    ) -> DataStreamWriter:
        """Score the ratings made at or after ``since`` and update the monthly sums."""
        baseline_prediction = when(
            isnotnull("prediction"), lit(model.mean_rating).cast("double")
        )
        metric_cols = {
            "n_rows": lit(1),
            "n_scored": isnotnull("prediction").cast("int"),
            "model": squared_error(col("prediction")),
            "baseline": squared_error(baseline_prediction),
        }

        def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
            df = model.predict(batch_df, is_stored=True)
            df = df.withColumns(
                {"month_start": trunc(utc_date("rated_at"), "month"), **metric_cols}
            )
            df = df.select("month_start", *metric_cols).unionByName(
                self.read().drop("version")
            )
            self.upsert(
                df.groupBy("month_start").agg(
                    *(F.sum(name).alias(name) for name in metric_cols)
                ),
                batch_id,
            )

        return for_each_batch(
            filter_valid_ratings(ratings).filter(
                col("rated_at") >= timestamp_literal(since)
            ),
            self.path,
            update_metrics,
        )

    def report(self) -> DataFrame:
        """Return monthly total and scored row counts, with the model and mean-baseline RMSE over the scored rows."""
        rmse_exprs = (
            "sqrt(model / n_scored) AS rmse",
            "sqrt(baseline / n_scored) AS baseline_rmse",
        )
        return self.read().selectExpr("month_start", "n_rows", "n_scored", *rmse_exprs)
