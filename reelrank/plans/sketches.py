"""Jobs that use sketches to estimate audience size, audience overlap and rating count percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import sketches
from reelrank.sources.tables import read_table, read_tables
from reelrank.sources.workspace import new_workspace_path
from reelrank.stores.versioned import publish


def approx_distinct_raters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save a rater sketch per genre and year, and use the sketches to estimate yearly and overall distinct raters."""
    yearly_sketches = sketches.build_yearly_rater_sketches(
        *read_tables(spark, data_dir, "ratings", "movies")
    )
    return sketches.estimate_distinct_raters(
        publish(
            yearly_sketches,
            f"{work_dir or new_workspace_path(spark, 'reach')}/rater_sketches",
        )
    )


def approx_support_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the number of ratings per user and per movie."""
    return sketches.estimate_support_percentiles(read_table(spark, data_dir, "ratings"))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap between the 20 most rated movies."""
    return sketches.estimate_audience_overlap(read_table(spark, data_dir, "ratings"))
