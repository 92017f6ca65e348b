"""ALS with deterministic initialization and per-iteration checkpoints, for tracking convergence and resuming runs."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull, lit, when

from reelrank.functions.hashing import MD5_RANGE, md5_hash32
from reelrank.functions.ratings import USER_MOVIE_KEYS
from reelrank.functions.scores import dot_product
from reelrank.operators.least_squares import (
    Objective,
    cached,
    build_layout,
    solve_side,
    with_factors,
)
from reelrank.operators.ratings import filter_valid_ratings
from reelrank.sources import files
from reelrank.sources.tables import create_literal_df, write_table

_TRACE_SCHEMA = "iteration int, loss double, train_rmse double"


def trace_als(
    ratings: DataFrame,
    path: str,
    rank: int = 4,
    n_iterations: int = 5,
    reg_param: float = 0.1,
) -> DataFrame:
    """Return ``iteration, loss, train_rmse`` for each ALS iteration, which refits all movies and then all users.

    Factors are initialized from a hash of the user ids, so the trace is reproducible on any cluster. Each
    iteration writes its vectors under ``path``, followed by a checkpoint record with its metrics. A later call
    with the same path resumes from the last checkpoint.
    """
    spark = ratings.sparkSession
    ratings = filter_valid_ratings(ratings)
    settings = {"rank": rank, "reg_param": reg_param}
    checkpoints = [
        files.read_record(spark, file_path)
        for file_path in files.find(spark, path, "iteration-*.json")
    ]
    if checkpoints and checkpoints[-1]["settings"] != settings:
        raise ValueError(
            f"{path} holds a run with other settings: {checkpoints[-1]['settings']}."
        )

    if checkpoints:
        user_factors = spark.read.parquet(f"{path}/{checkpoints[-1]['folder']}/users")
    else:
        initial_factors = array(
            *(
                md5_hash32("user_id", lit(component)) / MD5_RANGE
                for component in range(rank)
            )
        )
        user_factors = (
            ratings.select("user_id").distinct().withColumn("factors", initial_factors)
        )

    if len(checkpoints) >= n_iterations:
        return create_literal_df(spark, checkpoints[:n_iterations], _TRACE_SCHEMA)
    layouts = {key: build_layout(ratings, key) for key in USER_MOVIE_KEYS}

    def refit(key: str, fixed_factors: DataFrame) -> DataFrame:
        return solve_side(
            layouts[key],
            with_factors(layouts[key], fixed_factors),
            [Objective(**settings)],
        )

    with cached(*layouts.values()):
        for iteration in range(len(checkpoints) + 1, n_iterations + 1):
            folder = f"vectors-{iteration:06d}-{uuid.uuid4().hex[:8]}"
            movie_factors = write_table(
                refit("movie_id", user_factors), f"{path}/{folder}/movies"
            )
            user_factors = write_table(
                refit("user_id", movie_factors), f"{path}/{folder}/users"
            )
            n_ratings, squared_error, l2_term = _compute_loss_terms(
                user_factors, movie_factors, rank
            )
            if not n_ratings:
                break
            metrics = {
                "loss": squared_error + reg_param * l2_term,
                "train_rmse": math.sqrt(squared_error / n_ratings),
            }
            checkpoints.append(
                {
                    "iteration": iteration,
                    **metrics,
                    "folder": folder,
                    "settings": settings,
                }
            )
            files.write_record(
                spark, f"{path}/iteration-{iteration:06d}.json", checkpoints[-1]
            )
    return create_literal_df(spark, checkpoints, _TRACE_SCHEMA)


def _compute_loss_terms(
    user_factors: DataFrame, movie_factors: DataFrame, rank: int
) -> Row:
    """Return the rating count, the total squared error, and the sum of squared L2 norms weighted by rating count."""
    is_user = isnotnull("user_id")
    totals = user_factors.unionByName(movie_factors, allowMissingColumns=True).agg(
        F.sum(when(is_user, col("n_ratings"))),
        F.sum(when(is_user, col("squared_error"))),
        F.sum(col("n_ratings") * dot_product("factors", "factors", rank)),
    )
    return totals.first()
