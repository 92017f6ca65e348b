"""Column expressions for scores, error metrics and vector arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, expr, rint, sqrt

# Compare scores at nine decimal places so that Spark's nondeterministic
# floating-point summation order cannot break a tie.
SCORE_ROUNDING_SCALE = 1e9


def quantize_score(score_col: str) -> Column:
    """Round a score to the precision used for comparisons."""
    return rint(col(score_col) * SCORE_ROUNDING_SCALE) / SCORE_ROUNDING_SCALE


def score_sort_keys(score_col: str, tie_breaker_col: str) -> list[Column]:
    """Return sort keys that order by descending score and break ties by ascending id."""
    return [quantize_score(score_col).desc(), col(tie_breaker_col).asc()]


def bayesian_average(
    total: Column, count: Column, prior_mean: Column, prior_weight: float
) -> Column:
    """Compute the mean smoothed with ``prior_weight`` pseudo-observations of ``prior_mean``."""
    return (total + prior_weight * prior_mean) / (count + prior_weight)


def squared_error(prediction: Column) -> Column:
    """Compute the squared difference between a prediction and the row's rating."""
    error = prediction - col("rating")
    return error * error


def root_mean_squared_error(prediction: Column) -> Column:
    """Aggregate the RMSE over rows with both a prediction and a rating; null if there are none."""
    return sqrt(avg(squared_error(prediction)))


def dot_product(left: str, right: str, length: int) -> Column:
    """Compute the dot product of two array columns, unrolled to allow Spark code generation."""
    return expr(
        " + ".join(f"{left}[{index}] * {right}[{index}]" for index in range(length))
    )


def count_shared_nonzero(left: str, right: str, length: int) -> Column:
    """Count the indices at which both array columns are nonzero."""
    return expr(
        " + ".join(
            f"bigint({left}[{index}] != 0 AND {right}[{index}] != 0)"
            for index in range(length)
        )
    )
