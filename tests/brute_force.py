"""NumPy and pandas reference implementations of the jobs, for tables that fit in memory."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from reelrank.operators.factorization import FactorModel
from reelrank.plans.models import get_model_registry
from reelrank.plans.shared_sql import SPLITS_CTE
from tests.compare import run_sql


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas(integer_object_nulls=True)


def load_labelled_ratings(data_dir: str) -> pd.DataFrame:
    """Load the valid ratings with their ``split`` and ``fold``."""
    return run_sql(data_dir, f"WITH {SPLITS_CTE} SELECT * FROM labelled")


def query_distinct_values(data_dir: str, sql: str) -> set:
    return set(run_sql(data_dir, sql).iloc[:, 0])


def rms(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def to_factor_matrix(vectors: pd.DataFrame, id_col: str = "id") -> pd.DataFrame:
    """Convert factor vectors to a matrix indexed by id."""
    return pd.DataFrame(
        vectors["factors"].tolist(), index=vectors[id_col].to_numpy()
    ).sort_index()


def get_factor_matrices(vectors: DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    pdf = to_pandas(vectors)
    return to_factor_matrix(pdf[pdf.side == "user"]), to_factor_matrix(
        pdf[pdf.side == "movie"]
    )


def load_saved_model(spark, work_dir: str, label: str) -> FactorModel:
    """Load the model with this label from a work directory. Exactly one version must match."""
    registry = get_model_registry(spark, work_dir)
    return registry.find(*registry.versions(label))


def predict_pairs(
    user_factors: pd.DataFrame, movie_factors: pd.DataFrame, pairs: pd.DataFrame
) -> np.ndarray:
    """Return the dot product for each user-movie pair, or NaN if either id has no factor vector."""
    return (
        user_factors.reindex(pairs.user_id).to_numpy()
        * movie_factors.reindex(pairs.movie_id).to_numpy()
    ).sum(axis=1)


def solve_als_factors(
    ratings: pd.DataFrame,
    fixed_factors: pd.DataFrame,
    id_col: str,
    fixed_id_col: str,
    reg: float = 0.1,
) -> pd.DataFrame:
    solved_factors = {}
    for id_, rows in ratings[ratings[fixed_id_col].isin(fixed_factors.index)].groupby(
        id_col
    ):
        features = fixed_factors.loc[rows[fixed_id_col]].to_numpy()
        solved_factors[id_] = np.linalg.solve(
            features.T @ features + reg * len(rows) * np.eye(features.shape[1]),
            features.T @ rows.rating,
        )
    return pd.DataFrame.from_dict(solved_factors, orient="index")


def compute_score_matrix(
    row_factors: pd.DataFrame,
    col_factors: pd.DataFrame,
    excluded_row_ids=(),
    excluded_col_ids=(),
) -> pd.DataFrame:
    """Compute all pairwise dot products, masking excluded pairs with negative infinity."""
    scores = row_factors.to_numpy() @ col_factors.to_numpy().T
    row_idx = row_factors.index.get_indexer(excluded_row_ids)
    col_idx = col_factors.index.get_indexer(excluded_col_ids)
    in_bounds = (row_idx >= 0) & (col_idx >= 0)
    scores[row_idx[in_bounds], col_idx[in_bounds]] = -np.inf
    return pd.DataFrame(scores, row_factors.index, col_factors.index)


def assert_top_k_lists(
    rankings: pd.DataFrame, scores: pd.DataFrame, group_col: str, item_col: str, k: int
) -> None:
    """Assert that the top ``k`` finite scores of each row of ``scores`` are ranked in order, with ties broken by lowest id."""
    rankings = rankings.sort_values([group_col, "rank_no"])
    assert not rankings.duplicated([group_col, item_col]).any()
    assert rankings.equals(
        rankings.sort_values(
            [group_col, "score", item_col], ascending=[True, False, True]
        )
    )
    top_scores = -np.sort(-scores.to_numpy(), axis=1)[:, :k]
    row_idx, rank_idx = np.nonzero(np.isfinite(top_scores))
    assert rankings[group_col].tolist() == scores.index[row_idx].tolist()
    assert rankings.rank_no.tolist() == (rank_idx + 1).tolist()
    np.testing.assert_allclose(rankings.score, top_scores[row_idx, rank_idx], atol=1e-6)
    assert rankings[item_col].isin(scores.columns).all()
    np.testing.assert_allclose(
        rankings.score,
        scores.to_numpy()[row_idx, scores.columns.get_indexer(rankings[item_col])],
        atol=1e-8,
    )


def compute_user_cosines(ratings: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return user cosine similarities (0 unless positive with at least two co-rated movies) and co-rating counts."""
    rating_matrix = ratings.groupby(["user_id", "movie_id"]).rating.mean().unstack()
    rating_matrix = rating_matrix[rating_matrix.count(axis=1) > 1]
    values = rating_matrix.fillna(0).to_numpy()
    rated_mask = rating_matrix.notna().to_numpy(float)
    unit_vectors = values / np.maximum(
        np.linalg.norm(values, axis=1, keepdims=True), 1e-300
    )
    n_common = rated_mask @ rated_mask.T
    cosines = np.where(
        (n_common >= 2) & (values @ values.T > 0), unit_vectors @ unit_vectors.T, 0
    )
    np.fill_diagonal(cosines, 0)
    return pd.DataFrame(
        cosines, rating_matrix.index, rating_matrix.index
    ), pd.DataFrame(n_common, rating_matrix.index, rating_matrix.index)
