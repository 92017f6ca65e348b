"""Tests for factor model jobs: exact checks of which rows are scored, and accuracy on held-out ratings."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pytest

from reelrank.plans import full_run, models
from reelrank.plans.popularity_sql import MOST_RATED_MOVIES
from reelrank.plans.shared_sql import (
    DELIVERED_RATINGS_CTE,
    SPLITS_CTE,
    VALID_RATINGS_CTE,
)
from reelrank.plans.splitting_sql import BIAS_BASELINE_ROUNDS, MEAN_BASELINE_RMSE
from reelrank.sources.tables import read_table
from tests import brute_force
from tests.brute_force import (
    load_labelled_ratings,
    to_pandas,
    get_factor_matrices,
    predict_pairs,
    rms,
    load_saved_model,
)
from tests.compare import assert_matches_sql, run_sql


def drop_cold_start_rows(ratings: pd.DataFrame, train: pd.DataFrame) -> pd.DataFrame:
    return ratings[
        ratings.user_id.isin(train.user_id) & ratings.movie_id.isin(train.movie_id)
    ]


def test_rating_matrix_assigns_indices_in_id_order(spark, on_all_data):
    sql = f"""
    WITH {VALID_RATINGS_CTE}
    SELECT user_id, movie_id, CAST(dense_rank() OVER (ORDER BY user_id) - 1 AS INT) AS user_index,
           CAST(dense_rank() OVER (ORDER BY movie_id) - 1 AS INT) AS movie_index,
           count(*) AS n_ratings, avg(rating) AS rating
    FROM usable GROUP BY user_id, movie_id"""
    on_all_data(
        lambda data_dir: assert_matches_sql(
            models.indexed_rating_matrix(spark, data_dir), data_dir, sql
        )
    )


def test_factors_cover_all_ids_and_fit_ratings(
    spark, on_rated_data, sample_dir, work_dirs
):
    def check(data_dir):
        ratings = load_labelled_ratings(data_dir)
        vectors = models.als_fit_factors(spark, data_dir, work_dirs[data_dir])
        counts = to_pandas(vectors).set_index(["side", "id"]).n_ratings
        for side in ("user", "movie"):
            assert (
                counts[side].to_dict() == ratings[f"{side}_id"].value_counts().to_dict()
            )
        users, movies = get_factor_matrices(vectors)
        assert (
            users.shape[1] == 10
            and np.isfinite(users.to_numpy()).all()
            and np.isfinite(movies.to_numpy()).all()
        )
        if data_dir == sample_dir:
            assert (
                rms(predict_pairs(users, movies, ratings) - ratings.rating)
                < 0.7 * ratings.rating.std()
            )

    on_rated_data(check)


def test_rank_selected_on_validation_beats_mean_baseline_on_test(
    spark, on_rated_data, sample_dir
):
    def check(data_dir):
        splits = dict(list(load_labelled_ratings(data_dir).groupby("split")))
        report = to_pandas(models.train_select_evaluate(spark, data_dir)).set_index(
            "stage"
        )
        assert report.model_rank[:3].to_dict() == {
            "rank_4": 4,
            "rank_8": 8,
            "rank_12": 12,
        }
        assert report.model_rank["test"] == report.model_rank[report.rmse[:3].idxmin()]
        for stage, row in report.iterrows():
            held_out = splits["test" if stage == "test" else "validation"]
            train_mean = splits["train"].rating.mean()
            scored = drop_cold_start_rows(held_out, splits["train"])
            assert (row.n_rows, row.n_scored) == (len(held_out), len(scored))
            assert row.baseline_rmse == pytest.approx(rms(held_out.rating - train_mean))
            assert row.baseline_scored_rmse == pytest.approx(
                rms(scored.rating - train_mean)
            )
            assert data_dir != sample_dir or row.rmse < 0.85 * row.baseline_scored_rmse

    on_rated_data(check)


def test_grid_search_marks_lowest_rmse_as_best(spark, small_dir):
    report = to_pandas(
        models.als_grid_search(spark, small_dir, ranks=[4], reg_params=[0.1, 5.0])
    ).set_index("reg_param")
    assert report.is_best.to_dict() == {0.1: True, 5.0: False}
    assert report.rmse[0.1] < report.baseline_scored_rmse[0.1] < report.rmse[5.0]


def test_cross_validation_drops_cold_start_rows(spark, sample_dir):
    ratings = load_labelled_ratings(sample_dir)
    report = to_pandas(models.als_cross_validation(spark, sample_dir))
    assert sorted(zip(report.model_rank, report.fold)) == [
        (rank, fold) for rank in (4, 8, 12) for fold in range(3)
    ]
    mean_rmse = report.groupby("model_rank").rmse.mean()
    for row in report.itertuples():
        train = ratings[ratings.fold != row.fold]
        scored = drop_cold_start_rows(ratings[ratings.fold == row.fold], train)
        assert row.n_scored == len(scored) < len(ratings) - len(train)
        assert row.baseline_rmse == pytest.approx(
            rms(scored.rating - train.rating.mean())
        )
        assert row.rmse < 0.85 * row.baseline_rmse
        assert (row.mean_rmse, row.is_best) == (
            pytest.approx(mean_rmse[row.model_rank]),
            row.model_rank == mean_rmse.idxmin(),
        )


def test_cold_start_rows_are_dropped_or_fall_back_to_mean(
    spark, on_all_data, sample_dir
):
    status_sql = f"""
    WITH {SPLITS_CTE},
    known AS (
        SELECT *, user_id IN (SELECT user_id FROM train) AS u, movie_id IN (SELECT movie_id FROM train) AS m FROM test
    )
    SELECT user_id, movie_id, rating,
           CASE WHEN u AND m THEN 'scored' WHEN m THEN 'new_user' WHEN u THEN 'new_movie' ELSE 'both_new' END AS status,
           CASE WHEN NOT (u AND m) THEN (SELECT avg(rating) FROM train) END AS fallback
    FROM known"""

    def check(data_dir):
        imputed = models.als_cold_start_fallback(spark, data_dir).toArrow()
        assert_matches_sql(imputed.drop_columns("prediction"), data_dir, status_sql)
        scored = models.als_test_predictions(spark, data_dir).toArrow()
        scored_sql = f"SELECT user_id, movie_id, rating FROM ({status_sql}) WHERE status = 'scored'"
        assert_matches_sql(scored.drop_columns("prediction"), data_dir, scored_sql)
        imputed = imputed.to_pandas()
        scored = scored.to_pandas()
        assert imputed.dropna().prediction.equals(imputed.fallback.dropna())
        for result in (imputed, scored):
            assert np.isfinite(result.prediction).all()
            if data_dir == sample_dir:
                assert rms(result.prediction - result.rating) < 0.85 * rms(
                    imputed.fallback.max() - result.rating
                )

    on_all_data(check)


def test_model_beats_baseline_for_active_users(spark, sample_dir):
    splits = dict(list(load_labelled_ratings(sample_dir).groupby("split")))
    activity = (
        splits["test"].user_id.map(splits["train"].user_id.value_counts()).fillna(0)
    )
    bands = pd.cut(
        activity,
        [-1, 0, 4, 19, 99, np.inf],
        labels=["0", "1-4", "5-19", "20-99", "100+"],
    )
    report = to_pandas(models.als_error_by_activity(spark, sample_dir)).set_index(
        "band"
    )
    assert set(report.index) == set(bands)
    for band, rows in splits["test"].groupby(bands, observed=True):
        assert (report.n_rows[band], report.n_scored[band]) == (
            len(rows),
            len(drop_cold_start_rows(rows, splits["train"])),
        )
        assert (
            band not in ("20-99", "100+")
            or report.rmse[band] < 0.85 * report.baseline_rmse[band]
        )
    assert report.loc["0", ["rmse", "baseline_rmse"]].isna().all()


def test_holds_out_latest_movies_per_active_user(spark, small_dir):
    n_active = (
        load_labelled_ratings(small_dir).groupby("user_id").movie_id.nunique() >= 3
    ).sum()
    report = to_pandas(models.als_latest_holdout_error(spark, small_dir, ranks=[8]))
    assert list(zip(report.stage, report.n_rows)) == [
        ("rank_8", n_active),
        ("test", n_active),
    ]
    assert (report.rmse < report.baseline_scored_rmse).all()


def test_predictors_are_compared_on_the_same_rows(spark, sample_dir):
    report = (
        to_pandas(models.compare_predictors(spark, sample_dir))
        .sort_values("rank_no")
        .set_index("predictor")
    )
    mean_baseline = (
        run_sql(sample_dir, MEAN_BASELINE_RMSE).set_index("split").loc["test"]
    )
    bias_baseline = (
        run_sql(sample_dir, BIAS_BASELINE_ROUNDS).set_index("round_no").loc[5]
    )
    assert report.n_rows.tolist() == [mean_baseline.n_rows] * 4
    assert report.rmse[["mean", "offsets"]].tolist() == pytest.approx(
        [mean_baseline.rmse, bias_baseline.test_rmse]
    )
    assert report.rmse.is_monotonic_increasing and report.index[-1] == "mean"


def test_iteration_trace_matches_reference_implementation(spark, awkward_dir):
    ratings = load_labelled_ratings(awkward_dir)
    initial_factors = {
        user_id: [
            int(hashlib.md5(f"{user_id}:{k}".encode()).hexdigest()[:8], 16) / 2**32
            for k in range(4)
        ]
        for user_id in ratings.user_id.unique()
    }
    users = pd.DataFrame.from_dict(initial_factors, orient="index")
    expected = []
    for iteration in range(1, 6):
        movies = brute_force.solve_als_factors(ratings, users, "movie_id", "user_id")
        users = brute_force.solve_als_factors(ratings, movies, "user_id", "movie_id")
        errors = ratings.rating - predict_pairs(users, movies, ratings)
        l2_terms = np.square(users.loc[ratings.user_id].to_numpy()) + np.square(
            movies.loc[ratings.movie_id].to_numpy()
        )
        expected.append(
            [iteration, np.square(errors).sum() + 0.1 * l2_terms.sum(), rms(errors)]
        )
    trace = to_pandas(models.als_iteration_trace(spark, awkward_dir))
    np.testing.assert_allclose(trace, expected, rtol=1e-9)
    assert trace.loss.is_monotonic_decreasing


def test_candidate_is_promoted_only_if_validation_rmse_improves(
    spark, sample_dir, tmp_path
):
    splits = dict(list(load_labelled_ratings(sample_dir).groupby("split")))
    report = to_pandas(
        models.als_retrain_and_promote(spark, sample_dir, str(tmp_path))
    ).set_index("model")
    registry = models.get_model_registry(spark, str(tmp_path))
    train_sets = {
        "serving": splits["train"][splits["train"].rated_at < models.LAST_TRAINING],
        "candidate": splits["train"],
    }
    for name, train in train_sets.items():
        predicted = predict_pairs(
            *get_factor_matrices(load_saved_model(spark, str(tmp_path), name).vectors),
            splits["validation"],
        )
        rmse = rms(
            np.nan_to_num(predicted, nan=train.rating.mean())
            - splits["validation"].rating
        )
        assert (report.n_fitted[name], report.n_scored[name]) == (
            len(train),
            np.isfinite(predicted).sum(),
        )
        assert (
            report.rmse[name] == pytest.approx(rmse)
            and rmse < 0.95 * report.baseline_rmse[name]
        )
    assert (
        report.index[report.is_live].tolist()
        == [report.rmse.idxmin()]
        == [registry.live_version().split("-")[0]]
    )


def test_retraining_compares_candidate_with_current_live_model(
    spark, small_dir, tmp_path
):
    ratings = read_table(spark, small_dir, "ratings")
    work_dir = f"{tmp_path}/work"
    ratings.where("rated_at < '2024-04-01'").write.parquet(
        f"{tmp_path}/spring/ratings.parquet"
    )
    first_run, second_run, rerun = (
        to_pandas(models.als_retrain_and_promote(spark, data_dir, work_dir)).set_index(
            "model"
        )
        for data_dir in (f"{tmp_path}/spring", small_dir, small_dir)
    )
    assert (
        second_run.n_fitted["serving"]
        == first_run.n_fitted[first_run.is_live].item()
        < second_run.n_fitted["candidate"]
    )
    assert second_run.is_live["candidate"] and rerun.is_live["serving"]
    assert rerun.n_fitted.tolist() == [second_run.n_fitted["candidate"]] * 2
    assert len(models.get_model_registry(spark, work_dir).versions()) == 3


def test_failed_retraining_leaves_the_serving_model_live(
    spark, small_dir, tmp_path, monkeypatch
):
    original_get_or_fit = models.ModelRegistry.get_or_fit

    def fail_on_candidate(registry, version, fit):
        if version.startswith("candidate"):
            raise InterruptedError
        return original_get_or_fit(registry, version, fit)

    monkeypatch.setattr(models.ModelRegistry, "get_or_fit", fail_on_candidate)
    with pytest.raises(InterruptedError):
        models.als_retrain_and_promote(spark, small_dir, str(tmp_path))
    assert (
        models.get_model_registry(spark, str(tmp_path))
        .live_version()
        .startswith("serving")
    )


def test_fold_in_solves_new_users_with_fixed_movie_factors(
    spark, on_rated_data, work_dirs
):
    def check(data_dir):
        old_users, old_movies = get_factor_matrices(
            models.als_fit_factors(spark, data_dir, work_dirs[data_dir])
        )
        new_users, movies = get_factor_matrices(
            models.als_fold_in_new_users(spark, data_dir, work_dirs[data_dir])
        )
        assert movies.equals(old_movies)
        incoming_ratings = run_sql(
            data_dir,
            f"WITH {DELIVERED_RATINGS_CTE} SELECT user_id, movie_id, rating FROM usable_delivered",
        )
        expected = brute_force.solve_als_factors(
            incoming_ratings[~incoming_ratings.user_id.isin(old_users.index)],
            movies,
            "user_id",
            "movie_id",
        )
        pd.testing.assert_frame_equal(new_users, expected, atol=1e-9)
        saved_users, _ = get_factor_matrices(
            load_saved_model(spark, work_dirs[data_dir], "with_new_users").vectors
        )
        assert saved_users.equals(pd.concat([old_users, new_users]).sort_index())

    on_rated_data(check)


def test_full_run_preserves_row_counts_and_beats_mean_baseline(
    spark, on_rated_data, sample_dir
):
    def check(data_dir):
        summary = full_run.full_run_from_csv(spark, data_dir).first()
        ratings = load_labelled_ratings(data_dir)
        row_counts = run_sql(
            data_dir,
            "SELECT (SELECT count(*) FROM ratings), (SELECT count(*) FROM movies)",
        )
        assert [summary.n_ratings, summary.n_movies] == row_counts.iloc[0].tolist()
        assert (
            summary.top_movie_ids
            == run_sql(data_dir, MOST_RATED_MOVIES)
            .sort_values("rank_no")
            .movie_id.tolist()
        )
        assert summary.n_train + summary.n_validation + summary.n_test == len(ratings)
        for split_size, fraction in (
            (summary.n_train, 0.6),
            (summary.n_validation, 0.2),
            (summary.n_test, 0.2),
        ):
            assert abs(split_size - fraction * len(ratings)) < 5 * np.sqrt(
                len(ratings) * fraction * (1 - fraction)
            )
        assert summary.best_rank in (4, 8, 12)
        assert summary.baseline_rmse == pytest.approx(ratings.rating.std(), rel=0.1)
        assert (
            data_dir != sample_dir or summary.test_rmse < 0.85 * summary.baseline_rmse
        )

    on_rated_data(check)


def test_jobs_report_no_metrics_for_empty_input(spark, empty_dir):
    for job in (
        models.als_fit_factors,
        models.als_error_by_activity,
        models.als_iteration_trace,
        models.als_fold_in_new_users,
    ):
        assert job(spark, empty_dir).collect() == []
    for job, n_rows in (
        (models.train_select_evaluate, 4),
        (models.als_cross_validation, 9),
        (models.als_retrain_and_promote, 2),
    ):
        assert [
            (row.n_scored, row.rmse) for row in job(spark, empty_dir).collect()
        ] == [(0, None)] * n_rows
    assert tuple(full_run.full_run_from_csv(spark, empty_dir).first()) == (
        0,
        0,
        [],
        0,
        0,
        0,
        4,
        None,
        None,
    )
