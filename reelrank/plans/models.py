"""Jobs that train, select, evaluate, persist and serve matrix factorisation models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from reelrank.functions.ratings import USER_MOVIE_KEYS, has_both_ids
from reelrank.functions.scores import root_mean_squared_error
from reelrank.functions.times import timestamp_literal
from reelrank.operators import evaluation, selection
from reelrank.operators.baselines import fit_biases
from reelrank.operators.convergence import trace_als
from reelrank.operators.factorization import AlsConfig, FactorModel, fit_als, fold_in
from reelrank.operators.indexing import index_ids
from reelrank.operators.joins import broadcast_if_small, is_broadcastable, join_lookup
from reelrank.operators.ratings import global_mean, compute_pair_means
from reelrank.operators.selection import RANKS
from reelrank.operators.slope_one import predict_slope_one
from reelrank.operators.splitting import Splits, split_by_recency, materialize_splits
from reelrank.plans.splitting import build_rating_splits
from reelrank.session import run_concurrently
from reelrank.sources.line_archive import archived_ratings
from reelrank.sources.tables import create_literal_df, read_table, read_tables
from reelrank.sources.workspace import (
    materialize_named,
    new_workspace_path,
    materialize_partitioned,
)
from reelrank.stores.registry import ModelRegistry, load_model, build_version_name

LAST_TRAINING = datetime(2024, 1, 1, tzinfo=timezone.utc)


def get_model_registry(spark: SparkSession, work_dir: str | None) -> ModelRegistry:
    """Return the model registry under ``work_dir``, or at a new workspace path if it is unset."""
    return ModelRegistry(
        spark, f"{work_dir}/models" if work_dir else new_workspace_path(spark, "models")
    )


def get_serving_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    model_path: str | None = None,
) -> FactorModel:
    """Load a model from ``model_path`` (a model or registry), defaulting to one trained on all ratings.

    Jobs that share a ``work_dir`` reuse the saved default model and retrain it only when the ratings change.
    """
    if model_path:
        return load_model(spark, model_path)
    return get_model_registry(spark, work_dir).fitted(
        "history", read_table(spark, data_dir, "ratings")
    )


def indexed_rating_matrix(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Encode the rating matrix with contiguous 32-bit user and movie indices, and write the lookup tables."""
    ratings = read_table(spark, data_dir, "ratings")
    index = index_ids(ratings, index_dir or new_workspace_path(spark, "id_index"))
    return index.encode(compute_pair_means(ratings)).select(
        *USER_MOVIE_KEYS, "user_index", "movie_index", "n_ratings", "rating"
    )


def als_fit_factors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, **settings: object
) -> DataFrame:
    """Fit ALS on all ratings, save the model and return its factor vectors.

    ``settings`` are passed to ``AlsConfig``.
    """
    ratings = read_table(spark, data_dir, "ratings")
    return (
        get_model_registry(spark, work_dir)
        .fitted("history", ratings, AlsConfig(**settings))
        .vectors
    )


def train_select_evaluate(
    spark: SparkSession, data_dir: str, ranks: Sequence[int] = RANKS
) -> DataFrame:
    """Fit a model per rank, select the best on validation and compare it with the mean baseline on test."""
    return selection.train_and_evaluate(
        build_rating_splits(spark, data_dir), ranks
    ).report()


def als_grid_search(
    spark: SparkSession,
    data_dir: str,
    ranks: Sequence[int] = (4, 12),
    reg_params: Sequence[float] = (0.03, 0.1, 0.3),
) -> DataFrame:
    """Run a grid search over rank and regularisation, and flag the best combination on the validation set."""
    splits = build_rating_splits(spark, data_dir)
    trials = selection.sweep(
        splits.train, splits.validation, selection.config_grid(ranks, reg_params)
    )
    best_trial = selection.select_best(trials)
    rows = [trial.as_row(is_best=trial is best_trial) for trial in trials]
    return create_literal_df(
        spark,
        rows,
        f"model_rank int, reg_param double, {selection.ERRORS}, is_best boolean",
    )


def als_cross_validation(
    spark: SparkSession, data_dir: str, ranks: Sequence[int] = RANKS, n_folds: int = 3
) -> DataFrame:
    """Select the rank by cross-validation, excluding cold-start rows from the error metrics."""
    ratings = read_table(spark, data_dir, "ratings")
    return selection.cross_validate(
        ratings, selection.config_grid(ranks), n_folds
    ).drop("reg_param")


def _choose_fit_parallelism(train: DataFrame, n_fits: int) -> int:
    """Return the number of fits to run concurrently.

    One large fit saturates the cluster, so running several would only increase shuffle disk usage.
    """
    return n_fits if is_broadcastable(train.count()) else 1


def _fit_and_predict_test(
    spark: SparkSession, data_dir: str, with_activity: bool = False
) -> tuple[FactorModel, DataFrame]:
    splits = build_rating_splits(spark, data_dir)
    model = fit_als(splits.train)
    return model, model.predict(splits.test, with_activity=with_activity)


def als_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the test ratings, dropping rows with cold-start users or movies."""
    _, predictions = _fit_and_predict_test(spark, data_dir)
    return evaluation.drop_unscored(predictions).drop("status")


def als_cold_start_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every test rating, flagging cold-start rows and filling them with the training mean."""
    model, predictions = _fit_and_predict_test(spark, data_dir)
    return evaluation.fill_unscored(predictions, model.mean_rating)


def als_error_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model with the mean baseline for each user activity band, based on rating count."""
    model, predictions = _fit_and_predict_test(spark, data_dir, with_activity=True)
    banded_predictions = predictions.withColumn(
        "band", evaluation.activity_band(col("user_n_ratings"))
    )
    return evaluation.on_scored_rows(
        evaluation.against_baseline(banded_predictions, model.mean_rating, by=["band"])
    )


def als_latest_holdout_error(
    spark: SparkSession, data_dir: str, ranks: Sequence[int] = RANKS
) -> DataFrame:
    """Select and evaluate a model on a holdout of each user's most recently rated movies.

    This reflects production use better than a random holdout.
    """
    labelled_ratings = split_by_recency(read_table(spark, data_dir, "ratings")).drop(
        "rated_at"
    )
    splits = Splits.of(materialize_partitioned(labelled_ratings, "split"))
    return selection.train_and_evaluate(splits, ranks).report()


def compare_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the mean baseline, bias baseline, Slope One and ALS by their error on the same test rows."""
    train, _, test = build_rating_splits(spark, data_dir)
    predictors = {
        "mean": lambda: test.withColumn("prediction", global_mean(train).scalar()),
        "offsets": lambda: fit_biases(train).predict(test),
        "slope_one": lambda: join_lookup(
            test,
            predict_slope_one(train, test.select(*USER_MOVIE_KEYS).distinct()),
            USER_MOVIE_KEYS,
        ),
        "als": lambda: fit_als(train).predict(test),
    }
    predictions = materialize_named(
        spark, predictors, _choose_fit_parallelism(train, len(predictors))
    )
    return evaluation.leaderboard(predictions, global_mean(train).scalar())


def als_iteration_trace(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run ALS with deterministic initialisation and report loss and error after each saved iteration."""
    return trace_als(
        read_table(spark, data_dir, "ratings"),
        f"{work_dir or new_workspace_path(spark, 'als')}/trace",
    )


def als_retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    last_training: datetime = LAST_TRAINING,
) -> DataFrame:
    """Train a candidate that includes the newer ratings, and promote it only if it beats the serving model.

    The serving model is the live version in the ``work_dir`` registry. If there is none, it is trained on the
    ratings before ``last_training``. Both are evaluated by RMSE on all validation rows, falling back to their
    training mean for cold-start rows, so a model cannot benefit from covering fewer users.
    """
    splits = materialize_splits(read_table(spark, data_dir, "ratings"))
    registry = get_model_registry(spark, work_dir)
    train_by_role = {
        "serving": splits.train.filter(
            col("rated_at") < timestamp_literal(last_training)
        ),
        "candidate": splits.train,
    }

    def evaluate_model(role: str) -> dict[str, object]:
        live_version = registry.live_version() if role == "serving" else None
        version = live_version or build_version_name(
            role, train_by_role[role], AlsConfig()
        )
        model = registry.get_or_fit(version, lambda: fit_als(train_by_role[role]))
        if role == "serving":
            registry.promote(version)
        train_mean = lit(model.mean_rating).cast("double")
        metrics = model.predict(splits.validation).agg(
            count("prediction").alias("n_scored"),
            root_mean_squared_error(coalesce("prediction", train_mean)).alias("rmse"),
            root_mean_squared_error(train_mean).alias("baseline_rmse"),
        )
        return {
            "model": role,
            "version": version,
            "n_fitted": model.n_ratings,
            **metrics.first().asDict(),
        }

    serving, candidate = run_concurrently(
        spark,
        evaluate_model,
        train_by_role,
        _choose_fit_parallelism(splits.train, len(train_by_role)),
    )
    is_comparable = serving["version"] != candidate["version"] and None not in (
        serving["rmse"],
        candidate["rmse"],
    )
    best_result = (
        candidate if is_comparable and candidate["rmse"] < serving["rmse"] else serving
    )
    registry.promote(best_result["version"])
    rows = [{**row, "is_live": row is best_result} for row in (serving, candidate)]
    schema = "model string, n_fitted bigint, n_scored bigint, rmse double, baseline_rmse double, is_live boolean"
    return create_literal_df(spark, rows, schema)


def als_fold_in_new_users(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fold in new users from the delivered rating files without retraining, and save the extended model.

    Returns the new users' factor vectors and the movie vectors used to compute them.
    """
    ratings, rating_lines = read_tables(spark, data_dir, "ratings", "rating_lines")
    registry = get_model_registry(spark, work_dir)
    base_version = build_version_name("history", ratings, AlsConfig())
    base_model = registry.get_or_fit(base_version, lambda: fit_als(ratings))
    delivered_ratings = archived_ratings(rating_lines)
    extended_model = registry.get_or_fit(
        build_version_name("with_new_users", delivered_ratings, base_version),
        lambda: fold_in(base_model, delivered_ratings),
    )
    new_user_ids = (
        extended_model.users.select("user_id")
        .join(base_model.users, "user_id", "left_anti")
        .toDF("id")
    )
    new_user_ids = broadcast_if_small(
        new_user_ids, extended_model.n_users - base_model.n_users
    )
    is_user = col("side") == "user"
    new_user_vectors = extended_model.vectors.filter(is_user).join(
        new_user_ids, "id", "left_semi"
    )
    return extended_model.vectors.filter(~is_user).unionByName(new_user_vectors)


def als_score_requests(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score a batch of requests with the saved model; ``status`` gives the reason for any missing score."""
    model = get_serving_model(spark, data_dir, work_dir, model_path)
    predictions = model.predict(
        read_table(spark, data_dir, "score_requests").select(
            "request_id", *USER_MOVIE_KEYS
        ),
        is_stored=True,
    )
    status = when(~has_both_ids(), "incomplete").when(
        col("status") == "both_new", "new_user"
    )
    return predictions.withColumn("status", status.otherwise(col("status")))
