"""Collaborative filtering by alternating least squares (ALS).

The sparse user-by-movie matrix is approximated by one latent factor vector per user and one per movie, and
a predicted rating is the dot product of the two.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from itertools import accumulate

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, isnotnull, lit, xxhash64

from reelrank.functions.ratings import USER_MOVIE_KEYS, clip, cold_start_status
from reelrank.functions.scores import dot_product
from reelrank.operators.alternation import run_als_iterations
from reelrank.operators.indexing import index_ids
from reelrank.operators.joins import (
    max_broadcast_rows,
    broadcast_if_small,
    is_broadcastable,
    join_lookup,
    prefilter_lookup,
)
from reelrank.operators.least_squares import (
    Objective,
    gram_matrix,
    build_layout,
    solve_side,
    with_factors,
)
from reelrank.operators.ratings import (
    compute_matrix_shape,
    compute_rating_totals,
    filter_valid_ratings,
)
from reelrank.sources import files
from reelrank.sources.tables import create_literal_df, write_table
from reelrank.sources.workspace import materialize

VECTORS_SCHEMA = "side string, id bigint, n_ratings bigint, factors array<double>"

# Maximum total rank of models trained in one pass, so a larger search takes more time but no more disk or memory.
MAX_SHARED_RANKS = 24


@dataclass(frozen=True)
class AlsConfig:
    """ALS hyperparameters and solver settings.

    ``reg_param`` is scaled by the rating count. If ``implicit_alpha`` is set, ratings are treated as interaction
    counts. The ``salted`` solver splits hot ids across tasks, and its result depends only on the ratings and
    this config. ``mllib`` uses Spark's built-in ALS with ``n_blocks`` blocks; it supports at most 2**31 ids per
    side and holds all ratings of an id in one task.
    """

    rank: int = 10
    max_iter: int = 5
    reg_param: float = 0.1
    seed: int = 42
    implicit_alpha: float | None = None
    solver: str = "salted"
    n_blocks: int = 10

    def __post_init__(self) -> None:
        if min(self.rank, self.max_iter, self.reg_param) <= 0:
            raise ValueError("rank, max_iter and reg_param must be positive.")
        if self.solver not in ("salted", "mllib"):
            raise ValueError(f"Unknown solver {self.solver!r}.")

    @property
    def objective(self) -> Objective:
        """The least-squares objective that each vector minimises."""
        return Objective(self.rank, self.reg_param, self.implicit_alpha)


@dataclass(frozen=True)
class FactorModel:
    """Fitted ``vectors`` keyed by original id, with the metadata needed to score without the training ratings."""

    vectors: DataFrame
    config: AlsConfig
    mean_rating: float | None
    n_users: int
    n_movies: int
    n_ratings: int

    @property
    def users(self) -> DataFrame:
        """User vectors as ``user_id, n_ratings, factors``."""
        return self._side("user")

    @property
    def movies(self) -> DataFrame:
        """Movie vectors as ``movie_id, n_ratings, factors``."""
        return self._side("movie")

    def predict(
        self,
        pairs: DataFrame,
        clip_to: tuple[float, float] | None = None,
        with_activity: bool = False,
        is_stored: bool = False,
    ) -> DataFrame:
        """Add a cold-start ``status`` and a ``prediction``, which is null unless both ids are in the model.

        Predictions can fall outside the rating scale unless ``clip_to`` is given. Supports streaming DataFrames.
        ``with_activity`` adds ``user_n_ratings``, the number of training ratings of a known user.
        Set ``is_stored`` for a materialized batch: ``pairs`` is scanned first to prune most unused vectors
        before the shuffle.
        """
        joined = self._with_factors(pairs, with_activity, is_stored)
        status = cold_start_status(
            isnotnull("user_factors"), isnotnull("movie_factors")
        )
        prediction = dot_product("user_factors", "movie_factors", self.config.rank)
        if clip_to is not None:
            prediction = clip(prediction, *clip_to)
        activity_cols = ["user_n_ratings"] if with_activity else []
        return joined.select(
            *pairs.columns,
            status.alias("status"),
            prediction.alias("prediction"),
            *activity_cols,
        )

    def save(self, path: str) -> FactorModel:
        """Write the model to a new directory and return a copy backed by the saved files."""
        saved_vectors = write_table(
            self.vectors, f"{path}/vectors", partition_by="side"
        )
        metadata = {
            name: value for name, value in vars(self).items() if name != "vectors"
        }
        files.write_record(
            saved_vectors.sparkSession,
            f"{path}/model.json",
            {**metadata, "config": asdict(self.config)},
        )
        return replace(self, vectors=saved_vectors)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        """Load a saved model. A partially written model is treated as missing."""
        metadata = files.read_record(spark, f"{path}/model.json")
        vectors = (
            spark.read.schema(VECTORS_SCHEMA)
            .parquet(f"{path}/vectors")
            .select("side", "id", "n_ratings", "factors")
        )
        return cls(vectors, **{**metadata, "config": AlsConfig(**metadata["config"])})

    def _with_factors(
        self, pairs: DataFrame, with_activity: bool, is_stored: bool
    ) -> DataFrame:
        """Add ``user_factors`` and ``movie_factors``. Broadcast joins run last to avoid shuffling their vectors.

        If neither side is small enough to broadcast, only the most rated movies are, since they match most pairs.
        """
        row_bytes = _estimate_row_bytes(self.config.rank)

        def join_factors(
            df: DataFrame, vectors: DataFrame, n_vectors: int, output_col: str
        ) -> DataFrame:
            key = vectors.columns[0]
            activity_cols = (
                [col("n_ratings").alias("user_n_ratings")]
                if with_activity and key == "user_id"
                else []
            )
            vectors = vectors.select(
                key, col("factors").alias(output_col), *activity_cols
            )
            if is_stored and not is_broadcastable(n_vectors, row_bytes):
                vectors = prefilter_lookup(vectors, n_vectors, pairs, key)
            return join_lookup(
                df, broadcast_if_small(vectors, n_vectors, row_bytes), key, "left"
            )

        user_args = (self.users, self.n_users, "user_factors")
        movie_args = (self.movies, self.n_movies, "movie_factors")
        if is_broadcastable(self.n_movies, row_bytes):
            return join_factors(join_factors(pairs, *user_args), *movie_args)
        if is_broadcastable(self.n_users, row_bytes):
            return join_factors(join_factors(pairs, *movie_args), *user_args)
        broadcast_limit = max_broadcast_rows(row_bytes)
        total_ratings = self.movies.agg(F.sum("n_ratings")).first()[0]
        is_popular = col("n_ratings") * broadcast_limit > total_ratings
        joined = join_factors(
            join_factors(
                pairs, self.movies.filter(~is_popular), self.n_movies, "rare_factors"
            ),
            *user_args,
        )
        joined = join_factors(
            joined, self.movies.filter(is_popular), broadcast_limit, "movie_factors"
        )
        return joined.withColumn(
            "movie_factors", coalesce("movie_factors", "rare_factors")
        )

    def _side(self, side: str) -> DataFrame:
        return self.vectors.filter(col("side") == side).select(
            col("id").alias(f"{side}_id"), "n_ratings", "factors"
        )


def fit_als(ratings: DataFrame, config: AlsConfig = AlsConfig()) -> FactorModel:
    """Fit an ALS model to the valid ratings."""
    return fit_als_models(ratings, [config])[0]


def fit_als_models(
    ratings: DataFrame, configs: Sequence[AlsConfig]
) -> list[FactorModel]:
    """Fit one model per config, as ``fit_als`` would, at little more than the cost of a single fit.

    Salted configs with the same ``max_iter`` are trained together, with their vectors concatenated up to
    ``MAX_SHARED_RANKS``, so they share every scan, join and shuffle.
    """
    ratings = filter_valid_ratings(ratings).select(*USER_MOVIE_KEYS, "rating")
    totals = materialize(compute_rating_totals(ratings))
    shape = compute_matrix_shape(totals)
    vectors_by_config = {}
    for config in configs:
        if shape.n_ratings == 0:
            vectors_by_config[config] = create_literal_df(
                ratings.sparkSession, [], VECTORS_SCHEMA
            )
        elif config.solver == "mllib":
            vectors_by_config[config] = materialize(_fit_with_mllib(ratings, config))
        elif config not in vectors_by_config:
            batch = _select_compatible_configs(
                [
                    other
                    for other in dict.fromkeys(configs)
                    if other not in vectors_by_config
                ]
            )
            vectors_by_config.update(zip(batch, _fit_salted(ratings, totals, batch)))
    metadata = shape.mean_rating, shape.n_users, shape.n_movies, shape.n_ratings
    return [
        FactorModel(vectors_by_config[config], config, *metadata) for config in configs
    ]


def solve_vectors(
    model: FactorModel, ratings: DataFrame, side: str = "user"
) -> DataFrame:
    """Fit ``<side>_id, n_ratings, factors`` to the ratings, holding the model's vectors for the other side fixed."""
    fixed_vectors, n_fixed = (
        (model.movies, model.n_movies)
        if side == "user"
        else (model.users, model.n_users)
    )
    layout = build_layout(filter_valid_ratings(ratings), f"{side}_id")
    config = model.config
    ratings_with_factors = with_factors(
        layout,
        fixed_vectors,
        broadcast=is_broadcastable(n_fixed, _estimate_row_bytes(config.rank)),
    )
    gram = (
        None
        if config.implicit_alpha is None
        else gram_matrix(fixed_vectors, config.rank)
    )
    return solve_side(layout, ratings_with_factors, [config.objective], gram).drop(
        "squared_error"
    )


def upsert_vectors(
    model: FactorModel, side: str, solved_vectors: DataFrame
) -> FactorModel:
    """Return a copy of the model with the output of ``solve_vectors`` upserted by id."""
    updates = materialize(_to_vector_table(solved_vectors, side))
    update_keys = broadcast_if_small(
        updates.select("side", "id"), updates.count(), row_bytes=96
    )
    vectors = model.vectors.join(update_keys, ["side", "id"], "left_anti").unionByName(
        updates
    )
    return replace(
        model,
        vectors=vectors,
        **{f"n_{side}s": vectors.filter(col("side") == side).count()},
    )


def fold_in(model: FactorModel, ratings: DataFrame, side: str = "user") -> FactorModel:
    """Return a copy of the model with vectors added for new users or movies. Existing vectors are unchanged."""
    known_ids = (model.users if side == "user" else model.movies).select(f"{side}_id")
    new_id_ratings = materialize(
        join_lookup(
            ratings.select(*USER_MOVIE_KEYS, "rating"),
            known_ids,
            f"{side}_id",
            "left_anti",
        )
    )
    new_vectors = materialize(
        _to_vector_table(solve_vectors(model, new_id_ratings, side), side)
    )
    n_vectors = getattr(model, f"n_{side}s") + new_vectors.count()
    return replace(
        model,
        vectors=model.vectors.unionByName(new_vectors),
        **{f"n_{side}s": n_vectors},
    )


def _select_compatible_configs(pending: Sequence[AlsConfig]) -> list[AlsConfig]:
    """Return the first config and those that can be trained in the same pass."""
    batch = [pending[0]]
    for candidate in pending[1:]:
        within_rank_limit = (
            sum(config.rank for config in batch) + candidate.rank <= MAX_SHARED_RANKS
        )
        if within_rank_limit and (candidate.solver, candidate.max_iter) == (
            batch[0].solver,
            batch[0].max_iter,
        ):
            batch.append(candidate)
    return batch


def _fit_salted(
    ratings: DataFrame, totals: DataFrame, configs: Sequence[AlsConfig]
) -> list[DataFrame]:
    """Run salted ALS, initialising the user vectors from a hash of the seed and the user id."""

    def init_factors(user_id: Column) -> Column:
        seed_dims = [
            (lit(config.seed), lit(dim))
            for config in configs
            for dim in range(config.rank)
        ]
        return array(
            *(xxhash64(seed, user_id, dim) / 2.0**64 + 0.5 for seed, dim in seed_dims)
        )

    vectors = run_als_iterations(
        ratings,
        totals,
        [config.objective for config in configs],
        init_factors,
        configs[0].max_iter,
    )
    starts = accumulate((config.rank for config in configs), initial=1)
    return [
        vectors.withColumn("factors", F.slice("factors", start, config.rank))
        for start, config in zip(starts, configs)
    ]


def _fit_with_mllib(ratings: DataFrame, config: AlsConfig) -> DataFrame:
    index = index_ids(ratings)
    als_model = ALS(
        rank=config.rank,
        maxIter=config.max_iter,
        regParam=config.reg_param,
        seed=config.seed,
        implicitPrefs=config.implicit_alpha is not None,
        alpha=config.implicit_alpha or 0.0,
        numUserBlocks=config.n_blocks,
        numItemBlocks=config.n_blocks,
        userCol="user_index",
        itemCol="movie_index",
        ratingCol="rating",
    ).fit(index.encode(ratings))
    users, movies = (
        factors.selectExpr(
            f"'{side}' AS side",
            "CAST(id AS BIGINT) AS index",
            "CAST(features AS ARRAY<DOUBLE>) AS factors",
        )
        for side, factors in (
            ("user", als_model.userFactors),
            ("movie", als_model.itemFactors),
        )
    )
    return index.table.join(users.unionByName(movies), ["side", "index"]).drop("index")


def _to_vector_table(solved_vectors: DataFrame, side: str) -> DataFrame:
    return solved_vectors.selectExpr(
        f"'{side}' AS side", f"{side}_id AS id", "n_ratings", "factors"
    )


def _estimate_row_bytes(rank: int) -> int:
    return 48 + 8 * rank
