"""Cluster-based recommendation: cluster users by latent factors and recommend each cluster's top-rated movies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from reelrank.functions.ratings import USER_MOVIE_KEYS
from reelrank.functions.scores import score_sort_keys, bayesian_average
from reelrank.operators.factorization import FactorModel
from reelrank.operators.joins import join_lookup
from reelrank.operators.ranking import with_row_number
from reelrank.operators.ratings import filter_valid_ratings
from reelrank.operators.unseen import first_unseen
from reelrank.sources.tables import create_literal_df
from reelrank.sources.workspace import materialize

_CENTROIDS_SCHEMA = "cluster_id int, centre array<double>"


@dataclass(frozen=True)
class UserClusters:
    """The model's ``users`` with their assigned ``cluster_id``, and each cluster's centroid (``centre``)."""

    users: DataFrame
    centres: DataFrame


def cluster_users(
    model: FactorModel, n_clusters: int = 8, weight_by_activity: bool = False
) -> UserClusters:
    """Cluster the user factor vectors with k-means.

    ``weight_by_activity`` weights users by their rating count, so that the centroids reflect users with
    well-estimated preferences rather than the many who rated a single movie.
    """
    spark = model.vectors.sparkSession
    if model.n_users == 0:
        return UserClusters(
            model.users.withColumn("cluster_id", lit(0)),
            create_literal_df(spark, [], _CENTROIDS_SCHEMA),
        )
    weight = col("n_ratings") if weight_by_activity else lit(1)
    points = model.users.withColumns(
        {"features": array_to_vector(col("factors")), "weight": weight}
    )
    kmeans = KMeans(
        k=n_clusters,
        seed=model.config.seed,
        weightCol="weight",
        predictionCol="cluster_id",
    ).fit(points)
    centroids = [
        {"cluster_id": index, "centre": centroid.tolist()}
        for index, centroid in enumerate(kmeans.clusterCenters())
    ]
    return UserClusters(
        kmeans.transform(points).drop("features", "weight"),
        create_literal_df(spark, centroids, _CENTROIDS_SCHEMA),
    )


def recommend_by_cluster(
    ratings: DataFrame, members: DataFrame, n: int = 10, prior_weight: float = 20
) -> DataFrame:
    """Return the top ``n`` unrated movies per ``user_id, cluster_id``, ranked by Bayesian average in the cluster."""
    members = materialize(members.select("user_id", "cluster_id"))
    rated = materialize(
        join_lookup(
            filter_valid_ratings(ratings).select(*USER_MOVIE_KEYS, "rating"),
            members,
            "user_id",
        )
    )
    totals = rated.groupBy("cluster_id", "movie_id").agg(
        count("*").alias("size"), F.sum("rating").alias("total")
    )
    cluster_means = totals.groupBy("cluster_id").agg(
        (F.sum("total") / F.sum("size")).alias("mean")
    )
    score = bayesian_average(col("total"), col("size"), col("mean"), prior_weight)
    scores = join_lookup(totals, cluster_means, "cluster_id").select(
        "cluster_id", "movie_id", score.alias("score")
    )
    ranking = with_row_number(
        scores, score_sort_keys("score", "movie_id"), "position", by=["cluster_id"]
    )
    return first_unseen(members, ranking, rated, n, ["cluster_id"])
