"""Connected components of the user-movie graph. No rating links two, so no data supports predictions across them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from reelrank.functions.ratings import USER_MOVIE_KEYS
from reelrank.operators.joins import join_lookup
from reelrank.operators.ratings import filter_valid_ratings
from reelrank.sources.workspace import materialize


def find_rating_components(ratings: DataFrame) -> DataFrame:
    """Return ``side, id, component_id, n_users, n_movies``, identifying each component by its minimum movie id.

    Each user is first contracted into their rated movie with the lowest id, leaving a smaller graph of movies only.
    """
    edges = filter_valid_ratings(ratings).select(*USER_MOVIE_KEYS)
    anchors = materialize(
        edges.groupBy("user_id").agg(F.min("movie_id").alias("anchor"))
    )
    roots = find_connected_components(
        join_lookup(edges, anchors, "user_id").selectExpr(
            "movie_id AS high", "anchor AS low"
        )
    )

    users = anchors.selectExpr("'user' AS side", "user_id AS id", "anchor AS node")
    movies = (
        edges.select("movie_id")
        .distinct()
        .selectExpr("'movie' AS side", "movie_id AS id", "movie_id AS node")
    )
    members = join_lookup(users.unionByName(movies), roots, "node", "left")
    members = members.select(
        "side", "id", coalesce("root", "node").alias("component_id")
    )
    component_sizes = members.groupBy("component_id").agg(
        count_if(col("side") == "user").alias("n_users"),
        count_if(col("side") == "movie").alias("n_movies"),
    )
    return join_lookup(members, component_sizes, "component_id")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node, where the root is the minimum node in its component.

    ``edges`` has the columns ``high, low``. Alternates the large-star and small-star steps of Kiveris et al. (2014),
    which shorten paths by a constant factor per round. Each step is a grouped minimum and a join, so high-degree
    nodes are not a bottleneck.
    """
    edges = materialize(_drop_self_loops_and_duplicates(edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "root")


def _drop_self_loops_and_duplicates(edges: DataFrame) -> DataFrame:
    return edges.filter(col("high") != col("low")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    new_low = coalesce("lowest", "low")
    return (
        join_lookup(edges, min_neighbours, "low", "left")
        .select("high", new_low.alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        join_lookup(edges, min_neighbours, "high")
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg((F.max("is_high") & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
