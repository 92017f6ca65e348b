"""Dense search for targets with many duplicate vectors, such as all users who gave one popular movie four stars.

Targets with identical vectors form a family and are ranked by id within it. Only a family's lowest ids are searched,
so query cost is independent of family size. The few queries that exclude most of those ids scan the remaining members.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, size, when

from reelrank.functions.scores import dot_product, count_shared_nonzero
from reelrank.operators.joins import broadcast_if_small, join_lookup
from reelrank.operators.ranking import with_row_number
from reelrank.operators.search.dense import (
    MatchCriteria,
    best_dot_products,
    fits_single_region,
)
from reelrank.operators.unseen import first_unseen
from reelrank.sources.workspace import materialize


def find_top_targets(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    exclusions: DataFrame,
    admission: MatchCriteria = MatchCriteria(),
    sizes: tuple[int, int] | None = None,
    coarseness: int = 1,
    bars_repeat: bool = True,
) -> DataFrame:
    """Return the same matches as ``best_dot_products``, grouping duplicate vectors if the search is large enough to benefit."""
    sizes = sizes or (queries.count(), targets.count())
    search = partial(best_dot_products, coarseness=coarseness, bars_repeat=bars_repeat)
    if fits_single_region(*sizes):
        return search(queries, targets, k, exclusions, admission, sizes)

    member_limit = 2 * k
    is_large = col("size") > member_limit
    families = targets.groupBy("vector").agg(
        F.min("target_id").alias("family"), count("*").alias("size")
    )
    families = materialize(families.withColumn("vector", when(is_large, col("vector"))))
    n_distinct, n_large, n_search_targets, n_dims = families.agg(
        count("*"),
        count_if(is_large),
        F.sum(least("size", lit(member_limit))),
        F.max(size("vector")),
    ).first()
    if not n_large:
        return search(queries, targets, k, exclusions, admission, sizes, n_distinct)

    large_families = broadcast_if_small(
        families.filter(is_large).drop("size"), n_large, 48 + 8 * n_dims
    )
    members = targets.join(large_families, "vector").select("target_id", "family")
    members = materialize(
        with_row_number(members, ["target_id"], "position", by=["family"])
    )
    top_members = members.filter(col("position") <= member_limit).drop("position")
    search_targets = targets.join(large_families, "vector", "left_anti").unionByName(
        top_members.join(large_families, "family").drop("family")
    )
    search_targets = materialize(search_targets.select("target_id", "vector"))

    top_member_exclusions = join_lookup(
        exclusions, broadcast_if_small(top_members, n_large * member_limit), "target_id"
    )
    exclusion_counts = top_member_exclusions.groupBy("query_id", "family").count()
    fallback_pairs = materialize(
        exclusion_counts.filter(col("count") > member_limit - k).drop("count")
    )
    fallback_matches = None
    if n_fallback_pairs := fallback_pairs.count():
        fallback_pairs = broadcast_if_small(fallback_pairs, n_fallback_pairs)
        candidates = join_lookup(
            queries.join(fallback_pairs, "query_id"),
            large_families.withColumnRenamed("vector", "traits"),
            "family",
        )
        candidates = candidates.filter(
            count_shared_nonzero("vector", "traits", n_dims) >= admission.min_shared
        )
        candidates = candidates.select(
            "query_id", "family", dot_product("vector", "traits", n_dims).alias("score")
        )
        fallback_exclusions = join_lookup(
            exclusions, fallback_pairs.select("query_id"), "query_id", "left_semi"
        )
        fallback_matches = _scan_remaining_members(
            materialize(candidates.filter(col("score") > admission.above)),
            members,
            fallback_exclusions,
            k,
            member_limit,
        )
    sizes = sizes[0], n_search_targets
    return search(
        queries,
        search_targets,
        k,
        exclusions,
        admission,
        sizes,
        n_distinct,
        fallback_matches,
    )


def _scan_remaining_members(
    candidates: DataFrame,
    members: DataFrame,
    exclusions: DataFrame,
    k: int,
    member_limit: int,
) -> DataFrame:
    """Find the first ``k`` non-excluded members for each ``query_id, family, score`` and return those past ``member_limit``."""
    column_mapping = {"query_id": "user_id", "target_id": "movie_id"}
    eligible = first_unseen(
        *(
            df.withColumnsRenamed(column_mapping)
            for df in (candidates, members, exclusions)
        ),
        k,
        ["family"],
    )
    remaining = eligible.join(
        members.filter(col("position") > member_limit).selectExpr(
            "target_id AS movie_id"
        ),
        "movie_id",
    )
    return remaining.selectExpr(
        "bigint(user_id) AS query_id", "bigint(movie_id) AS target_id", "score"
    )
