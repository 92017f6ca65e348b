"""Select each user's top unseen movies from rankings shared by many users.

To avoid joining users to entire rankings, seen positions are encoded as bitmasks, one per page of 64
positions, whose first zero bits give the top unseen positions. The first page is enough for most
users. For the rest, cost is linear in the number of seen movies, regardless of depth in the ranking.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    explode,
    getbit,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from reelrank.operators.joins import broadcast_if_small, join_lookup
from reelrank.operators.ranking import get_top_k_per_group
from reelrank.sources.workspace import materialize

_PAGE_SIZE = 64


def first_unseen(
    user_lists: DataFrame,
    ranking: DataFrame,
    seen: DataFrame,
    n: int,
    list_keys: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``n`` unseen movies for each user and ranked list.

    ``ranking`` has a 1-based ``position`` for each ``movie_id``, per list if ``list_keys`` is given.
    ``user_lists`` has one row per ``user_id`` and list. ``seen`` has ``user_id, movie_id`` (duplicates
    allowed), plus the list keys if a movie can appear in more than one list. The result has the
    ``user_lists`` columns, ``rank_no`` and the ``ranking`` columns except ``position``.
    """
    user_list_keys = ["user_id", *list_keys]
    top_entries = materialize(ranking.filter(col("position") <= _PAGE_SIZE))
    top_entries = broadcast_if_small(
        top_entries, top_entries.count() if list_keys else _PAGE_SIZE
    )
    first_page_masks = (
        _build_seen_bitmasks(seen, top_entries, list_keys)
        .groupBy(*user_list_keys)
        .agg(bit_or("taken").alias("taken"))
    )
    first_pages = materialize(
        user_lists.join(first_page_masks, user_list_keys, "left").fillna({"taken": 0})
    )

    has_enough_unseen = _PAGE_SIZE - bit_count("taken") >= n
    pages = first_pages.filter(has_enough_unseen).withColumns(
        {"page": lit(0), "free_before": lit(0)}
    )
    unseen = _select_unseen_entries(pages, top_entries, n, list_keys)
    multi_page_lists = first_pages.filter(~has_enough_unseen).drop("taken")
    if n_multi_page := multi_page_lists.count():
        multi_page_users = broadcast_if_small(
            multi_page_lists.select("user_id").distinct(), n_multi_page
        )
        seen_masks = _build_seen_bitmasks(
            join_lookup(seen, multi_page_users, "user_id", "left_semi"),
            ranking,
            list_keys,
        )
        unseen = unseen.unionByName(
            _select_unseen_entries(
                _find_candidate_pages(multi_page_lists, seen_masks, n, user_list_keys),
                ranking,
                n,
                list_keys,
            )
        )
    return unseen


def _build_seen_bitmasks(
    seen: DataFrame, ranking: DataFrame, list_keys: Sequence[str]
) -> DataFrame:
    """Return the ``page`` and single-bit ``taken`` mask of each seen movie in the ranking."""
    join_keys = ["movie_id", *(key for key in list_keys if key in seen.columns)]
    positions = join_lookup(
        seen.select("user_id", *join_keys),
        ranking.select(*list_keys, "movie_id", "position"),
        join_keys,
    )
    page_expr = f"(position - 1) DIV {_PAGE_SIZE} AS page"
    mask_expr = f"shiftleft(1L, int((position - 1) % {_PAGE_SIZE})) AS taken"
    return positions.selectExpr("user_id", *list_keys, page_expr, mask_expr)


def _find_candidate_pages(
    user_lists: DataFrame, seen_masks: DataFrame, n: int, user_list_keys: list[str]
) -> DataFrame:
    """Find the pages containing the first ``n`` unseen positions for each user and list.

    Only the first page, pages with a seen movie and the pages shortly after them can qualify.
    ``free_before`` is the number of unseen positions on earlier pages.
    """
    first_pages = user_lists.selectExpr(*user_list_keys, "0L AS page", "0L AS taken")
    pages = (
        seen_masks.unionByName(first_pages)
        .withColumn("ahead", explode(sequence(lit(0), lit(math.ceil(n / _PAGE_SIZE)))))
        .groupBy(*user_list_keys, (col("page") + col("ahead")).alias("page"))
        .agg(bit_or(when(col("ahead") == 0, col("taken")).otherwise(0)).alias("taken"))
    )
    n_unseen = _PAGE_SIZE - bit_count("taken")
    pages = get_top_k_per_group(
        pages.filter(n_unseen > 0), user_list_keys, ["page"], n
    ).drop("rank_no")
    n_unseen_before = (
        F.sum(n_unseen).over(Window.partitionBy(*user_list_keys).orderBy("page"))
        - n_unseen
    )
    return user_lists.join(
        pages.withColumn("free_before", n_unseen_before.cast("int")), user_list_keys
    ).filter(col("free_before") < n)


def _select_unseen_entries(
    pages: DataFrame, ranking: DataFrame, n: int, list_keys: Sequence[str]
) -> DataFrame:
    """Return the ranking entries at the zero bits of the page masks, up to ``n`` per user and list."""
    passthrough_columns = pages.drop("page", "taken", "free_before").columns
    bit_indices = sequence(lit(0), least(lit(_PAGE_SIZE), bit_count("taken") + n) - 1)
    unseen_bits = F.slice(
        F.filter(bit_indices, lambda bit: getbit("taken", bit) == 0),
        1,
        n - col("free_before"),
    )
    unseen_positions = pages.select(
        "*", posexplode(unseen_bits).alias("offset", "bit")
    ).selectExpr(
        *passthrough_columns,
        "free_before + offset + 1 AS rank_no",
        f"page * {_PAGE_SIZE} + bit + 1 AS position",
    )
    return join_lookup(unseen_positions, ranking, [*list_keys, "position"]).drop(
        "position"
    )
