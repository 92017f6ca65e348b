"""Map 64-bit ids to contiguous 32-bit indexes. MLlib requires 32-bit ids, and hashing could cause collisions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelrank.operators.joins import broadcast_if_small, join_lookup
from reelrank.operators.ranking import with_row_number
from reelrank.operators.ratings import compute_support
from reelrank.sources.tables import write_table
from reelrank.sources.workspace import materialize


@dataclass(frozen=True)
class IdIndex:
    """A lookup table ``side, id, n_ratings, index`` of all users and movies, with the count of each."""

    table: DataFrame
    n_users: int
    n_movies: int

    def encode(self, pairs: DataFrame) -> DataFrame:
        """Add ``user_index`` and ``movie_index``, dropping rows with an id that is not indexed."""
        for side, n_ids in (("user", self.n_users), ("movie", self.n_movies)):
            lookup = self.table.filter(col("side") == side)
            lookup = lookup.selectExpr(
                f"id AS {side}_id", f"CAST(index AS INT) AS {side}_index"
            )
            pairs = join_lookup(pairs, broadcast_if_small(lookup, n_ids), f"{side}_id")
        return pairs


def index_ids(ratings: DataFrame, path: str | None = None) -> IdIndex:
    """Assign separate zero-based indexes, in id order, to the users and movies in the valid ratings.

    If ``path`` is given, the lookup table is written there, partitioned by side.
    """
    indexed = with_row_number(
        compute_support(ratings), ["id"], "index", by=["side"]
    ).withColumn("index", col("index") - 1)
    table = (
        write_table(indexed, path, partition_by="side")
        if path
        else materialize(indexed)
    )
    return IdIndex(
        table,
        *table.selectExpr(
            "count_if(side = 'user')", "count_if(side = 'movie')"
        ).first(),
    )
