"""Top-k ranking and row numbering that never sort a whole table, or a whole group, in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    shiftright,
    sort_array,
    struct,
)

from reelrank.sources.workspace import materialize

SortKeys = Sequence[Column | str]

# ``monotonically_increasing_id`` stores the row index in its low bits and the partition id in the rest.
_ROW_BITS = 33


def get_top_k(df: DataFrame, order_by: SortKeys, k: int) -> DataFrame:
    """Return the top ``k`` rows with a leading 1-based ``rank_no``. Each task emits only its local top ``k``."""
    top_k_df = df.orderBy(*order_by).limit(k)
    return top_k_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*"
    )


def get_top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: SortKeys, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with the group keys and ``rank_no`` before the other columns.

    Spark pushes a small row number limit below the shuffle, so a skewed group contributes at most
    ``k`` rows per input task. A larger ``k`` falls back to a distributed sort.
    """
    other_columns = [name for name in df.columns if name not in (*by, "rank_no")]
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            "rank_no", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        )
    else:
        ranked_df = with_row_number(df, order_by, "rank_no", by)
    return ranked_df.filter(col("rank_no") <= k).select(
        *by, col("rank_no").cast("int"), *other_columns
    )


def with_row_number(
    df: DataFrame, order_by: SortKeys, output_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive 1-based row number in the given order, globally or per group.

    Rows are sorted into range partitions and numbered within each. The numbers are then offset by
    the group's row count in earlier partitions. The sorted rows are materialized first, because
    range boundaries are sampled and could differ on recomputation.
    """
    sorted_df = materialize(
        df.orderBy(*by, *order_by).withColumn("serial", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("run", shiftright("serial", _ROW_BITS))
    partition_stats = sorted_df.groupBy(*by, "run").agg(
        count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    offset = F.sum("size").over(Window.partitionBy(*by).orderBy("run")) - col(
        "last_serial"
    )
    offsets = partition_stats.select(
        *(col(key).alias(f"of_{key}") for key in (*by, "run")), offset.alias("shift")
    )
    join_condition = expr(" AND ".join(f"{key} <=> of_{key}" for key in (*by, "run")))
    # Without group keys there is one offset per partition, which is small enough to broadcast.
    joined_df = sorted_df.join(offsets if by else broadcast(offsets), join_condition)
    other_columns = [column for column in df.columns if column != output_column]
    return joined_df.select(
        *other_columns, (col("serial") + col("shift")).alias(output_column)
    )


def collect_ranked_lists(
    ranked_df: DataFrame, by: str, **list_columns: str
) -> DataFrame:
    """Aggregate top-k rows into one row per group, with a rank-ordered array for each ``output_name=source_column``."""
    entries = sort_array(collect_list(struct("rank_no", *list_columns.values())))
    aggregated_df = ranked_df.groupBy(by).agg(entries.alias("entries"))
    return aggregated_df.select(
        by,
        *(
            col(f"entries.{column}").alias(name)
            for name, column in list_columns.items()
        ),
    )


def with_ranked_lists(
    df: DataFrame, ranked_df: DataFrame, by: str, **list_columns: str
) -> DataFrame:
    """Left join the output of ``collect_ranked_lists`` to ``df``. Unmatched rows get empty arrays."""
    joined_df = df.join(collect_ranked_lists(ranked_df, by, **list_columns), by, "left")
    return joined_df.withColumns(
        {name: coalesce(name, array()) for name in list_columns}
    )
