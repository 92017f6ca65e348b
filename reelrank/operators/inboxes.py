"""Share rows between tasks through a bucketed table, writing one copy per group of tasks instead of one per task.

Blocks are assigned round-robin to inboxes, the buckets of the table. A block's index within its inbox is its lane.
Each lane scans the table and filters for its own rows, which avoids a shuffle. Reading the lanes in order yields
partitions in block order.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, getbit, lit, pmod

from reelrank.sources.workspace import ScratchDirectory

MIN_INBOXES = 2

# Upper bound on the number of times a row is scanned.
MAX_LANES = 16


def n_inboxes(n_blocks: int) -> int:
    """Return the number of inboxes (buckets) used for ``n_blocks`` blocks."""
    return min(n_blocks, max(MIN_INBOXES, math.ceil(n_blocks / MAX_LANES)))


def n_lanes(n_blocks: int) -> int:
    """Return the maximum number of blocks per inbox."""
    return math.ceil(n_blocks / n_inboxes(n_blocks))


class Inboxes:
    """A temporary bucketed table holding rows for ``n_blocks`` blocks. Call ``close`` to delete it.

    Each row is written to the inbox of its ``block``. The ``readers`` bitmask selects the lanes that read it, relative
    to that block's lane. Without that column, each row belongs only to its ``block`` and the table is partitioned by
    block, so any task can write the row and no other block opens its file.
    """

    def __init__(self, spark: SparkSession, n_blocks: int):
        self.spark = spark
        self.n_blocks = n_blocks
        self.n_lanes = n_lanes(n_blocks)
        self._table = f"inboxes_{uuid.uuid4().hex}"
        self._folder = ScratchDirectory(spark, "inboxes")
        self._keys = _find_bucket_keys(spark, n_inboxes(n_blocks))

    def fill(self, df: DataFrame) -> None:
        """Write the rows, bucketed by an added ``inbox`` key. The instance must be new or closed."""
        keyed = df.withColumn("inbox", lit(self._keys)[self._block() % len(self._keys)])
        writer = keyed.write.bucketBy(len(self._keys), "inbox")
        partition_col = None if "readers" in df.columns else "block"
        writer.saveAsTable(
            self._table,
            format="parquet",
            partitionBy=partition_col,
            path=self._folder.path,
        )

    def lane(self, lane: int) -> DataFrame:
        """Read the rows of the given lane, which covers one block per inbox."""
        df = self.spark.table(self._table)
        n_inboxes = len(self._keys)
        if "readers" not in df.columns:
            return df.filter(
                col("block").between(lane * n_inboxes, (lane + 1) * n_inboxes - 1)
            )
        lane_mask = call_function(
            "shiftleft", col("readers"), (self._block() / n_inboxes).cast("int")
        )
        return df.filter(getbit(lane_mask, lit(lane)) == 1)

    def close(self) -> None:
        """Drop the table and delete its files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._table}")
        self._folder.remove()

    def _block(self) -> Column:
        return pmod("block", self.n_blocks)


def _find_bucket_keys(spark: SparkSession, n_buckets: int) -> list[int]:
    """Find one integer key that hashes to each bucket, in bucket order, so that each inbox gets its own tasks."""
    candidates = spark.range(0, 64 * n_buckets, 1, 1).selectExpr("int(id) AS key")
    return [
        key
        for _, key in sorted(
            candidates.groupBy(pmod(F.hash("key"), n_buckets)).min("key").collect()
        )
    ]
