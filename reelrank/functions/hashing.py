"""Deterministic hashes for assigning rows to splits, folds and partitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, pmod, substring, xxhash64

MD5_RANGE = 2**32


def md5_hash32(*cols: Column | str) -> Column:
    """Return the first 32 bits of the MD5 of the colon-separated column values.

    Any SQL engine can compute the same hash, so other tools can reproduce a split.
    """
    digest = md5(concat_ws(":", *cols))
    return conv(substring(digest, 1, 8), 16, 10).cast("long")


def seeded_bucket(seed: int, n_buckets: int, *keys: str) -> Column:
    """Return a bucket from 0 to ``n_buckets - 1`` that depends only on the seed and the keys."""
    return (md5_hash32(lit(seed), *keys) % n_buckets).cast("int")


def hash_partition_id(n_partitions: Column | int, *keys: Column | str) -> Column:
    """Spread keys evenly over ``n_partitions`` partitions with a cheap hash, to divide work among tasks."""
    return pmod(xxhash64(*keys), n_partitions).cast("int")
