"""Skew-resistant joins for data where one user or movie accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

BROADCAST_BYTES = 64 * 2**20

_KEYS_PER_WORD = 16

# One-to-one SQL transform for each join key type; integer keys use bitwise NOT.
_IMAGES = {"string": "binary", "timestamp": "unix_micros", "date": "unix_date"}


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table that has few rows per key.

    Adaptive query execution (AQE) splits a hot key across tasks, but only if both sides are shuffled for
    this join alone. It skips the optimisation when an adjacent aggregate or window shares the partitioning,
    as in the common case of a table joined to its own per-key totals. Joining on a one-to-one transform
    of the key prevents that reuse. Null keys never match.
    """
    keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"lookup_{key}" for key in keys}
    dtypes = dict(lookup.dtypes)
    transforms = {key: _IMAGES.get(dtypes[key], "~") for key in keys}
    condition = " AND ".join(
        f"{transforms[key]}({key}) = {transforms[key]}({alias})"
        for key, alias in aliases.items()
    )
    return df.join(lookup.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def is_broadcastable(n_rows: int, row_bytes: int = 32) -> bool:
    """Return whether a table of this size fits within the broadcast threshold."""
    return n_rows * row_bytes <= BROADCAST_BYTES


def max_broadcast_rows(row_bytes: int) -> int:
    """Return the number of rows of this size that fit within the broadcast threshold."""
    return BROADCAST_BYTES // row_bytes


def broadcast_if_small(df: DataFrame, n_rows: int, row_bytes: int = 32) -> DataFrame:
    """Add a broadcast hint if ``df`` fits within the broadcast threshold; otherwise return it unchanged."""
    return broadcast(df) if is_broadcastable(n_rows, row_bytes) else df


def prefilter_lookup(
    lookup: DataFrame, n_keys: int, df: DataFrame, key: str
) -> DataFrame:
    """Filter a lookup table with ``n_keys`` integer keys to those present in ``df``, allowing some false positives.

    Uses a bitmap of hashed keys that is always small enough to broadcast, so the lookup table is not shuffled.
    """
    n_words = max(1, min(n_keys // _KEYS_PER_WORD, max_broadcast_rows(row_bytes=64)))
    key_hash = xxhash64(col(key).cast("long"))
    word_idx = pmod(shiftright(key_hash, 6), n_words)
    bit_idx = pmod(key_hash, 64).cast("int")
    bitmask = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_idx))
    bitmap = df.groupBy(word_idx.alias("asked_word")).agg(bitmask.alias("asked_bits"))
    return lookup.join(
        broadcast(bitmap),
        (word_idx == col("asked_word")) & (getbit("asked_bits", bit_idx) == 1),
        "semi",
    )
