"""Pack tokenized documents into fixed-length training sequences, splitting only documents that exceed that length.

Pieces are hash-partitioned, and each partition is packed with best-fit decreasing. A partition that meets
its lower bound is certified optimal and is final. The others reshuffle and repack the pieces of their
underfilled sequences. Packing uses only the lengths; the tokens stay in storage.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    expr,
    lit,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
)

from reelrank.functions.hashing import hash_partition_id
from reelrank.llm.bin_packing import best_fit_decreasing, lower_bound
from reelrank.llm.scratch import join_stored_lookup, materialize_table
from reelrank.llm.tokenization import TOKEN_ID_DTYPE
from reelrank.operators.joins import is_broadcastable

_PIECE_KEYS = ["doc_id", "piece"]
_CERTIFICATE_COLUMNS = ["exchange", "partition", "n_sequences", "lower_bound"]
_PLACEMENT_SCHEMA = (
    "doc_id bigint, piece int, length bigint, sequence_id bigint, offset bigint, filled bigint, "
    "exchange int, partition int, n_sequences bigint, lower_bound bigint"
)

# Sequence id layout, from high to low bits: exchange round, partition, bin index within the partition.
_EXCHANGE_SHIFT, _PARTITION_SHIFT = 56, 24


@dataclass(frozen=True)
class Packing:
    """Packing result: ``pieces`` with their ``sequence_id`` and ``offset``, and per-partition ``certificates``.

    A certificate is ``exchange, partition, n_sequences, lower_bound``; exchange 0 is the initial packing round.
    """

    pieces: DataFrame
    certificates: DataFrame

    def sequences(self) -> DataFrame:
        """Build training sequences as ``sequence_id, length, doc_ids, offsets, ids``. The pieces must have ``ids``."""
        parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
            "parts"
        )
        grouped = self.pieces.groupBy("sequence_id").agg(
            F.sum("length").alias("length"), parts
        )
        return grouped.select(
            "sequence_id",
            "length",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )


def split_into_pieces(tokens: DataFrame, capacity: int) -> DataFrame:
    """Split ``doc_id, ids`` into ``doc_id, piece, start, length, ids``. Only a document's last piece can be partial."""
    token_bytes = TOKEN_ID_DTYPE.itemsize
    starts = sequence(
        lit(0), expr(f"octet_length(ids) DIV {token_bytes}") - 1, lit(capacity)
    )
    pieces = tokens.where(octet_length("ids") > 0)
    pieces = pieces.select("doc_id", "ids", posexplode(starts).alias("piece", "start"))
    pieces = pieces.withColumn(
        "ids",
        substring(
            "ids", (col("start") * token_bytes + 1).cast("int"), capacity * token_bytes
        ),
    )
    return pieces.select(
        *_PIECE_KEYS,
        "start",
        expr(f"octet_length(ids) DIV {token_bytes}").alias("length"),
        "ids",
    )


def pack(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = 20_000,
    max_exchanges: int = 3,
) -> Packing:
    """Assign every piece to a sequence of at most ``capacity`` tokens, at contiguous offsets starting from 0.

    ``pieces`` has one row per ``doc_id, piece``, with a ``length`` from 1 to the capacity, as returned by
    ``split_into_pieces``. Other columns are preserved, but ``sequence_id`` and ``offset`` are replaced.
    Ties are broken by id and pieces are hash-partitioned, so the result is the same on any cluster. An exchange
    never increases the sequence count. Exchanges stop when fewer than two partitions exceed their lower bound.
    """
    if (
        capacity < 1
        or not 0 < partition_pieces < 2 ** (_PARTITION_SHIFT - 1)
        or not 0 <= max_exchanges < 128
    ):
        raise ValueError("capacity, partition_pieces or max_exchanges is out of range.")
    pieces = materialize_table(pieces.drop("sequence_id", "offset"), "pieces")
    n_pieces = pieces.count()

    def run_round(
        df: DataFrame, n_rows: int, exchange: int, *keys: Column | str
    ) -> DataFrame:
        partitioned = df.withColumn(
            "partition",
            hash_partition_id(max(math.ceil(n_rows / partition_pieces), 1), *keys),
        )
        packed = partitioned.groupBy("partition").applyInPandas(
            lambda pdf: _pack_partition(pdf, capacity, exchange), _PLACEMENT_SCHEMA
        )
        return materialize_table(packed, "placements")

    needs_repacking = (col("n_sequences") > col("lower_bound")) & (
        col("filled") < capacity
    )
    rounds = [
        run_round(pieces.select(*_PIECE_KEYS, "length"), n_pieces, 0, *_PIECE_KEYS)
    ]
    for exchange in range(1, max_exchanges + 1):
        candidates = rounds[-1].where(needs_repacking)
        n_candidates, n_partitions = candidates.agg(
            count("*"), count_distinct("partition")
        ).first()
        if n_partitions < 2:
            break
        rounds.append(
            run_round(
                candidates.select(*_PIECE_KEYS, "length", "sequence_id"),
                n_candidates,
                exchange,
                "sequence_id",
            )
        )

    placements = reduce(
        DataFrame.union,
        [*(round_df.where(~needs_repacking) for round_df in rounds[:-1]), rounds[-1]],
    )
    placed_pieces = join_stored_lookup(
        pieces,
        placements.select(*_PIECE_KEYS, "sequence_id", "offset"),
        _PIECE_KEYS,
        small=is_broadcastable(n_pieces, 64),
    )
    return Packing(
        placed_pieces,
        reduce(DataFrame.union, rounds).select(_CERTIFICATE_COLUMNS).distinct(),
    )


def _pack_partition(pieces: pd.DataFrame, capacity: int, exchange: int) -> pd.DataFrame:
    """Pack one partition, keeping any existing grouping if it uses fewer sequences than the new packing."""
    pieces = pieces.sort_values(_PIECE_KEYS, ignore_index=True)
    if not pieces["length"].between(1, capacity).all():
        raise ValueError(f"Every piece must have from 1 to {capacity} tokens.")
    lengths = pieces["length"].to_numpy()
    bins = best_fit_decreasing(lengths, capacity)
    if "sequence_id" in pieces:
        bins = min(bins, pd.factorize(pieces["sequence_id"])[0], key=np.max)
    lengths_by_bin = pieces["length"].groupby(bins)
    return pieces.assign(
        sequence_id=(exchange << _EXCHANGE_SHIFT)
        + (int(pieces["partition"][0]) << _PARTITION_SHIFT)
        + bins,
        offset=lengths_by_bin.cumsum() - lengths,
        filled=lengths_by_bin.transform("sum"),
        exchange=exchange,
        n_sequences=bins.max() + 1,
        lower_bound=lower_bound(lengths, capacity),
    )
