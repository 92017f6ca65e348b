"""Store a tokenized corpus as seekable Zstandard files, so readers decompress only the requested documents.

``<path>/files`` contains the data files, whose names sort in document order. ``<path>/catalogue`` is a
Parquet table mapping each document to its file. Spark commits it only after every file is fully written.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from reelrank.llm.batches import slice_by_weight
from reelrank.llm.corpus import normalize_documents
from reelrank.llm.seekable import SeekableFile, write_frames
from reelrank.llm.tokenization import TOKEN_ID_DTYPE, Encoder
from reelrank.llm.zstd_files import create_file, open_file
from reelrank.sources import files

CATALOGUE_SCHEMA = "file string, doc_id bigint, n_tokens bigint"

_TOKENS_PER_BATCH = 2**20


@dataclass(frozen=True)
class TokenStore:
    """A token store at ``path``, which executors must access via ``pyarrow.fs``: a mount, HDFS, S3, GCS or Azure."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str,
        end_id: int,
        id_col: str = "doc_id",
        text_col: str = "text",
        *,
        file_bytes: int = 256 * 2**20,
        level: int = 3,
    ) -> TokenStore:
        """Tokenize each document in full, append ``end_id`` and write a new store in ascending document id order.

        Tokens use two bytes if the vocabulary fits, otherwise four. Null or empty text yields only ``end_id``.
        Rows with a null id are dropped, and rows that share an id are treated as one document. Empty input
        produces a store with no data files.
        """
        spark = docs.sparkSession
        folder = files.qualify_path(spark, f"{path}/files")
        encoder = Encoder.from_file(spark, tokenizer_path, end_id)
        bytes_per_token = 2 if encoder.largest_id < 2**16 else 4

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoded = chain.from_iterable(
                zip(doc_ids.to_pylist(), np.split(tokens, offsets[1:-1]))
                for doc_ids, tokens, offsets in encoder.encode(batches)
            )
            for file_index, first_doc in enumerate(encoded):
                name = (
                    f"tokens-{TaskContext.get().partitionId():08d}-{file_index:06d}.zst"
                )
                with create_file(folder, name) as file:
                    doc_ids, n_tokens = write_frames(
                        file,
                        chain([first_doc], encoded),
                        bytes_per_token,
                        file_bytes,
                        level,
                    )
                yield pa.record_batch(
                    {
                        "file": pa.repeat(name, len(doc_ids)),
                        "doc_id": doc_ids,
                        "n_tokens": n_tokens,
                    }
                )

        sorted_docs = (
            normalize_documents(docs, id_col, text_col)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
        )
        sorted_docs.mapInArrow(write_files, CATALOGUE_SCHEMA).write.parquet(
            f"{path}/catalogue"
        )
        return cls(spark, path)

    @property
    def catalogue(self) -> DataFrame:
        """The catalogue table, with one ``file, doc_id, n_tokens`` row per document."""
        return self.spark.read.schema(CATALOGUE_SCHEMA).parquet(
            f"{self.path}/catalogue"
        )

    def read(self, requested_docs: DataFrame | None = None) -> DataFrame:
        """Read ``doc_id, start, ids`` for all documents, or only for those in ``requested_docs.doc_id``.

        ``start`` is the total token count of all documents with a smaller id; ``ids`` is packed as ``TOKEN_ID_DTYPE``.
        Unknown, null and duplicate ids are ignored. A corrupt frame fails the job only if it is requested.
        """
        folder = files.qualify_path(self.spark, f"{self.path}/files")
        token_counts = self.catalogue.groupBy("file").agg(
            F.sum("n_tokens").alias("n_tokens")
        )
        # The unpartitioned window is cheap: it has one row per file, not per document.
        token_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
        requests = token_counts.select("file", token_offset.alias("before"))
        if requested_docs is not None:
            matched = self.catalogue.join(
                requested_docs.select("doc_id").distinct(), "doc_id", "left_semi"
            )
            requests = requests.join(
                matched.groupBy("file").agg(collect_list("doc_id").alias("doc_ids")),
                "file",
            )

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for request in chain.from_iterable(
                batch.to_struct_array() for batch in batches
            ):
                yield from _read_file(folder, **request.as_py())

        partitioned_requests = requests.repartition(max(requests.count(), 1))
        return partitioned_requests.mapInArrow(
            read_files, "doc_id bigint, start bigint, ids binary"
        )


def _read_file(
    folder: str, file: str, before: int, doc_ids: list[int] | None = None
) -> Iterator[pa.RecordBatch]:
    with open_file(folder, file) as source:
        reader = SeekableFile(source)
        frames = (
            np.arange(len(reader.doc_ids))
            if doc_ids is None
            else np.flatnonzero(np.isin(reader.doc_ids, doc_ids))
        )
        for batch_slice in slice_by_weight(
            np.diff(reader.starts[frames], prepend=0), _TOKENS_PER_BATCH
        ):
            batch_frames = frames[batch_slice]
            ids = pa.array(
                [
                    reader.tokens(frame).astype(TOKEN_ID_DTYPE).tobytes()
                    for frame in batch_frames
                ],
                pa.binary(),
            )
            yield pa.record_batch(
                {
                    "doc_id": reader.doc_ids[batch_frames],
                    "start": before + reader.starts[batch_frames],
                    "ids": ids,
                }
            )
