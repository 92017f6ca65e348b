"""Archive web pages as ``.warc.zst`` files, and read them back.

Each record is a separate Zstandard frame, which allows random access by offset. Small frames compress
poorly on their own, so they share a dictionary trained on the archive's records and stored in a skippable
frame at the start of each file. ``<path>/files`` holds the files. ``<path>/catalogue`` is a Parquet table of
record locations, which Spark commits only after every file is fully written.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain
from typing import Any

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    floor,
    octet_length,
    sha2,
    sort_array,
    substring,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reelrank.llm.batches import SLICE_BYTES, slice_by_weight
from reelrank.llm.corpus import normalize_documents_with_rows
from reelrank.llm.scratch import join_stored_lookup, fits_broadcast, materialize_table
from reelrank.llm.warc_records import format_record, parse_record
from reelrank.llm.zstd_files import (
    CorruptFileError,
    create_file,
    open_file,
    read_skippable_frame,
    encode_skippable_frame,
)
from reelrank.operators.joins import join_lookup
from reelrank.sources import files

# Magic number of the dictionary frame, as defined by the Zstandard for WARC specification.
DICTIONARY_MAGIC = 0x184D2A5D

CATALOGUE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class WarcSettings:
    """Settings for writing an archive.

    Identical payloads of at least ``revisit_bytes`` are deduplicated. The dictionary is limited to
    ``dictionary_bytes`` and trained on ``sample_records`` records sampled by hash, with each payload truncated
    to ``sample_bytes``. The sample affects only the compression ratio.
    """

    revisit_bytes: int = 100
    dictionary_bytes: int = 110 * 1024
    sample_records: int = 2000
    sample_bytes: int = 16 * 1024
    file_bytes: int = 2**30
    level: int = 3


@dataclass(frozen=True)
class WarcArchive:
    """The archive at ``path``, which executors must reach through ``pyarrow.fs``: a mount, HDFS, S3, GCS or Azure."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        path: str,
        settings: WarcSettings = WarcSettings(),
        captured_at: datetime | None = None,
    ) -> WarcArchive:
        """Write one record per ``page_id, url, html`` row to a new archive, dated ``captured_at`` (default: now).

        The payload is the full HTML in UTF-8, or empty if null. Among duplicate payloads, the smallest page id is
        written as the response and the others as revisit records. A null or empty URL is written as
        ``about:blank``. Rows with a null id are dropped and the rest are deduplicated by id. Empty input
        produces no WARC files.
        """
        spark = pages.sparkSession
        folder = files.qualify_path(spark, f"{path}/files")
        date = (
            (captured_at or datetime.now())
            .astimezone(timezone.utc)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        pages = normalize_documents_with_rows(
            pages.select("page_id", "url", "html"), "page_id", "html"
        ).select(
            col("doc_id").alias("page_id"),
            col("row.url").cast("string").alias("url"),
            col("text").cast("binary").alias("payload"),
            octet_length("text").alias("payload_bytes"),
            sha2("text", 256).alias("payload_digest"),
        )
        dictionary = _train_dictionary(pages, date, settings)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            compression_dict = zstandard.ZstdCompressionDict(dictionary)
            compressor = zstandard.ZstdCompressor(
                settings.level, compression_dict, write_checksum=True
            )
            frames = (
                (page["page_id"], compressor.compress(format_record(page, date)))
                for page in _iter_rows(batches)
            )
            for file_index, first_frame in enumerate(frames):
                name = f"pages-{TaskContext.get().partitionId():08d}-{file_index:06d}.warc.zst"
                yield _write_file(
                    folder,
                    name,
                    dictionary,
                    chain([first_frame], frames),
                    settings.file_bytes,
                )

        revisits = _find_revisits(pages, settings.revisit_bytes)
        can_broadcast = fits_broadcast(
            revisits, 64 + zeroifnull(octet_length("refers_to_url"))
        )
        # Sort so that task retries write byte-identical output.
        records = join_stored_lookup(
            pages, revisits, "page_id", "left", can_broadcast
        ).sortWithinPartitions("page_id")
        records.mapInArrow(
            write_files, from_arrow_schema(CATALOGUE_SCHEMA)
        ).write.parquet(f"{path}/catalogue")
        return cls(spark, path)

    @property
    def catalogue(self) -> DataFrame:
        """The location of each record's frame, as ``page_id, file, offset, length``."""
        return self.spark.read.schema(from_arrow_schema(CATALOGUE_SCHEMA)).parquet(
            f"{self.path}/catalogue"
        )

    def read(self, page_ids: DataFrame | None = None) -> DataFrame:
        """Read all pages, or only those in ``page_ids.page_id``, into a DataFrame with ``RECORDS_SCHEMA``.

        A revisit record has the size and digest of the full payload, and a null ``payload``. A corrupt record
        fails the job only if it is requested.
        """
        folder = files.qualify_path(self.spark, f"{self.path}/files")
        locations = self.catalogue
        if page_ids is not None:
            locations = locations.join(
                page_ids.select("page_id").distinct(), "page_id", "left_semi"
            )
        splits = locations.groupBy("file", floor(col("offset") / SLICE_BYTES))
        splits = splits.agg(
            sort_array(collect_list(array("offset", "length"))).alias("frames")
        )

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return chain.from_iterable(
                _read_frames(folder, **split) for split in _iter_rows(batches)
            )

        # Set the partition count explicitly, since AQE would underestimate the work from these small metadata rows.
        repartitioned = splits.select("file", "frames").repartition(
            int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        return repartitioned.mapInArrow(read_files, from_arrow_schema(RECORDS_SCHEMA))


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``page_id, refers_to, refers_to_url`` for pages that duplicate the payload of a smaller page id."""
    digests = pages.where(col("payload_bytes") >= min_bytes).select(
        "page_id", "url", "payload_digest"
    )
    digests = materialize_table(digests, "payload-digests")
    originals = digests.groupBy("payload_digest").agg(
        F.min("page_id").alias("refers_to"), count("*").alias("size")
    )
    urls = digests.select(
        col("page_id").alias("refers_to"), col("url").alias("refers_to_url")
    )
    originals = originals.where(col("size") > 1).join(urls, "refers_to")
    duplicates = join_lookup(digests, originals, "payload_digest").where(
        col("page_id") != col("refers_to")
    )
    return materialize_table(
        duplicates.select("page_id", "refers_to", "refers_to_url"), "revisits"
    )


def _train_dictionary(pages: DataFrame, date: str, settings: WarcSettings) -> bytes:
    sampled_ids = (
        pages.select("page_id")
        .orderBy(xxhash64("page_id"), "page_id")
        .limit(settings.sample_records)
    )
    sample = pages.join(broadcast(sampled_ids), "page_id")
    sample = sample.withColumn(
        "payload", substring("payload", 1, settings.sample_bytes)
    ).toArrow()
    records = [
        format_record(page, date) for page in sample.sort_by("page_id").to_pylist()
    ]
    if not records:
        return b""
    # Training fails with too few samples, so repeat the records to get at least 16.
    records *= -(-16 // len(records))
    return zstandard.train_dictionary(
        settings.dictionary_bytes, records, k=512, d=8, level=settings.level
    ).as_bytes()


def _write_file(
    folder: str,
    name: str,
    dictionary: bytes,
    frames: Iterator[tuple[int, bytes]],
    max_bytes: int,
) -> pa.RecordBatch:
    """Write frames until the file reaches ``max_bytes``, and return their catalogue rows."""
    locations = []
    with create_file(folder, name) as file:
        offset = file.write(encode_skippable_frame(DICTIONARY_MAGIC, dictionary))
        for page_id, frame in frames:
            locations.append((page_id, name, offset, len(frame)))
            offset += file.write(frame)
            if offset >= max_bytes:
                break
    return pa.record_batch(list(zip(*locations)), schema=CATALOGUE_SCHEMA)


def _read_frames(
    folder: str, file: str, frames: list[list[int]]
) -> Iterator[pa.RecordBatch]:
    with open_file(folder, file) as source:
        dictionary = zstandard.ZstdCompressionDict(
            read_skippable_frame(source, DICTIONARY_MAGIC)
        )
        compressed = [source.read_at(length, offset) for offset, length in frames]
    decompressor = zstandard.ZstdDecompressor(dictionary)
    try:
        for batch_slice in slice_by_weight(
            [zstandard.frame_content_size(frame) for frame in compressed], SLICE_BYTES
        ):
            records = [
                parse_record(decompressor.decompress(frame))
                for frame in compressed[batch_slice]
            ]
            yield pa.RecordBatch.from_pylist(records, RECORDS_SCHEMA)
    except zstandard.ZstdError as error:
        raise CorruptFileError(f"A record of {file} does not decompress.") from error


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())
