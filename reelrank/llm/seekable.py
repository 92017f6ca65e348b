"""Read and write token id files in the Zstandard seekable format, with one independent frame per document.

A file contains the document frames, a skippable frame with the bytes per token and the document ids, and
the seek table, in that order. Any Zstandard decoder can decompress it to raw token ids; decoders that
support the seek table also get random access to individual documents.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from reelrank.llm.zstd_files import (
    SKIPPABLE_HEADER_BYTES,
    CorruptFileError,
    read_skippable_frame,
    encode_skippable_frame,
)

# Magic numbers, checksum flag and binary layouts defined by the seekable format.
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
FOOTER, FOOTER_BYTES = "<IBI", 9
SEEK_ENTRY = np.dtype(
    [("compressed", "<u4"), ("decompressed", "<u4"), ("checksum", "<u4")]
)

DIRECTORY_MAGIC = 0x184D2A50


def write_frames(
    file: pa.NativeFile,
    documents: Iterator[tuple[int, np.ndarray]],
    bytes_per_token: int,
    max_bytes: int,
    level: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Write documents until the file reaches ``max_bytes``; return the ids and token counts of those written."""
    compressor = zstandard.ZstdCompressor(level=level)
    doc_ids, entries, bytes_written = [], [], 0
    for doc_id, tokens in documents:
        content = tokens.astype(f"<u{bytes_per_token}").tobytes()
        frame = compressor.compress(content)
        bytes_written += file.write(frame)
        doc_ids.append(doc_id)
        entries.append((len(frame), len(content), _checksum(content)))
        if bytes_written >= max_bytes:
            break
    directory = encode_skippable_frame(
        DIRECTORY_MAGIC, np.array([bytes_per_token, *doc_ids], "<i8").tobytes()
    )
    seek_table = np.array([*entries, (len(directory), 0, _checksum(b""))], SEEK_ENTRY)
    footer = struct.pack(FOOTER, len(seek_table), HAS_CHECKSUMS, FOOTER_MAGIC)
    file.write(
        directory
        + encode_skippable_frame(SEEK_TABLE_MAGIC, seek_table.tobytes() + footer)
    )
    return (
        np.array(doc_ids, np.int64),
        seek_table["decompressed"][:-1].astype(np.int64) // bytes_per_token,
    )


class SeekableFile:
    """Random-access token file reader. Opening loads only metadata: ``doc_ids`` and their token offsets, ``starts``."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._table = _read_seek_table(file)
        self._offsets, decompressed_offsets = (
            np.cumsum(self._table[field], dtype=np.int64) - self._table[field]
            for field in ("compressed", "decompressed")
        )
        file.seek(self._offsets[-1])
        directory = np.frombuffer(read_skippable_frame(file, DIRECTORY_MAGIC), "<i8")
        self._token_type = np.dtype(f"<u{directory[0]}")
        self.doc_ids = directory[1:]
        self.starts = decompressed_offsets[:-1] // self._token_type.itemsize

    def tokens(self, frame_index: int) -> np.ndarray:
        """Read, decompress and validate one document's tokens, given its index in ``doc_ids``."""
        compressed_size, decompressed_size, checksum = self._table[frame_index].tolist()
        try:
            content = self._decompressor.decompress(
                self._file.read_at(compressed_size, self._offsets[frame_index])
            )
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"The frame of document {self.doc_ids[frame_index]} does not decompress."
            ) from error
        if (len(content), _checksum(content)) != (decompressed_size, checksum):
            raise CorruptFileError(
                f"The frame of document {self.doc_ids[frame_index]} fails its checksum."
            )
        return np.frombuffer(content, self._token_type)


def _read_seek_table(file: pa.NativeFile) -> np.ndarray:
    footer = file.read_at(FOOTER_BYTES, max(file.size() - FOOTER_BYTES, 0))
    n_frames, flags, magic = struct.unpack(FOOTER, footer.ljust(FOOTER_BYTES))
    if (flags, magic) != (HAS_CHECKSUMS, FOOTER_MAGIC):
        raise CorruptFileError("The file does not end in a seek table with checksums.")
    file.seek(
        file.size()
        - FOOTER_BYTES
        - n_frames * SEEK_ENTRY.itemsize
        - SKIPPABLE_HEADER_BYTES
    )
    return np.frombuffer(
        read_skippable_frame(file, SEEK_TABLE_MAGIC), SEEK_ENTRY, n_frames
    )


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
