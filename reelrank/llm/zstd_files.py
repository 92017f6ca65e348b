"""Zstandard files that tasks write to and read from shared storage."""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

# A skippable frame is its magic number, the length of its content, and the content. Decoders pass over it.
SKIPPABLE_HEADER = "<II"
SKIPPABLE_HEADER_BYTES = 8


class CorruptFileError(ValueError):
    """A file breaks its format or fails a checksum."""


def encode_skippable_frame(magic: int, content: bytes) -> bytes:
    """Wrap ``content`` in a skippable frame."""
    return struct.pack(SKIPPABLE_HEADER, magic, len(content)) + content


def read_skippable_frame(file: pa.NativeFile, magic: int) -> bytes:
    """The content of the skippable frame at the file's position."""
    found, size = struct.unpack(
        SKIPPABLE_HEADER,
        file.read(SKIPPABLE_HEADER_BYTES).ljust(SKIPPABLE_HEADER_BYTES),
    )
    if found != magic:
        raise CorruptFileError(
            f"Expected a skippable frame with the magic number {magic:#x}."
        )
    return file.read(size)


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file under a hidden name and publish it once it is whole.

    A task that dies leaves only the hidden draft, and its retry publishes the same name.
    """
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    draft = f"{path}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        draft, compression=None, buffer_size=2**20
    ) as file:
        yield file
    file_system.move(draft, f"{path}/{name}")


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for reads at any position."""
    file_system, path = _resolve_filesystem(folder)
    return file_system.open_input_file(f"{path}/{name}")


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path, which is not percent-encoded and calls S3 ``s3a``."""
    return fs.FileSystem.from_uri(
        quote(folder.replace("s3a://", "s3://", 1), safe="/:@")
    )
