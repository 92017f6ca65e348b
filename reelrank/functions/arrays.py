"""Executor-side helpers for Arrow batches and numpy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PACKED_DTYPE = np.dtype("<f8")


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists, or ``packed_rows`` output, to a matrix. Null elements become NaN."""
    if vectors.type in (pa.binary(), pa.large_binary()):
        combined = pa.concat_arrays(getattr(vectors, "chunks", [vectors]))
        values = np.frombuffer(combined.buffers()[-1], _PACKED_DTYPE)
    else:
        values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def packed_rows(matrix: np.ndarray) -> pa.BinaryArray:
    """Pack matrix rows into a binary column. Spark copies binary values in bulk, but lists element by element."""
    data_buffer = pa.py_buffer(matrix.astype(_PACKED_DTYPE, copy=False).tobytes())
    row_type = pa.binary(matrix.shape[1] * _PACKED_DTYPE.itemsize)
    return pa.Array.from_buffers(row_type, len(matrix), [None, data_buffer]).cast(
        pa.binary()
    )


def pack_runs(values: np.ndarray, run_starts: np.ndarray) -> pa.BinaryArray:
    """Split the rows at ``run_starts`` and pack each run into one binary value."""
    offsets = pa.array(
        np.append(run_starts, len(values)) * values[:1].nbytes, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(run_starts), [None, offsets, pa.py_buffer(values.tobytes())]
    )


def concat_binary_values(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a binary column into one flat numeric array. Zero-copy for a single-chunk column."""
    if not len(column):
        return np.zeros(0, dtype)
    combined = (
        column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    ).cast(pa.large_binary())
    _, offsets, data_buffer = combined.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [combined.offset, combined.offset + len(combined)]
    ]
    return (
        np.frombuffer(data_buffer[start:end], dtype)
        if end > start
        else np.zeros(0, dtype)
    )


def compress(arrays: Mapping[str, np.ndarray]) -> bytes:
    """Serialize named 1-D arrays, which may differ in length, to a zstd-compressed Arrow IPC stream."""
    batch = pa.record_batch(
        {name: from_matrix(array[None]) for name, array in arrays.items()}
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def decompress(value: pa.BinaryScalar) -> dict[str, np.ndarray]:
    """Deserialize the arrays written by ``compress``."""
    batch = pa.ipc.open_stream(
        value.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    return {
        name: batch[name].values.to_numpy(zero_copy_only=False)
        for name in batch.column_names
    }


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch rows so that no key spans two batches. The input must be sorted by ``key``."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_run_start = find_run_starts(batch[key].to_numpy())[-1]
        if last_run_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.Table.from_batches([*pending, batch[:last_run_start]])
            pending = []
        pending.append(batch[last_run_start:])
    if pending:
        yield pa.Table.from_batches(pending)
