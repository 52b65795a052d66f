"""Executor-side conversions between Arrow arrays and NumPy matrices."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Keep blocks small because Spark reads and transfers thousands of values per batch.
_BLOCK_BYTES = 2048


def to_matrix(arrays: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return arrays.flatten().to_numpy().reshape(len(arrays), width)


def to_arrays(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and per-list lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, lengths.cumsum()).astype(np.int32), values
    )


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. Inverse of ``to_matrix``."""
    return to_arrays(matrix.ravel(), np.full(*matrix.shape))


def to_bytes(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as one binary value."""
    binary_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        binary_type, len(matrix), [None, pa.py_buffer(matrix.ravel())]
    ).cast(pa.binary())


def from_bytes(values: pa.Array, dtype: type) -> np.ndarray:
    """Deserialize the output of ``to_bytes`` into a matrix. Requires at least one value."""
    row_bytes = values[0].as_buffer().size
    fixed_width = values.cast(pa.binary(row_bytes))
    buffer = fixed_width.buffers()[1].slice(
        fixed_width.offset * row_bytes, len(fixed_width) * row_bytes
    )
    return np.frombuffer(buffer, dtype).reshape(len(fixed_width), -1)


def to_blocks(records: np.ndarray) -> pa.Array:
    """Pack records into binary blocks, each holding as many as fit in ``_BLOCK_BYTES`` (at least one)."""
    block_rows = max(_BLOCK_BYTES // records.itemsize, 1)
    return pa.array(
        [
            records[start : start + block_rows].tobytes()
            for start in range(0, len(records), block_rows)
        ],
        pa.binary(),
    )


def from_blocks(blocks: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Unpack binary blocks into records. Inverse of ``to_blocks``."""
    return np.frombuffer(b"".join(blocks.to_numpy(zero_copy_only=False)), dtype)


def joined(
    batches: Iterable[pa.RecordBatch], max_rows: int, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches larger than ``max_rows`` and coalesce small ones up to the row and byte limits."""
    pending, num_rows, num_bytes = [], 0, 0
    for batch in (
        source.slice(start, max_rows)
        for source in batches
        for start in range(0, len(source), max_rows)
    ):
        num_rows = num_rows + len(batch)
        num_bytes = num_bytes + batch.nbytes
        if pending and (num_rows > max_rows or num_bytes > max_bytes):
            yield pa.concat_batches(pending)
            pending = []
            num_rows = len(batch)
            num_bytes = batch.nbytes
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)
