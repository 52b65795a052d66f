"""Many sequences held as one flat numpy array and the offsets at which they start, as tasks work on them."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is worked on in portions of about this size, which bounds a task's arrays whatever the Arrow batch size.
BATCH_BYTES = 3 * 1024 * 1024


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where sequences of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def range_indices(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The indices of all the given ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element, the number of its sequence."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each sequence; 0 for an empty one."""
    totals = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    filled = offsets[1:] > offsets[:-1]
    totals[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=totals.dtype)
    return totals


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """True for the first element and wherever any key differs from the element before."""
    heads = np.ones(len(keys[0]), bool)
    heads[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return heads


def run_offsets(heads: np.ndarray) -> np.ndarray:
    """The offsets of the runs that begin where ``heads`` is true."""
    return np.append(np.flatnonzero(heads), len(heads))


def run_start_indices(heads: np.ndarray) -> np.ndarray:
    """For each element, the index at which its run begins."""
    offsets = run_offsets(heads)
    return np.repeat(offsets[:-1], np.diff(offsets))


def iter_run_slices(heads: np.ndarray) -> Iterator[slice]:
    """The runs that begin where ``heads`` is true."""
    return (slice(start, end) for start, end in pairwise(run_offsets(heads).tolist()))


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that hold all items, each less than ``limit`` in size apart from its last item."""
    return iter_run_slices(run_start_mask(lengths_to_offsets(sizes)[:-1] // limit))


def iter_text_batches(
    batches: Iterable, column: str | None = None, limit: int = BATCH_BYTES
) -> Iterator:
    """Arrays of texts, or record batches with texts in ``column``, cut between rows into portions of whole texts."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column] if column else batch).fill_null(0).to_numpy()
        )
        yield from (batch[rows] for rows in iter_batch_slices(sizes, limit))


def from_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an array of strings or binary values, and their offsets. A null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of each sequence as one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Each sequence as one list."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The fields of all structs in an array of lists, and the row that each struct belongs to."""
    structs = lists.flatten()
    fields = {
        field.name: structs.field(field.name).to_numpy(zero_copy_only=False)
        for field in structs.type
    }
    return fields, parent_indices(pc.list_value_length(lists).fill_null(0).to_numpy())


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple:
    """Which elements lie in any of these ranges of their sequences, and per sequence its maximal such ranges."""
    order = np.lexsort([starts, rows])
    rows, base = rows[order], offsets[rows[order]]
    starts = base + starts[order]
    reach = np.maximum.accumulate(base + ends[order])
    heads = run_start_mask(rows)
    heads[1:] |= starts[1:] > reach[:-1]
    rows = rows[heads]
    base = base[heads]
    starts = starts[heads]
    ends = reach[run_offsets(heads)[1:] - 1]

    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), offsets[-1:]])
    covered = np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))
    ranges = pa.StructArray.from_arrays([starts - base, ends - base], ["start", "end"])
    return covered, to_lists(ranges, np.searchsorted(rows, np.arange(len(offsets))))
