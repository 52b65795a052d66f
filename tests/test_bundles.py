"""Tests for serializing NumPy arrays to bytes and blocks."""

import numpy as np

from lendframe.functions.batches import from_blocks, from_bytes, to_blocks, to_bytes


def test_arrays_round_trip_through_bytes_and_blocks():
    matrix = np.arange(3000.0).reshape(3, -1).T
    assert from_bytes(to_bytes(matrix)[7:], np.float64).tolist() == matrix[7:].tolist()
    assert (
        from_blocks(to_blocks(matrix[:, 0]), matrix.dtype).tolist()
        == matrix[:, 0].tolist()
    )
