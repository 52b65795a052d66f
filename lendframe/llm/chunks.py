"""Split texts at boundaries that no token can span, so expensive work runs once per distinct chunk."""

from collections.abc import Callable, Iterable, Sequence
from itertools import filterfalse
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lendframe.llm import ragged

# Split rules for a pair of adjacent bytes: always split, or split only if the first byte starts a chunk.
ALWAYS, AFTER_A_CUT = 1, 2

_MAX_CACHE_BYTES = 80 * 1024 * 1024
_ENTRY_OVERHEAD_BYTES = 120


class ChunkedTexts(NamedTuple):
    """Dictionary-encoded text chunks.

    Text ``i`` is the concatenation of ``distinct[code]`` for each code in ``codes[offsets[i]:offsets[i + 1]]``.
    """

    distinct: list[bytes]
    codes: np.ndarray
    offsets: np.ndarray


def build_byte_pair_table(tokens: Iterable[bytes]) -> np.ndarray:
    """Build a 256 x 256 lookup table marking the byte pairs that are adjacent in any token."""
    table = np.zeros((256, 256), bool)
    for first, second in {pair for token in tokens for pair in zip(token, token[1:])}:
        table[first, second] = True
    return table


def split(texts: pa.Array, split_table: np.ndarray) -> ChunkedTexts:
    """Split each text into chunks using the byte-pair rules in the 256 x 256 ``split_table``."""
    data, offsets = ragged.from_binary(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    split_rules = split_table.take(data[:-1].astype(np.uint16) << 8 | data[1:]).view(
        np.uint8
    )
    is_boundary[1 : len(data)] = split_rules == ALWAYS
    is_boundary[offsets] = True
    is_boundary[1 : len(data)] |= (split_rules == AFTER_A_CUT) & is_boundary[
        : len(split_rules)
    ]
    chunk_offsets = np.flatnonzero(is_boundary)
    encoded = ragged.to_binary(data, chunk_offsets).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return ChunkedTexts(
        distinct, encoded.indices.to_numpy(), np.searchsorted(chunk_offsets, offsets)
    )


class ChunkCache:
    """Memoizes a batch function per chunk. The whole cache is cleared when it exceeds its memory limit."""

    def __init__(
        self, compute: Callable[[list[bytes]], Sequence], result_bytes: int = 0
    ):
        self._compute = compute
        self._entry_bytes = _ENTRY_OVERHEAD_BYTES + result_bytes
        self._known: dict = {}
        self._size = 0

    def __call__(self, chunks: list[bytes]) -> list:
        if self._size > _MAX_CACHE_BYTES:
            self._known, self._size = {}, 0
        if misses := list(filterfalse(self._known.__contains__, chunks)):
            self._known.update(zip(misses, self._compute(misses), strict=True))
            self._size += 2 * sum(map(len, misses)) + self._entry_bytes * len(misses)
        return list(map(self._known.__getitem__, chunks))
