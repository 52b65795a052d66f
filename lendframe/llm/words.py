"""Tokenize a batch of texts on ASCII whitespace into flat arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from lendframe.llm import ragged

_SPACE, _TAB, _RETURN = b" \t\r"


class Words(NamedTuple):
    """Words in one contiguous buffer, each followed by a single space, so that any word span is a slice."""

    data: np.ndarray
    # ``bounds`` holds each word's byte offset in ``data``; ``offsets`` holds the index of each text's first word.
    bounds: np.ndarray
    offsets: np.ndarray

    def joined(self, starts: np.ndarray, ends: np.ndarray) -> map:
        """Return the bytes of each non-empty word span, with words separated by single spaces."""
        slices = map(slice, self.bounds[starts].data, (self.bounds[ends] - 1).data)
        return map(self.data.tobytes().__getitem__, slices)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = ragged.to_binary(self.data, self.bounds).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            encoded.indices.to_numpy()
        ]


def split_words(texts: pa.Array) -> Words:
    """Split texts into words. A null text has no words."""
    data, offsets = ragged.from_binary(texts)
    data = np.insert(data, offsets[1:], _SPACE)
    in_word = (data != _SPACE) & ((data < _TAB) | (data > _RETURN))
    word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
    data[word_ends], in_word[word_ends] = _SPACE, True
    data = data[in_word]
    bounds = np.append(0, np.flatnonzero(data == _SPACE) + 1)
    return Words(
        data, bounds, np.searchsorted(word_ends, offsets + np.arange(len(offsets)))
    )
