"""Helpers for public tokenizer files, which are read on the driver and shipped to the executors."""

import base64
import codecs
import os
import re
import string
from collections.abc import Iterable
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendframe.errors import MissingInputError
from lendframe.llm import chunks

# Non-ASCII characters that regex engines treat, or used to treat, as whitespace.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]

# Byte-level alphabet: printable bytes map to themselves, and the rest map to consecutive code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)

# Limited to Latin and Cyrillic characters that every Unicode version classifies as letters.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(
            f"Pass the folder that holds {name}, or set TOKENIZER_DIR."
        )
    return os.path.join(folder, name)


def read_ranked_pieces(path: str) -> list[bytes]:
    """Read the token byte strings from a ``.tiktoken`` rank file."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
        if line
    ]


def is_plain_byte_level(definition: dict) -> bool:
    """Return whether a ``tokenizers`` definition splits unmodified text with the standard byte-level pattern."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in definition["added_tokens"]
        )
    )


def pretokenize_plain_words(
    texts: list[bytes], added_tokens: Iterable[str]
) -> tuple[np.ndarray, list[str]]:
    """Return a mask of the plain words (texts the byte-level pattern is known not to split) and their pre-tokens."""
    strings = pa.array(texts, pa.string())
    is_plain = pc.match_substring_regex(strings, _PLAIN_WORD_PATTERN)
    for token in added_tokens:
        if re.match(_PLAIN_WORD_PATTERN, token + "a"):
            is_plain = pc.and_not(is_plain, pc.match_substring(strings, token))
    is_plain = is_plain.to_numpy(zero_copy_only=False)
    joined = codecs.charmap_decode(
        b"\0".join([*compress(texts, is_plain), b""]), "strict", _BYTE_ALPHABET
    )[0]
    return is_plain, joined.split(_BYTE_ALPHABET[0])[:-1]


def build_safe_split_table(definition: dict) -> np.ndarray:
    """Build a table of byte pairs where splitting preserves tokenization; all zeros for an unknown pre-tokenizer.

    The byte-level pattern never puts whitespace after non-whitespace, or punctuation after a letter, in the same
    pre-token, and it only looks ahead from whitespace. A single newline before a letter is its own pre-token.
    """
    split_table = np.zeros((256, 256), np.uint8)
    if is_plain_byte_level(definition):
        non_space_bytes = {*range(0x21, 0x7F), *range(0x80, 0xC0)} - {
            chr(code).encode()[-1] for code in _UNICODE_SPACES
        }
        letters = list(string.ascii_letters.encode())
        split_table[np.ix_(sorted(non_space_bytes), list(b" \t\r\n"))] = chunks.ALWAYS
        split_table[np.ix_(letters, list(string.punctuation.encode()))] = chunks.ALWAYS
        split_table[ord("\n"), [*letters, "É".encode()[0]]] = chunks.AFTER_A_CUT
        split_table[
            chunks.build_byte_pair_table(
                token["content"].encode() for token in definition["added_tokens"]
            )
        ] = 0
    return split_table
