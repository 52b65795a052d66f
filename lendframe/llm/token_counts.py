"""Count byte-pair encoding (BPE) tokens using vectorized merges.

The distinct pre-tokens of a batch are concatenated into one symbol array. Each step merges the lowest-ranked pair of
every sequence at once and drops sequences with no mergeable pair. A sequence's final length is its token count.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from lendframe.llm import chunks, ragged, vocabularies
from lendframe.llm.documents import limit_arrow_batches, sanitize_text

_NO_MERGE_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MergeTable:
    """Array representation of a byte-level BPE tokenizer."""

    # Token id of each character in the byte-level alphabet, indexed by code point.
    alphabet: np.ndarray
    # Each merge's two input ids packed into one integer, and its output id, indexed by rank.
    pairs: pd.Index
    merged: np.ndarray
    # Sorted longest first, the order in which they are matched.
    added_tokens: list[str]
    cuts: np.ndarray

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each symbol pair, or ``_NO_MERGE_RANK`` if it has no merge."""
        pair_indices = self.pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(pair_indices < 0, _NO_MERGE_RANK, pair_indices).astype(np.int32)


def load_merge_table(tokenizer_file: str) -> MergeTable:
    """Load a ``tokenizers`` JSON file. Raise ``ValueError`` if merging by rank cannot reproduce its tokens."""
    config = json.loads(Path(tokenizer_file).read_bytes())
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or not vocabularies.is_plain_byte_level(config)
    ):
        raise ValueError(
            f"{tokenizer_file} is not a plain byte-level byte-pair tokenizer."
        )

    vocab = model["vocab"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    left, right, merged = (
        np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64)
        .reshape(-1, 3)
        .T
    )
    merge_rank_by_id = np.full(max(vocab.values()) + 1, -1)
    merge_rank_by_id[merged] = np.arange(len(merges))
    if (
        np.maximum(merge_rank_by_id[left], merge_rank_by_id[right])
        >= np.arange(len(merges))
    ).any():
        raise ValueError(
            f"{tokenizer_file} ranks a merge before one that makes its parts."
        )

    characters = pre_tokenizers.ByteLevel.alphabet()
    alphabet = np.zeros(max(map(ord, characters)) + 1, np.int32)
    alphabet[[ord(character) for character in characters]] = [
        vocab[character] for character in characters
    ]
    added_tokens = sorted(
        (token["content"] for token in config["added_tokens"]), key=len, reverse=True
    )
    return MergeTable(
        alphabet,
        pd.Index(left << 32 | right),
        merged,
        added_tokens,
        vocabularies.build_safe_split_table(config),
    )


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text, without adding BOS or EOS tokens.

    A special token in the text counts as one token. A null or empty text has zero tokens. Rows are processed
    independently, without a shuffle, so duplicate rows, null ids and empty tables are preserved.
    """
    merge_table = load_merge_table(tokenizer_file)
    limit_arrow_batches(docs)

    @F.arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_token_counts = chunks.ChunkCache(
            lambda uncached_chunks: _count_chunk_tokens(uncached_chunks, merge_table)
        )
        for texts in ragged.iter_text_batches(batches):
            distinct_chunks, chunk_indices, offsets = chunks.split(
                texts, merge_table.cuts
            )
            yield pa.array(
                ragged.segment_sums(
                    np.array(get_token_counts(distinct_chunks), np.int64)[
                        chunk_indices
                    ],
                    offsets,
                )
            )

    return docs.withColumn("n_tokens", n_tokens(sanitize_text()))


def count_symbols_after_merges(
    symbols: np.ndarray, lengths: np.ndarray, merge_table: MergeTable
) -> np.ndarray:
    """Return the number of symbols in each non-empty sequence after applying all possible merges."""
    symbol_counts = lengths.copy()
    active_sequences = np.arange(len(lengths))
    ranks = merge_table.ranks(symbols, np.roll(symbols, -1))
    while len(active_sequences):
        offsets = ragged.lengths_to_offsets(lengths)
        ranks[offsets[1:] - 1] = _NO_MERGE_RANK
        min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
        can_merge = min_ranks != _NO_MERGE_RANK
        target_ranks = np.repeat(np.where(can_merge, min_ranks, -1), lengths)

        # When a pair overlaps itself, as in "aaa", merge every other occurrence, starting from the left.
        merge_positions = np.flatnonzero(ranks == target_ranks)
        match_indices = np.arange(len(merge_positions))
        merge_positions = merge_positions[
            (
                match_indices
                - ragged.run_start_indices(
                    ragged.run_start_mask(merge_positions - match_indices)
                )
            )
            % 2
            == 0
        ]

        is_merged = np.zeros(len(symbols), bool)
        keep_mask = target_ranks >= 0
        is_merged[merge_positions], keep_mask[merge_positions + 1] = True, False
        lengths = (lengths - np.diff(np.searchsorted(merge_positions, offsets)))[
            can_merge
        ]
        active_sequences = active_sequences[can_merge]
        symbol_counts[active_sequences] = lengths

        merged_ids = merge_table.merged[ranks[merge_positions]]
        new_positions = np.flatnonzero(is_merged[keep_mask])
        symbols = symbols[keep_mask]
        ranks = ranks[keep_mask]
        symbols[new_positions] = merged_ids
        changed_positions = np.concatenate([new_positions - 1, new_positions])
        ranks[changed_positions] = merge_table.ranks(
            symbols[changed_positions], symbols.take(changed_positions + 1, mode="wrap")
        )
    return symbol_counts


def _count_chunk_tokens(texts: list[bytes], merge_table: MergeTable) -> list[int]:
    is_plain, pre_tokens = vocabularies.pretokenize_plain_words(
        texts, merge_table.added_tokens
    )
    text_indices = np.flatnonzero(is_plain).tolist()
    counts = np.zeros(len(texts), np.int64)
    pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    added_token_pattern = re.compile(
        "|".join(map(re.escape, merge_table.added_tokens)) or "(?!)"
    )
    for text_index in np.flatnonzero(~is_plain).tolist():
        parts = added_token_pattern.split(texts[text_index].decode())
        pre_tokens += [
            pre_token for part in parts for pre_token, _ in pre_tokenize(part)
        ]
        text_indices += [text_index] * (len(pre_tokens) - len(text_indices))
        counts[text_index] = len(parts) - 1
    symbols = merge_table.alphabet[
        np.frombuffer("".join(pre_tokens).encode("utf-16-le"), "<u2")
    ]
    symbol_counts = count_symbols_after_merges(
        symbols, np.fromiter(map(len, pre_tokens), np.int64), merge_table
    )
    np.add.at(counts, np.array(text_indices, np.int64), symbol_counts)
    return counts.tolist()
