"""Segmentation lattices that split byte strings into vocabulary pieces, with forward-backward inference."""

from collections.abc import Callable, Iterable
from itertools import pairwise

import numpy as np
import pandas as pd

from lendframe.llm import chunks, ragged


class PieceTrie:
    """Array-backed vocabulary trie. All single bytes are added as pieces so that any text can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = sorted(
            {*filter(None, pieces), *(bytes([byte]) for byte in range(256))}
        )
        # Byte pairs that occur in no piece. A text split at these has the product of its chunks' likelihoods.
        self.cuts = ~chunks.build_byte_pair_table(self.pieces)

        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self._steps = pd.Index(np.fromiter(children, np.int64))
        self._piece_at = np.full(len(children) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    def occurrences(self, data: np.ndarray, limits: np.ndarray) -> list[np.ndarray]:
        """Return the start, length and piece id of every match in ``data`` that ends at or before ``limits[start]``."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        matches = []
        while len(starts):
            length = len(matches) + 1
            nodes = self._steps.get_indexer(nodes << 8 | data[starts + length - 1]) + 1
            piece_ids = self._piece_at[nodes]
            match_indices = np.flatnonzero(piece_ids >= 0)
            matches.append(
                (
                    starts[match_indices],
                    np.full(len(match_indices), length),
                    piece_ids[match_indices],
                )
            )
            active_indices = np.flatnonzero(
                (nodes > 0) & (starts + length < limits[starts])
            )
            starts = starts[active_indices]
            nodes = nodes[active_indices]
        return [np.concatenate(column) for column in zip(*matches)]


class Lattice:
    """Segmentation lattice for non-empty strings, with one state per byte boundary and one arc per piece match."""

    def __init__(self, strings: list[bytes], trie: PieceTrie):
        lengths = np.fromiter(map(len, strings), np.int64)
        offsets = ragged.lengths_to_offsets(lengths)
        string_ids = ragged.parent_indices(lengths)
        starts, piece_lengths, self.piece = trie.occurrences(
            np.frombuffer(b"".join(strings), np.uint8), offsets[1:][string_ids]
        )
        self.string = string_ids[starts]
        self._first = offsets[:-1] + np.arange(len(strings))
        self._last = self._first + lengths
        self._tail = starts + self.string
        self._head = self._tail + piece_lengths

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood over all segmentations per string and model, given a pieces x models matrix."""
        forward = self._forward(
            lambda arcs: log_probabilities.take(self.piece[arcs], axis=0)
        )
        return forward[self._last]

    def arc_posteriors(self, arc_log_probabilities: np.ndarray) -> np.ndarray:
        """Compute the posterior probability of each arc with the forward-backward algorithm."""
        forward = self._forward(arc_log_probabilities.take)
        backward = self._sweep(
            self._head,
            self._tail,
            self._last[self.string] - self._tail,
            arc_log_probabilities.take,
        )
        log_joint = forward[self._tail] + arc_log_probabilities + backward[self._head]
        return np.exp(log_joint - forward[self._last][self.string])

    def _forward(self, weight_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return self._sweep(
            self._tail, self._head, self._head - self._first[self.string], weight_fn
        )

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: np.ndarray,
        weight_fn: Callable,
    ) -> np.ndarray:
        """Return the log of the total path weight to each state. Step ``n`` processes byte ``n`` of all strings."""
        n_states = self._last[-1] + 1
        arcs = np.argsort(steps * n_states + targets, kind="stable")
        sources, targets = sources[arcs], targets[arcs]
        target_offsets = ragged.run_offsets(ragged.run_start_mask(targets))
        step_offsets = ragged.run_offsets(
            ragged.run_start_mask(steps[arcs[target_offsets[:-1]]])
        )
        log_totals = np.zeros((n_states, *weight_fn(arcs[:0]).shape[1:]))
        for start, end in pairwise(step_offsets.tolist()):
            run_starts = target_offsets[start:end]
            step_slice = slice(target_offsets[start], target_offsets[end])
            incoming_log_weights = log_totals.take(
                sources[step_slice], axis=0
            ) + weight_fn(arcs[step_slice])
            log_totals[targets[run_starts]] = np.logaddexp.reduceat(
                incoming_log_weights, run_starts - step_slice.start
            )
        return log_totals
