"""Subword segmentation lattices for a fixed vocabulary, using the forward algorithm to sum over segmentations."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shoptide.llm.arrays import expand_run_indices, lengths_to_offsets, unpack_strings

# In bytes. Longer words are split into segments rather than truncated, and pieces cannot span segment boundaries.
MAX_SEGMENT_LENGTH = 256
_LOG_ZERO = np.float32(-1e30)


class PieceTrie:
    """A byte-level trie of vocabulary pieces. Every single byte is also a piece (byte fallback), so any word is covered.

    A leading space in a piece marks the start of a word. Pieces with a space anywhere else are dropped.
    """

    def __init__(self, pieces: Iterable[str]):
        single_bytes = [bytes([byte]) for byte in range(256)]
        multibyte = sorted(
            {piece.encode() for piece in pieces if " " not in piece[1:]}
            - {b"", *single_bytes}
        )
        self.spellings = single_bytes + multibyte
        prefixes = single_bytes + sorted(
            {piece[:end] for piece in multibyte for end in range(2, len(piece) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        self._steps = pd.Index(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[256:]],
            np.int64,
        )
        self._piece_at = np.full(len(node_ids), -1)
        self._piece_at[[node_ids[piece] for piece in self.spellings]] = np.arange(
            len(self)
        )

    def __len__(self) -> int:
        return len(self.spellings)

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, start offsets, piece ids) for matches in ``data``, bounded by per-offset ``max_lengths``."""
        starts = np.arange(len(data))
        nodes = data.astype(np.int64)
        length = 1
        while len(starts):
            piece_ids = self._piece_at[nodes]
            yield length, starts[piece_ids >= 0], piece_ids[piece_ids >= 0]
            can_extend = max_lengths[starts] > length
            starts = starts[can_extend]
            transitions = self._steps.get_indexer(
                nodes[can_extend] * 256 + data[starts + length]
            )
            starts = starts[transitions >= 0]
            nodes = transitions[transitions >= 0] + 256
            length = length + 1


class Lattice:
    """A segmentation graph for a batch of words, where nodes are byte boundaries and each path is a segmentation."""

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = unpack_strings(pc.binary_join_element_wise("", words, " "))
        self._words, self._word_of_stretch, idx_in_word = len(
            words
        ), *expand_run_indices(-(-np.diff(offsets) // MAX_SEGMENT_LENGTH))
        lengths = np.minimum(
            np.diff(offsets)[self._word_of_stretch] - idx_in_word * MAX_SEGMENT_LENGTH,
            MAX_SEGMENT_LENGTH,
        )
        segment_ids, positions = expand_run_indices(lengths)
        node_offsets = lengths_to_offsets(lengths + 1)
        self._nodes = node_offsets[-1]
        self._first = node_offsets[:-1]
        self._last = node_offsets[1:] - 1

        # Edges with the same length and start position in their segments share no nodes, so process them in one step.
        self._steps = []
        for length, starts, piece_ids in trie.matches(
            data, lengths[segment_ids] - positions
        ):
            start_positions = positions[starts].astype(np.uint8)
            order = np.argsort(start_positions, kind="stable")
            splits = np.cumsum(np.bincount(start_positions))
            groups = zip(
                np.split((starts + segment_ids[starts])[order], splits),
                np.split(piece_ids[order], splits),
            )
            self._steps += [
                (pos, length, nodes, piece_ids)
                for pos, (nodes, piece_ids) in enumerate(groups)
                if len(nodes)
            ]
        self._steps.sort(key=lambda step: step[0])

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the marginal log-likelihood per word and model. ``log_probabilities`` has shape (pieces, models)."""
        forward = self._forward(
            lambda _, piece_ids: log_probabilities.take(piece_ids, axis=0),
            log_probabilities.shape[1:],
        )
        return np.stack(
            [
                np.bincount(self._word_of_stretch, scores, self._words)
                for scores in forward[self._last].T
            ],
            1,
        )

    def expected_counts(
        self, log_probabilities: np.ndarray, model_ids: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts per model, where word ``i`` occurs ``counts[i]`` times in ``model_ids[i]``."""
        segment_ids = np.repeat(
            np.arange(len(self._first)), self._last - self._first + 1
        )
        node_models = model_ids[self._word_of_stretch][segment_ids]
        node_counts = counts[self._word_of_stretch][segment_ids]
        forward = self._forward(
            lambda nodes, piece_ids: log_probabilities[piece_ids, node_models[nodes]],
            (),
        )
        backward = np.full(self._nodes, _LOG_ZERO)
        expected = np.zeros(log_probabilities.size)
        backward[self._last] = -forward[self._last]
        for _, length, nodes, piece_ids in reversed(self._steps):
            flat_indices = piece_ids * log_probabilities.shape[1] + node_models[nodes]
            path_log_probs = (
                log_probabilities.take(flat_indices) + backward[nodes + length]
            )
            backward[nodes] = _log_add(backward[nodes], path_log_probs)
            np.add.at(
                expected,
                flat_indices,
                node_counts[nodes]
                * np.exp(forward[nodes] + path_log_probs, dtype=float),
            )
        return expected.reshape(log_probabilities.shape)

    def _forward(
        self,
        edge_weight_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
        shape: tuple,
    ) -> np.ndarray:
        """Run the forward pass, returning the log of the total probability of all paths into each node."""
        forward = np.full((self._nodes, *shape), _LOG_ZERO)
        forward[self._first] = 0
        for _, length, nodes, piece_ids in self._steps:
            path_log_probs = forward.take(nodes, axis=0) + edge_weight_fn(
                nodes, piece_ids
            )
            forward[nodes + length] = _log_add(
                forward.take(nodes + length, axis=0), path_log_probs
            )
        return forward


def _log_add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``np.logaddexp`` using NumPy operations that run several times faster."""
    return np.maximum(left, right) + np.log(
        1 + np.exp(-np.minimum(np.abs(left - right), 30))
    )
