"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), stored as a forest in flat arrays.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, if a probe is at distance ``d``
from a node, all matches within radius ``r`` are under edges ``d - r`` to ``d + r``, so all other edges are pruned.
"""

from collections.abc import Iterator

import numpy as np

from shoptide.llm.arrays import expand_run_indices, lengths_to_offsets, run_start_mask

_VISIT_BATCH_SIZE = 1 << 16
# Mask d has its lowest d bits set, one for each distance from 1 to d.
_LOW_BIT_MASKS = np.array([(1 << distance) - 1 for distance in range(65)], np.uint64)


class BKForest:
    """One BK-tree per shard, indexing that shard's distinct fingerprints."""

    def __init__(self, shards: np.ndarray, fingerprints: np.ndarray):
        self._shards, branch = np.unique(shards, return_inverse=True)
        pending = fingerprints
        values = []
        edges = []
        num_nodes = 0

        # Build breadth-first: the first value in each branch becomes a node, and the rest are assigned to its subtrees.
        while len(pending):
            order = np.argsort(branch, kind="stable")
            branch, pending = branch[order], pending[order]
            is_node = run_start_mask(branch)
            values.append(pending[is_node])
            edges.append(branch[is_node])
            parent = np.cumsum(is_node) - 1
            distance = _hamming_distance(pending, values[-1][parent])
            branch = ((num_nodes + parent) * 64 + distance - 1)[distance > 0]
            pending = pending[distance > 0]
            num_nodes += len(values[-1])

        # Roots are stored first. Each node's children are contiguous and sorted by distance.
        self._values = np.concatenate(values)
        parent, bit = np.divmod(np.concatenate(edges)[len(self._shards) :], 64)
        self._first_child = lengths_to_offsets(
            np.bincount(parent, minlength=num_nodes)
        ) + len(self._shards)
        self._edges = np.zeros(num_nodes, np.uint64)
        np.add.at(self._edges, parent, np.uint64(1) << bit.astype(np.uint64))

    def visits(
        self, shards: np.ndarray, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Search for each probe in its shard's tree. Yield batches of probe indices, visited nodes and distances."""
        stack = [(np.arange(len(probes)), np.searchsorted(self._shards, shards))]
        while stack:
            probe_idx, node_idx = stack.pop()
            if len(probe_idx) > _VISIT_BATCH_SIZE:
                stack.append(
                    (probe_idx[_VISIT_BATCH_SIZE:], node_idx[_VISIT_BATCH_SIZE:])
                )
                probe_idx = probe_idx[:_VISIT_BATCH_SIZE]
                node_idx = node_idx[:_VISIT_BATCH_SIZE]
            distance = _hamming_distance(probes[probe_idx], self._values[node_idx])
            yield probe_idx, node_idx, distance
            edges = self._edges[node_idx]
            num_skipped = np.bitwise_count(
                edges & _LOW_BIT_MASKS.take(distance - radius - 1, mode="clip")
            )
            visit_idx, child_offset = expand_run_indices(
                np.bitwise_count(
                    edges & _LOW_BIT_MASKS.take(distance + radius, mode="clip")
                )
                - num_skipped
            )
            if len(visit_idx):
                stack.append(
                    (
                        probe_idx[visit_idx],
                        (self._first_child[node_idx] + num_skipped)[visit_idx]
                        + child_offset,
                    )
                )

    def links(
        self, shards: np.ndarray, probes: np.ndarray, radius: int
    ) -> list[np.ndarray]:
        """Return fingerprint pairs that connect each probe to all matches within ``radius`` in its shard's tree.

        Matches are merged into connected components as they are found, so there are fewer pairs than fingerprints.
        """
        fingerprints, vertex_ids = np.unique(
            np.concatenate([self._values, probes]), return_inverse=True
        )
        roots = np.arange(len(fingerprints))
        for probe_idx, node_idx, distance in self.visits(shards, probes, radius):
            is_match = distance <= radius
            _union_components(
                roots,
                vertex_ids[node_idx[is_match]],
                vertex_ids[len(self._values) + probe_idx[is_match]],
            )
        is_non_root = roots != np.arange(len(fingerprints))
        return [fingerprints[is_non_root], fingerprints[roots[is_non_root]]]


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's components in place. Invariant: ``roots`` maps each vertex to its component's lowest id."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
