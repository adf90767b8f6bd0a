"""A Burkhard-Keller tree over 64-bit fingerprints, stored in two flat arrays."""

from typing import NamedTuple

import numpy as np

_N_DISTANCES = 65


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distances between signed 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BKTree(NamedTuple):
    """A BK-tree whose children are keyed by their Hamming distance to the parent.

    ``values`` lists the nodes breadth-first. Edge ``k`` leads to node ``k + 1`` and is encoded as
    ``65 * parent + distance``, so the edges are sorted and each parent's edges are contiguous.
    """

    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> "BKTree":
        """Build a tree from one or more fingerprints, one level at a time."""
        values = fingerprints.copy()
        edges = np.empty(len(fingerprints) - 1, np.int64)
        pending = fingerprints[1:]
        parents = np.zeros(len(edges), np.int64)
        size = 1
        while len(pending):
            edge_keys = parents * _N_DISTANCES + hamming_distances(
                pending, values[parents]
            )
            level_edges, first_indices, inverse = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            values[size : size + len(level_edges)] = pending[first_indices]
            edges[size - 1 : size - 1 + len(level_edges)] = level_edges
            pending = np.delete(pending, first_indices)
            parents = np.delete(size + inverse, first_indices)
            size += len(level_edges)
        return cls(values, edges)

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, value) pairs with a Hamming distance of at most ``radius``.

        By the triangle inequality, a query at distance d from a node only needs the edges from
        d - radius to d + radius. All queries traverse the tree together.
        """
        nodes = np.zeros(len(queries), np.int64)
        matched_queries = [queries[:0]]
        matched_nodes = [nodes[:0]]
        while len(queries):
            distances = hamming_distances(queries, self.values[nodes])
            matched_queries.append(queries[distances <= radius])
            matched_nodes.append(nodes[distances <= radius])
            lower_bounds = nodes * _N_DISTANCES + np.maximum(distances - radius, 0)
            upper_bounds = nodes * _N_DISTANCES + np.minimum(
                distances + radius + 1, _N_DISTANCES
            )
            first_edges = self.edges.searchsorted(lower_bounds)
            n_edges = self.edges.searchsorted(upper_bounds) - first_edges
            queries = np.repeat(queries, n_edges)
            offsets = first_edges + 1 - (np.cumsum(n_edges) - n_edges)
            nodes = np.arange(len(queries)) + np.repeat(offsets, n_edges)
        return (
            np.concatenate(matched_queries),
            self.values[np.concatenate(matched_nodes)],
        )
