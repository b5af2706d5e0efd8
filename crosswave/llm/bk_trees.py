"""A forest of BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), stored in flat arrays.

A node has at most one child per Hamming distance. By the triangle inequality, if a query is at distance d from a
node, matches within ``radius`` can only be in the subtrees under edges d - radius to d + radius.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from crosswave.llm.batches import expand_ranges

BITS = 64
# Number of (query, node) pairs per search batch.
FRONTIER = 1 << 16


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def _edge_key(parent: np.ndarray, distance: np.ndarray) -> np.ndarray:
    return parent * (BITS + 1) + distance


class Forest(NamedTuple):
    """One BK-tree per bucket. Nodes are sorted by bucket, and a bucket's first node is its root.

    ``edges`` holds the sorted (parent, distance) keys, negative for roots. ``children`` holds each edge's child node.
    """

    ids: np.ndarray
    fingerprints: np.ndarray
    buckets: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, fingerprints: np.ndarray, buckets: np.ndarray
    ) -> "Forest":
        """Build all trees level by level. The first node per edge becomes the child; the rest go in its subtree."""
        order = np.lexsort((ids, buckets))
        ids = ids[order]
        fingerprints = fingerprints[order]
        buckets = buckets[order]
        roots = np.searchsorted(buckets, buckets)
        edges = np.full(len(ids), -1)
        pending = np.flatnonzero(roots != np.arange(len(ids)))
        parents = roots[pending]
        while len(pending):
            edge_keys = _edge_key(
                parents, _distances(fingerprints[pending], fingerprints[parents])
            )
            unique_keys, first_indices, inverse = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges[pending[first_indices]] = unique_keys
            next_parents = pending[first_indices][inverse]
            parents = next_parents[next_parents != pending]
            pending = pending[next_parents != pending]
        children = np.argsort(edges, kind="stable")
        return cls(ids, fingerprints, buckets, edges[children], children)

    @classmethod
    def from_bytes(cls, data: bytes) -> "Forest":
        """Deserialise a forest produced by ``to_bytes``."""
        return cls(*np.frombuffer(data, "<i8").reshape(len(cls._fields), -1))

    def to_bytes(self) -> bytes:
        """Serialise the forest to a single value for a binary column."""
        return np.stack(self).astype("<i8").tobytes()

    def search(
        self, fingerprints: np.ndarray, buckets: np.ndarray, radius: int
    ) -> Iterator[tuple]:
        """Search the tree for each query's bucket, yielding batches of (query, node) indices within ``radius``."""
        roots = np.searchsorted(self.buckets, buckets).clip(max=len(self.buckets) - 1)
        queries = np.flatnonzero(self.buckets[roots] == buckets)
        stack = [(queries, roots[queries])]
        while stack:
            queries, nodes = stack.pop()
            distances = _distances(fingerprints[queries], self.fingerprints[nodes])
            yield queries[distances <= radius], nodes[distances <= radius]
            edge_starts = np.searchsorted(
                self.edges, _edge_key(nodes, np.maximum(distances - radius, 0)), "left"
            )
            edge_ends = np.searchsorted(
                self.edges,
                _edge_key(nodes, np.minimum(distances + radius, BITS)),
                "right",
            )
            pair_indices, edge_indices = expand_ranges(edge_starts, edge_ends)
            for start in range(0, len(edge_indices), FRONTIER):
                batch = slice(start, start + FRONTIER)
                stack.append(
                    (queries[pair_indices[batch]], self.children[edge_indices[batch]])
                )
