"""Group near-duplicate links into connected components without enumerating all pairs in a component."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from crosswave.operators.components import connected_components
from crosswave.storage import Store


class UnionFind:
    """Union-find over the rows compared by a single task. Reduces any number of edges to one per row."""

    def __init__(self, ids: np.ndarray):
        self._ids, self._places = np.unique(ids, return_inverse=True)
        self._roots = np.arange(len(self._ids))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of each pair of rows, given as row indices."""
        left = self._roots[self._places[left]]
        right = self._roots[self._places[right]]
        while (roots_differ := left != right).any():
            high = np.maximum(left, right)[roots_differ]
            low = np.minimum(left, right)[roots_differ]
            np.minimum.at(self._roots, high, low)
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents
            left, right = self._roots[high], self._roots[low]

    def leaders(self) -> np.ndarray:
        """Return the smallest id in each row's component."""
        return self._ids[self._roots[self._places]]


def with_component_ids(nodes: DataFrame, edges: DataFrame, scratch: Store) -> DataFrame:
    """Add ``component_id``: the smallest id reachable from each ``node``, itself included, via two-column ``edges``."""
    labelled_nodes = nodes.join(
        connected_components(edges, scratch).hint("merge"), "node", "left"
    )
    return labelled_nodes.select(
        *nodes.columns, coalesce("component", "node").alias("component_id")
    )
