"""Flat array representation of batched DOM trees, with language-independent node features."""

from collections.abc import Sequence
from itertools import chain

import numpy as np

from crosswave.llm.batches import run_starts
from crosswave.llm.extraction.outline import SemanticHint, NodeKind, Node, Outline

SHARE_BIN_EDGES = [0.05, 0.2, 0.5, 0.8, 0.999]
LINK_DENSITY_BIN_EDGES = [0.01, 0.25, 0.5, 0.8]
LENGTH_BIN_EDGES = [15, 40, 100, 250, 800]
# Weight applied to text under an element with a boilerplate hint when aggregating it into ancestors.
BOILERPLATE_WEIGHT = 0.02


def _find_headline(outline: Outline) -> int:
    """Return the index of the text block most likely to be the article's headline, or 0 if there is none."""
    best = (2, 0, 0)
    for node_id, text in outline.blocks.items():
        block = outline.nodes[node_id]
        element = outline.nodes[block.parent]
        in_title = 3 * len(text) >= len(outline.title) and text in outline.title
        if in_title or element.kind == NodeKind.HEADLINE:
            score = (
                2 * in_title
                + 3 * (element.kind == NodeKind.HEADLINE)
                + (element.kind == NodeKind.HEADING)
            )
            score -= (block.link_chars > 0) + (
                outline.nodes[element.parent].hint >= SemanticHint.HEADER
            )
            best = max(best, (score, len(text), -node_id))
    return -best[2]


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1e-9)


def _bucketise(
    values: np.ndarray, bin_edges: Sequence[float]
) -> tuple[np.ndarray, int]:
    return np.searchsorted(bin_edges, values, "right"), len(bin_edges) + 1


class Forest:
    """A batch of page trees with consecutively indexed nodes and subtree aggregates."""

    def __init__(self, outlines: Sequence[Outline]):
        sizes = [len(outline.nodes) for outline in outlines]
        self.roots = np.cumsum([0, *sizes[:-1]])
        self.root = np.repeat(self.roots, sizes)
        fields = chain.from_iterable(
            chain.from_iterable(outline.nodes for outline in outlines)
        )
        self.own = Node(*np.fromiter(fields, np.int64).reshape(-1, len(Node._fields)).T)
        self.parent = self.root + self.own.parent
        by_depth = np.argsort(self.own.depth, kind="stable")
        self.levels = np.split(by_depth, run_starts(self.own.depth[by_depth])[1:])[1:]
        self.chars = self.totals(self.own.chars)
        self.headline = np.repeat(
            self.roots + [_find_headline(outline) for outline in outlines], sizes
        )
        control_nodes = [
            root + node
            for root, outline in zip(self.roots, outlines)
            for node in outline.controls
        ]
        self.controls = np.bincount(
            np.array(control_nodes, np.int64), minlength=len(self.root)
        )
        self.text_share = _safe_divide(self.chars, self.chars[self.parent])
        # A container with no semantic hint is redundant if it holds all of its parent's text.
        is_generic = (self.own.kind == NodeKind.BOX) & (
            self.own.hint == SemanticHint.NONE
        )
        self.is_redundant = is_generic & (self.own.depth > 0) & (self.text_share == 1)

    def totals(
        self, values: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum values over each subtree, optionally weighting each child's total before adding it to its parent."""
        totals = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(
                totals,
                self.parent[level],
                totals[level] * (1 if weights is None else weights[level]),
            )
        return totals

    def _over_children(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        results = np.zeros(len(values))
        operation.at(results, self.parent, values * (self.own.depth > 0).astype(float))
        return results

    def _openings(self) -> np.ndarray:
        """Classify each node's first text block as prose (0), label (1), link (2) or heading (3)."""
        nodes, last = self.own, len(self.root) - 1
        is_heading = np.isin(
            nodes.kind[self.parent], [NodeKind.HEADLINE, NodeKind.HEADING]
        )
        is_label = (nodes.chars < LENGTH_BIN_EDGES[1]) & (nodes.ends_sentence == 0)
        block_types = np.select(
            [4 * nodes.link_chars > nodes.chars, is_heading, is_label], [2, 3, 1]
        )
        first_block = np.minimum.accumulate(
            np.where(nodes.kind == NodeKind.TEXT, np.arange(last + 1), last)[::-1]
        )[::-1]
        return block_types[first_block]

    def features(self) -> tuple[np.ndarray, int]:
        """Return the active feature indices for each node and the total number of features.

        Each categorical variable is a (per-node values, cardinality) pair. Features are crosses of these variables.
        """
        nodes = self.own
        node_ids = np.arange(len(self.root))
        page_has_headline = self.headline != self.root
        contains_headline = (
            self.totals((node_ids == self.headline) & page_has_headline) > 0
        )
        weights = np.where(
            (nodes.hint == SemanticHint.FURNITURE) & ~contains_headline,
            BOILERPLATE_WEIGHT,
            1,
        )
        prose_chars = self.totals(nodes.chars - nodes.link_chars, weights)
        block_counts = self.totals(nodes.kind == NodeKind.TEXT)
        weighted_chars = prose_chars * weights
        max_child_chars = self._over_children(np.maximum, weighted_chars)

        _, group_ids, group_sizes = np.unique(
            self.parent << 32 | nodes.style, return_inverse=True, return_counts=True
        )
        same_style_siblings = group_sizes[group_ids] - 1
        in_boilerplate = np.minimum(weights, weights[self.parent])[self.parent] < 1
        cumulative_chars = np.cumsum((nodes.chars - nodes.link_chars) * ~in_boilerplate)

        kind = nodes.kind, len(NodeKind)
        hint = nodes.hint, len(SemanticHint)
        parent_kind = nodes.kind[self.parent], len(NodeKind)
        parent_hint = nodes.hint[self.parent], len(SemanticHint)
        size = _bucketise(block_counts, [1, 2, 4])
        length = _bucketise(self.chars, LENGTH_BIN_EDGES)
        block_length = _bucketise(
            _safe_divide(self.chars, block_counts), LENGTH_BIN_EDGES
        )
        link_density = _bucketise(
            _safe_divide(self.totals(nodes.link_chars), self.chars),
            LINK_DENSITY_BIN_EDGES,
        )
        sentence_share = _bucketise(
            _safe_divide(self.totals(nodes.ends_sentence), block_counts), [0.01, 0.55]
        )
        share_of_parent = _bucketise(
            _safe_divide(weighted_chars, prose_chars[self.parent]), SHARE_BIN_EDGES
        )
        share_of_page = _bucketise(
            _safe_divide(weighted_chars, prose_chars[self.root]), SHARE_BIN_EDGES
        )
        paragraph_share = _bucketise(
            _safe_divide(
                self._over_children(np.add, weighted_chars * (block_counts == 1)),
                prose_chars,
            ),
            [0.2, 0.6],
        )
        headline_child_share = _bucketise(
            _safe_divide(
                self._over_children(np.add, weighted_chars * contains_headline),
                prose_chars,
            ),
            [0.2, 0.6],
        )
        has_headline_only_child = (
            self._over_children(np.add, contains_headline & (block_counts == 1)) > 0,
            2,
        )
        relative_position = (
            page_has_headline
            * np.where(contains_headline, 1, np.where(node_ids < self.headline, 2, 3)),
            4,
        )
        style_repeats = _bucketise(same_style_siblings, [1, 3])
        is_record = (block_counts > 1) & (same_style_siblings > 0)
        record_share = _bucketise(
            _safe_divide(
                self._over_children(np.add, block_counts * is_record), block_counts
            ),
            [0.6],
        )
        first_block_type = self._openings(), 4
        headline_distance = _bucketise(
            (cumulative_chars[node_ids - 1] - cumulative_chars[self.headline])
            * (relative_position[0] == 3),
            [1, 150],
        )
        is_largest = weighted_chars >= max_child_chars[self.parent], 2
        has_controls = self.totals(self.controls) > 0, 2
        has_content_hint = nodes.hint == SemanticHint.CONTENT
        has_content_descendant = (
            self.totals(has_content_hint, weights) - has_content_hint >= 1,
            2,
        )
        feature_crosses = [
            [(nodes.depth == 0, 2), (block_counts > 0, 2)],
            [hint],
            [link_density],
            [kind, hint],
            [kind, link_density],
            [kind, parent_kind],
            [kind, size],
            [kind, relative_position],
            [hint, parent_hint],
            [hint, relative_position, is_largest],
            [hint, has_content_descendant],
            [hint, has_controls, (contains_headline, 2)],
            [size, length],
            [size, block_length, sentence_share],
            [size, link_density],
            [size, paragraph_share, relative_position],
            [share_of_parent, is_largest],
            [share_of_page, relative_position],
            [relative_position, headline_distance, size],
            [relative_position, headline_distance, hint],
            [kind, style_repeats, link_density],
            [style_repeats, size, first_block_type],
            [record_share, first_block_type, paragraph_share],
            [headline_child_share, has_headline_only_child, paragraph_share],
        ]
        columns, num_features = [], 0
        for cross in feature_crosses:
            values, shape = zip(*cross)
            columns.append(num_features + np.ravel_multi_index(values, shape))
            num_features += int(np.prod(shape))
        return np.stack(columns, axis=1), num_features
