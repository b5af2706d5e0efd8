"""A conditional random field over DOM trees, with exact inference by sum-product belief propagation.

Each node is a *wrapper* around the article, *content* within it, or *boilerplate*. The pairwise potential of a
parent and child state is log-linear in the child's features. A short line can thus be content among an article's
paragraphs but boilerplate in a sidebar. Messages are passed one level at a time across all trees in a batch.
"""

from collections.abc import Sequence

import numpy as np

from crosswave.llm.extraction.features import Forest
from crosswave.llm.extraction.outline import Outline

WRAPPER, CONTENT, BOILERPLATE = STATES = range(3)
LOG_ZERO = -1e9
# Indexed by (parent state, child state). Content cannot contain wrappers, and boilerplate contains only boilerplate.
TRANSITIONS = np.tril(np.full((len(STATES), len(STATES)), LOG_ZERO), -1)
SAME_STATE = TRANSITIONS + TRANSITIONS.T
BLOCK_SEPARATOR = "\n\n"

EPOCHS = 25
BATCH_PAGES = 150
LEARNING_RATE = 0.15
PENALTY = 0.005


def _logsumexp_and_softmax(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute log-sum-exp and softmax over the child axis of scores indexed by (parent state, child state, node)."""
    max_scores = scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(np.maximum(scores - max_scores, -50))
    total = exp_scores.sum(axis=1, keepdims=True)
    return max_scores + np.log(total), exp_scores / total


def _log_potentials(
    forest: Forest, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log potentials and the gradient of the damped normaliser subtracted from them.

    A child influences its parent's state only in proportion to its share of the parent's text. This bounds the
    upward messages, so pages with thousands of paragraphs or comments behave like the training examples.
    """
    scores = scores + TRANSITIONS[:, :, None]
    normaliser, probs = _logsumexp_and_softmax(scores)
    damping = 1 - forest.text_share
    return (
        np.where(
            forest.is_redundant, SAME_STATE[:, :, None], scores - damping * normaliser
        ),
        damping * probs,
    )


def pair_marginals(forest: Forest, log_potentials: np.ndarray) -> np.ndarray:
    """Compute marginals indexed by (parent state, child state, node). Each root has an implicit wrapper parent."""
    child_messages = np.zeros(log_potentials.shape[1:])
    marginals = np.empty_like(log_potentials)
    for level in reversed(forest.levels):
        upward, marginals[:, :, level] = _logsumexp_and_softmax(
            log_potentials.take(level, 2) + child_messages.take(level, 1)
        )
        for state in STATES:
            np.add.at(child_messages[state], forest.parent[level], upward[state, 0])
    roots = forest.roots
    marginals[:, :, roots] = _logsumexp_and_softmax(
        log_potentials[:, :, roots] + child_messages[:, roots]
    )[1]
    marginals[WRAPPER + 1 :, :, roots] = 0
    # Each entry is already divided by its own upward message, so the parent's belief acts as the downward message.
    for level in forest.levels:
        marginals[:, :, level] *= marginals.take(forest.parent[level], 2).sum(axis=0)[
            :, None
        ]
    return marginals


def _score_nodes(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return sum(weights.take(column, 2) for column in features.T)


def content_marginals(
    weights: np.ndarray, outlines: Sequence[Outline]
) -> list[np.ndarray]:
    """Return each node's probability of being content, as one array per page."""
    forest = Forest(outlines)
    log_potentials, _ = _log_potentials(
        forest, _score_nodes(weights, forest.features()[0])
    )
    return np.split(
        pair_marginals(forest, log_potentials)[:, CONTENT].sum(axis=0), forest.roots[1:]
    )


def _label_nodes(outline: Outline, main_text: str) -> np.ndarray:
    """Return a mask of the nodes that match the main text's blocks in document order."""
    page_blocks = set(outline.blocks.values())
    unmatched_blocks = [
        block for block in main_text.split(BLOCK_SEPARATOR) if block in page_blocks
    ][::-1]
    labels = np.zeros(len(outline.nodes), bool)
    for node, text in outline.blocks.items():
        if unmatched_blocks and text == unmatched_blocks[-1]:
            labels[node] = True
            unmatched_blocks.pop()
    return labels


def _observed_pairs(forest: Forest, labels: np.ndarray) -> np.ndarray:
    """One-hot encode the observed state pairs.

    The article is the element with the least text among those that contain every labelled block.
    """
    label_counts = forest.totals(labels)
    contains_all = label_counts == label_counts[forest.root]
    article_chars = np.minimum.reduceat(
        np.where(contains_all, forest.chars, np.inf), forest.roots
    )
    is_wrapper = contains_all & (
        forest.chars > article_chars[np.searchsorted(forest.roots, forest.root)]
    )
    states = np.where(
        label_counts == 0, BOILERPLATE, np.where(is_wrapper, WRAPPER, CONTENT)
    )
    observed = np.zeros((len(STATES), len(STATES), len(states)))
    observed[
        np.where(forest.own.depth == 0, WRAPPER, states[forest.parent]),
        states,
        np.arange(len(states)),
    ] = 1
    return observed


class _TrainingBatch:
    """A mini-batch of labelled pages with deduplicated feature rows."""

    def __init__(self, examples: Sequence[tuple[str, str]]):
        pages = [(Outline(html), main_text) for html, main_text in examples]
        self._forest = Forest([outline for outline, _ in pages])
        self._observed = _observed_pairs(
            self._forest, np.concatenate([_label_nodes(*page) for page in pages])
        )
        features, self.feature_count = self._forest.features()
        self._patterns, self._pattern_of = np.unique(
            features, axis=0, return_inverse=True
        )

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        """Compute the gradient of the negative conditional log-likelihood: expected minus observed state pairs."""
        forest, patterns = self._forest, self._patterns
        log_potentials, normaliser_grad = _log_potentials(
            forest, _score_nodes(weights, patterns).take(self._pattern_of, 2)
        )
        residuals = (
            pair_marginals(forest, log_potentials) - self._observed
        ) * ~forest.is_redundant
        residuals -= normaliser_grad * residuals.sum(axis=1, keepdims=True)
        gradient = np.zeros_like(weights)
        for pair in zip(*np.nonzero(TRANSITIONS == 0)):
            pattern_residuals = np.repeat(
                np.bincount(self._pattern_of, residuals[pair]), patterns.shape[1]
            )
            gradient[pair] = np.bincount(
                patterns.ravel(), pattern_residuals, self.feature_count
            )
        return gradient


def fit_weights(examples: Sequence[tuple[str, str]]) -> np.ndarray:
    """Fit weights indexed by (parent state, child state, feature) to (HTML, main text) pairs.

    Runs mini-batch Adam for a fixed number of epochs, with the learning rate decaying linearly to zero.
    """
    num_batches = len(examples) // BATCH_PAGES + 1
    batches = [
        _TrainingBatch(examples[offset::num_batches]) for offset in range(num_batches)
    ]
    weights, mean, variance = np.zeros(
        (3, len(STATES), len(STATES), batches[0].feature_count)
    )
    for learning_rate, batch in zip(
        np.linspace(LEARNING_RATE, 0, EPOCHS * num_batches), batches * EPOCHS
    ):
        gradient = batch.gradient(weights) + PENALTY * weights
        mean = 0.9 * mean + 0.1 * gradient
        variance = 0.9 * variance + 0.1 * gradient**2
        weights -= learning_rate * mean / (np.sqrt(variance) + 0.1)
    return weights
