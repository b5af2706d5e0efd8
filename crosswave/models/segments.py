"""Respondent segmentation by tool usage, using k-means on the tool flags.

Twelve flags allow at most 4,096 distinct points, regardless of the number of respondents. Spark counts respondents
per point, the weighted points are clustered, and the segments are joined back. This is equivalent to
clustering every respondent, and the result does not depend on how the data is partitioned.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    bit_count,
    broadcast,
    col,
    lit,
    when,
)

from crosswave.errors import FitError
from crosswave.operators.counting import count_combinations
from crosswave.questionnaire import EDITION, RESPONSE_ID, TOOL_FLAGS
from crosswave.runtime import collect_small, create_small_dataframe
from crosswave.storage import materialise

STARTS = 10
MAX_STEPS = 1000


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def _compute_centroids(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray, size: int
) -> np.ndarray:
    member_weights = (labels == np.arange(size)[:, None]) * weights
    return member_weights @ points / member_weights.sum(axis=1, keepdims=True)


def _run_kmeans(
    points: np.ndarray, weights: np.ndarray, size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return cluster labels and squared distances to centroids from one k-means++ run. No cluster is empty."""
    rng = np.random.default_rng(seed)
    centroid_indices: list[int] = []
    while len(centroid_indices) < size:
        sampling_weights = (
            weights * _squared_distances(points, points[centroid_indices]).min(axis=1)
            if centroid_indices
            else weights
        )
        centroid_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )

    labels = _squared_distances(points, points[centroid_indices]).argmin(axis=1)
    for _ in range(MAX_STEPS):
        new_labels = _squared_distances(
            points, _compute_centroids(points, weights, labels, size)
        ).argmin(axis=1)
        if (new_labels == labels).all() or len(np.unique(new_labels)) < size:
            return labels, (
                (points - _compute_centroids(points, weights, labels, size)[labels])
                ** 2
            ).sum(axis=1)
        labels = new_labels
    raise FitError(f"the segments didn't settle in {MAX_STEPS} steps")


def _segment_patterns(
    counts: Sequence[tuple[int, int]], tools: int, size: int
) -> list[tuple[int, int, float]]:
    if not counts:
        return []
    patterns, weights = np.array(counts, dtype=np.int64).T
    points = (patterns[:, None] >> np.arange(tools) & 1).astype(float)
    runs = [
        _run_kmeans(points, weights, min(size, len(points)), seed)
        for seed in range(STARTS)
    ]
    labels, distances = min(runs, key=lambda run: run[1] @ weights)
    return list(zip(patterns.tolist(), labels.tolist(), distances.tolist()))


def segment_by_tool_usage(
    people: DataFrame, size: int = 6, tools: Sequence[str] = TOOL_FLAGS
) -> DataFrame:
    """Assign a segment to each respondent who answered any tool flag, with the squared distance to its centroid."""
    has_answer = arrays_overlap(array(*tools), lit([0, 1]))
    bitmask = sum(
        when(col(tool) == 1, 1 << bit).otherwise(0) for bit, tool in enumerate(tools)
    )
    profiles = materialise(
        people.where(has_answer).select(
            EDITION, RESPONSE_ID, bitmask.cast("bigint").alias("pattern")
        )
    )

    counts = sorted(
        collect_small(
            count_combinations(profiles, "pattern"), "the patterns of tool use"
        )
    )
    segments = create_small_dataframe(
        people.sparkSession,
        _segment_patterns(counts, len(tools), size),
        "pattern bigint, segment int, distance double",
    )
    return profiles.join(broadcast(segments), "pattern").select(
        EDITION,
        RESPONSE_ID,
        bit_count("pattern").alias("tools_used"),
        "segment",
        "distance",
    )
