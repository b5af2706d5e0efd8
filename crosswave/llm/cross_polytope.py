"""Multiprobe cross-polytope locality-sensitive hashing (LSH) for angular distance (Andoni et al., NeurIPS 2015).

Each hash rotates a vector using three fast Hadamard transforms with random signs and returns the nearest signed axis.
Only additions and sign flips are used, so hashes are bit-for-bit reproducible across machines.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

# Shorter vectors are padded to this width, since low-dimensional Hadamard rotations are far from random.
MIN_WIDTH = 64
ROTATIONS = 3
PROBED_HASHES = 2
PROBED_VERTICES = 5
PROBES = 12
TRIAL_PAIRS = 2000
HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


def padded_width(dim: int) -> int:
    """Return the power-of-two width to which vectors of dimension ``dim`` are padded."""
    return max(MIN_WIDTH, 1 << (dim - 1).bit_length())


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the unscaled Walsh-Hadamard transform to each column in log2(width) butterfly steps."""
    width, num_vectors = columns.shape
    for step in range(width.bit_length() - 1):
        halves = columns.reshape(width >> step + 1, 2, num_vectors << step)
        columns = np.empty_like(halves)
        np.add(halves[:, 0], halves[:, 1], out=columns[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=columns[:, 1])
    return columns.reshape(width, num_vectors)


@dataclass(frozen=True)
class Hasher:
    """Cross-polytope hasher. In each table, ``cell_hashes`` hashes select a cell and two more a bucket within it.

    Probes vary only the last two hashes and stay within the cell, so each vector is shuffled once per table.
    """

    cell_hashes: int
    tables: int
    seed: int

    @classmethod
    def tuned(
        cls,
        min_cells: float,
        dims: tuple[int, int],
        min_cosine: float,
        miss_rate: float,
        seed: int,
    ) -> "Hasher":
        """Create a hasher with at least ``min_cells`` cells and enough tables to meet ``miss_rate`` at ``min_cosine``.

        ``dims`` holds the minimum and maximum vector dimensions. Single-table recall is estimated on random
        pairs at exactly ``min_cosine``; recall is higher for more similar pairs.
        """
        hasher = cls(
            max(1, math.ceil(math.log(max(min_cells, 1), 2 * padded_width(dims[0])))),
            1,
            seed,
        )
        left, ortho = np.random.default_rng(seed).normal(
            size=(2, TRIAL_PAIRS, padded_width(dims[1]))
        )
        left /= np.linalg.norm(left, axis=1, keepdims=True)
        ortho -= left * (left * ortho).sum(axis=1, keepdims=True)
        right = min_cosine * left + math.sqrt(
            1 - min_cosine**2
        ) * ortho / np.linalg.norm(ortho, axis=1, keepdims=True)
        probes = hasher.probes(np.concatenate([left, right]), 0)
        pair_indices = np.arange(TRIAL_PAIRS)
        num_missed = (
            ~is_candidate_pair(probes, pair_indices, pair_indices + TRIAL_PAIRS)
        ).sum()
        return replace(
            hasher,
            tables=math.ceil(
                math.log(miss_rate) / math.log((num_missed + 1) / (TRIAL_PAIRS + 2))
            ),
        )

    def _rotated(self, vectors: np.ndarray, table: int, hash_index: int) -> np.ndarray:
        num_vectors, dim = vectors.shape
        columns = np.zeros((padded_width(dim), num_vectors), np.float32)
        columns[:dim] = vectors.T
        rng = np.random.default_rng([self.seed, table, hash_index])
        for signs in rng.choice(np.float32([-1, 1]), (ROTATIONS, len(columns), 1)):
            columns = hadamard(columns * signs)
        return np.ascontiguousarray(columns.T)

    def _nearest_vertices(
        self, vectors: np.ndarray, table: int, hash_index: int, k: int
    ) -> tuple:
        """Return the ``k`` nearest signed axes, nearest first, and each one's squared score gap to the nearest."""
        rotated = self._rotated(vectors, table, hash_index)
        rows = np.arange(len(vectors))
        magnitudes = np.abs(rotated)
        vertices = np.empty((len(rows), k), np.int64)
        scores = np.empty((len(rows), k))
        for rank in range(k):
            axes = magnitudes.argmax(axis=1)
            vertices[:, rank], scores[:, rank] = (
                2 * axes + (rotated[rows, axes] < 0),
                magnitudes[rows, axes],
            )
            magnitudes[rows, axes] = -1
        return vertices, (scores[:, :1] - scores) ** 2

    def cells(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each vector's cell ID in the given hash table."""
        cell_ids = np.zeros(len(vectors), np.int64)
        for hash_index in range(self.cell_hashes):
            cell_ids = (
                cell_ids * HASH_MULTIPLIER
                + self._nearest_vertices(vectors, table, hash_index, 1)[0][:, 0]
            )
        return cell_ids

    def probes(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return the buckets most likely to contain each vector's neighbours, starting with its own bucket."""
        buckets = self.cells(vectors, table)[:, None]
        costs = np.zeros((len(vectors), 1))
        for hash_index in range(self.cell_hashes, self.cell_hashes + PROBED_HASHES):
            vertices, gaps = self._nearest_vertices(
                vectors, table, hash_index, PROBED_VERTICES
            )
            buckets = (
                buckets[:, :, None] * HASH_MULTIPLIER + vertices[:, None, :]
            ).reshape(len(vectors), -1)
            costs = (costs[:, :, None] + gaps[:, None, :]).reshape(len(vectors), -1)
        return np.take_along_axis(
            buckets, np.argsort(costs, axis=1, kind="stable")[:, :PROBES], axis=1
        )


def probes_home_bucket(
    probes: np.ndarray, query_rows: np.ndarray, target_rows: np.ndarray
) -> np.ndarray:
    """Return whether each query row probes the home bucket of its paired target row."""
    home_buckets = probes[target_rows, 0]
    is_match = probes[query_rows, 0] == home_buckets
    unmatched = np.flatnonzero(~is_match)
    is_match[unmatched] = (
        probes[query_rows[unmatched]] == home_buckets[unmatched, None]
    ).any(axis=1)
    return is_match


def is_candidate_pair(
    probes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return whether either row in each pair probes the other's home bucket."""
    return probes_home_bucket(probes, left, right) | probes_home_bucket(
        probes, right, left
    )
