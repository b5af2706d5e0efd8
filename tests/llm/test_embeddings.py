"""Tests for near-duplicate detection on embeddings."""

import numpy as np
import pytest

from crosswave.llm.cross_polytope import Hasher, hadamard, is_candidate_pair
from crosswave.llm.embeddings import cluster_embeddings
from crosswave.llm.queries import embedding_duplicates
from crosswave.runtime import create_small_dataframe
from tests.llm.brute_force import find_cosine_components
from tests.llm.corpus import collect_by_id, with_clashing_columns
from tests.support import read_table_rows

SCHEMA = "vec_id long, embedding array<double>"


def classes(spark, records, **options):
    embeddings_df = with_clashing_columns(
        create_small_dataframe(spark, records, SCHEMA)
    ).repartition(3)
    return collect_by_id(
        cluster_embeddings(embeddings_df, **options), "n_links", "component_id"
    )


def test_embedding_duplicates_matches_brute_force(spark, sample_dir):
    vectors = np.array(
        [row["embedding"] for row in read_table_rows(sample_dir, "embeddings")]
    )
    expected = {
        row: (degree, root, row == root)
        for row, (degree, root) in find_cosine_components(vectors).items()
    }
    assert (
        collect_by_id(
            embedding_duplicates(spark, sample_dir), "n_links", "component_id", "kept"
        )
        == expected
    )


@pytest.mark.parametrize(("part_vectors", "wave_tables"), [(8192, 4), (48, 100)])
def test_counts_each_edge_once_across_batches_hash_tables_chunks_and_duplicates(
    spark, part_vectors, wave_tables
):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(60, 48))
    large_cluster = np.repeat(centroids[:1], 130, axis=0)
    small_clusters = np.repeat(centroids, 4, axis=0)
    vectors = np.concatenate([large_cluster, small_clusters]) + rng.normal(
        size=(370, 48)
    ) * rng.uniform(0.02, 0.3, (370, 1))
    vectors = rng.permutation(np.concatenate([vectors, vectors[::10], vectors[:3]]))
    options = {
        "miss_rate": 1e-7,
        "part_vectors": part_vectors,
        "wave_tables": wave_tables,
    }
    actual = classes(spark, enumerate(vectors.tolist()), **options)
    assert actual == find_cosine_components(vectors)


def test_invalid_vectors_form_singleton_components(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    records = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (22, [1e-320, 2e-320]),
    ]
    records += [
        (23, [1.0, 2.0, 0.0]),
        (24, [-1.0, -2.0]),
        (None, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (20, None),
    ]
    singletons = {vec_id: (0, vec_id) for vec_id in [*range(12), 23, 24]}
    assert classes(spark, records) == singletons | dict.fromkeys([20, 21, 22], (2, 20))
    assert classes(spark, []) == {}


def test_cosine_threshold_is_an_inclusive_lower_bound(spark):
    records = [
        (1, [1.0, 0, 0, 0, 0]),
        (2, [19.0, 5, 3, 2, 1]),
        (3, [18.999999, -5, -3, -2, -1]),
    ]
    assert classes(spark, records) == {1: (1, 1), 2: (1, 1), 3: (0, 3)}


def test_fast_hadamard_transform_matches_matrix_multiplication():
    hadamard_matrix = np.array(
        [
            [(-1) ** (row & column).bit_count() for column in range(16)]
            for row in range(16)
        ]
    )
    column_vectors = np.random.default_rng(0).normal(size=(16, 5))
    assert np.allclose(hadamard(column_vectors), hadamard_matrix @ column_vectors)


@pytest.mark.parametrize(
    ("cells", "length"), [(1, 64), (10**6, 64), (1000, 200), (1, 3)]
)
def test_recall_at_threshold_meets_target_across_corpus_sizes(cells, length):
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(7).normal(size=(2000, length, 2))
    )[0].transpose(2, 0, 1)
    vectors = np.concatenate([base, 0.95 * base + np.sqrt(1 - 0.95**2) * orthogonal])
    indices = np.arange(2000)
    hasher = Hasher.tuned(cells, (length, length), 0.95, 0.001, 0)
    matches = [
        is_candidate_pair(hasher.probes(vectors, table), indices, indices + 2000)
        for table in range(hasher.tables)
    ]
    assert np.any(matches, axis=0).mean() > 0.995
