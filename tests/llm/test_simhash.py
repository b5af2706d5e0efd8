"""Tests for SimHash fingerprints, BK-trees and near-duplicate clustering."""

from itertools import combinations

import numpy as np
import pytest

from crosswave.llm import bk_trees
from crosswave.llm.bk_trees import Forest
from crosswave.llm.queries import simhash_duplicates
from crosswave.llm.simhash import bucket_masks, drop_near_duplicates, cluster_by_simhash
from tests.llm.brute_force import fingerprint, find_hamming_components
from tests.llm.corpus import (
    collect_by_id,
    documents,
    prose,
    make_documents_with_bad_ids,
)
from tests.support import read_table_rows


def compute_expected_clusters(texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    return {
        doc_id: (fingerprints[doc_id], component_id)
        for doc_id, component_id in find_hamming_components(fingerprints).items()
    }


def collect_actual_clusters(df):
    actual = collect_by_id(df, "fingerprint", "component_id")
    return {
        doc_id: (value % 2**64, component_id)
        for doc_id, (value, component_id) in actual.items()
    }


def test_query_matches_brute_force(spark, larger_dir):
    expected = compute_expected_clusters(
        {row["doc_id"]: row["text"] for row in read_table_rows(larger_dir, "documents")}
    )
    actual = collect_by_id(
        simhash_duplicates(spark, larger_dir), "fingerprint", "component_id"
    )
    assert actual == {
        doc_id: (f"{value:016x}", component_id)
        for doc_id, (value, component_id) in expected.items()
    }


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 24])
def test_clusters_transitive_near_duplicates_across_split_shards(
    spark, max_broadcast_bytes
):
    words = prose(0, 1500).split()
    texts = {
        1000 - 7 * step: " ".join(words[2 * step : 2 * step + 300])
        for step in range(120)
    }
    expected = compute_expected_clusters(texts)
    assert 1 < len({component_id for _, component_id in expected.values()}) < 30
    clusters = cluster_by_simhash(
        documents(spark, texts), shard_nodes=8, max_broadcast_bytes=max_broadcast_bytes
    )
    assert collect_actual_clusters(clusters) == expected


def test_fingerprints_edge_case_texts_and_keeps_one_document_per_cluster(spark):
    long_text = prose(1, 150_000)
    texts = {
        1: "One  two",
        2: "one\ttwo",
        3: None,
        4: "",
        5: " \n",
        6: "a b c d e",
        7: "É",
        8: "é",
        9: "a b",
    }
    texts |= {10: long_text, -11: f"{long_text} end"}
    docs = make_documents_with_bad_ids(spark, texts)
    expected = compute_expected_clusters(texts)
    assert collect_actual_clusters(cluster_by_simhash(docs)) == expected
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_by_id(deduplicated, "text") == {
        doc_id: texts[doc_id] for doc_id in (1, 3, 6, 7, 8, 9, -11)
    }


def test_deduplicating_empty_table_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, {})).isEmpty()


def test_bk_tree_finds_exactly_the_fingerprints_within_radius(monkeypatch):
    monkeypatch.setattr(bk_trees, "FRONTIER", 100)
    rng = np.random.default_rng(0)
    values = np.bitwise_xor.reduce(1 << rng.integers(44, 64, (400, 4)), axis=1)
    forest = Forest.from_bytes(
        Forest.build(np.arange(400), values, rng.integers(0, 3, 400)).to_bytes()
    )
    probes = values[:150] ^ 1
    buckets = rng.integers(0, 4, 150)
    actual = [
        pair for batch in forest.search(probes, buckets, 4) for pair in zip(*batch)
    ]
    within_radius = (
        np.bitwise_count((probes[:, None] ^ forest.fingerprints).view(np.uint64)) <= 4
    )
    assert sorted(actual) == list(
        map(tuple, np.argwhere(within_radius & (buckets[:, None] == forest.buckets)))
    )


def test_bk_tree_search_prunes_most_nodes(monkeypatch):
    values = np.random.default_rng(0).integers(-(2**63), 2**63, 5000)
    forest = Forest.build(np.arange(5000), values, np.zeros(5000, int))
    comparison_counts = []
    original_distances = bk_trees._distances
    monkeypatch.setattr(
        bk_trees,
        "_distances",
        lambda *args: comparison_counts.append(len(args[0]))
        or original_distances(*args),
    )
    assert (
        sum(
            len(probes)
            for probes, _ in forest.search(values[:50], np.zeros(50, int), 4)
        )
        == 50
    )
    assert sum(comparison_counts) < 50 * 5000 / 4


@pytest.mark.parametrize(
    ("fingerprints", "masks"), [(0, 5), (10**8, 15), (10**10, 35), (10**13, 70)]
)
def test_at_least_one_bucket_mask_excludes_any_four_differing_bits(fingerprints, masks):
    actual_masks = bucket_masks(fingerprints, 4)
    assert len(actual_masks) == masks
    for bits in combinations([*range(8), 61, 62, 63], 4):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in actual_masks)
