"""Tests for similarity joins and connected components against brute-force implementations."""

import itertools
import random

from crosswave.operators.components import connected_components
from crosswave.operators.similarity import cluster_spellings
from crosswave.plans.answers import technology_name_groups
from crosswave.runtime import create_small_dataframe
from tests.support import to_multiset, rows


def is_one_edit_apart(shorter, longer):
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def compute_expected_groups(mention_counts):
    pairs = itertools.combinations(
        sorted((name for name in mention_counts if len(name) >= 5), key=len), 2
    )
    groups = find_connected_components(
        mention_counts, [pair for pair in pairs if is_one_edit_apart(*pair)]
    )
    return to_multiset(
        (
            name,
            mention_counts[name],
            min(group, key=lambda n: (-mention_counts[n], n)),
            len(group),
            sum(map(mention_counts.get, group)),
        )
        for name, group in groups.items()
    )


def test_cluster_spellings_handles_dense_matches_transpositions_repeats_and_long_names(
    spark, many_partitions
):
    rng = random.Random(3)
    names = {"".join(rng.choices("aé😀", k=rng.randint(4, 7))) for _ in range(250)}
    names |= {"swapped", "swapepd", "x" * 2000, "x" * 1999 + "y", "x" * 1998 + "zz"}
    mention_counts = {name: rng.randint(1, 3) for name in sorted(names)}
    groups_df = cluster_spellings(
        create_small_dataframe(
            spark, mention_counts.items(), "name string, mentions bigint"
        )
    )
    assert rows(groups_df) == compute_expected_groups(mention_counts)


def test_connected_components_handles_long_chains_and_hubs(spark, many_partitions):
    rng = random.Random(4)
    chain = rng.sample(range(600), 600)
    edges = [
        *itertools.pairwise(chain),
        *[(999, leaf) for leaf in range(700, 900)],
        (1000, 1000),
        (1002, 1001),
    ]
    components = find_connected_components(set(itertools.chain(*edges)), edges)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert rows(
        connected_components(create_small_dataframe(spark, edges, "a bigint, b bigint"))
    ) == to_multiset(expected)
