"""Tests for the utilities shared by the corpus operators."""

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, spark_partition_id, when

from crosswave.llm import frames
from crosswave.llm.links import UnionFind
from tests.llm.brute_force import find_connected_components
from tests.llm.corpus import collect_by_id, make_documents_with_bad_ids


def test_deduplicate_by_id_keeps_row_with_smallest_text(spark):
    texts = {1: "b", 2: None, 3: ""}
    docs_df = make_documents_with_bad_ids(spark, texts)
    assert frames.deduplicate_by_id(docs_df).columns == docs_df.columns
    assert collect_by_id(frames.deduplicate_by_id(docs_df), "text") == texts


def test_salted_join_spreads_skewed_key_across_partitions(spark, many_partitions):
    df = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    )
    joined_df = frames.salted_join(
        df,
        frames.store(frames.aggregate_by_key(df, "key", first=F.min("id"))),
        "key",
        "id",
    )
    counts = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*"), count_if(col("first") == 0))
        .collect()
    )
    assert (sum(row[1] for row in counts), sum(row[2] for row in counts)) == (
        30_000,
        10_000,
    )
    assert max(row[2] for row in counts) < 2500


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        frames.collect_sample(spark.range(0, 5000, 1, partitions), 20, col("id"))
        for partitions in (1, 7)
    ]
    assert samples[0] == samples[1]
    assert len(samples[0]) == 20
    assert frames.collect_sample(spark.range(0), 20, col("id")) == []


def test_union_find_components_match_brute_force():
    rng = np.random.default_rng(0)
    ids = rng.permutation(300) - 100
    edges = rng.integers(0, 300, (2, 220))
    union_find = UnionFind(ids)
    for left, right in np.split(edges, 4, axis=1):
        union_find.link(left, right)
    assert dict(
        zip(ids.tolist(), union_find.leaders().tolist())
    ) == find_connected_components(ids.tolist(), ids[edges].T.tolist())
