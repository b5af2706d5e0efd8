"""Tests for the physical plan properties needed to scale to large or skewed data."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from crosswave.plans.index import named_queries
from crosswave.sinks.files import write_parquet
from crosswave.sources.dataset import Dataset
from tests.support import get_executed_plan

QUERIES_WITH_DENOMINATORS = """
    gold_profile gold_technologies gold_ai top_functions top_technologies ai_adoption unmatched_answers
""".split()


def get_query_plan(spark, data_dir, query_name):
    return get_executed_plan(named_queries()[query_name](spark, data_dir))


def parse_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]


@pytest.mark.parametrize("name", QUERIES_WITH_DENOMINATORS)
def test_counts_and_denominators_use_single_scan(
    spark, sample_dir, many_partitions, name
):
    plan = get_query_plan(spark, sample_dir, name)
    assert len(parse_scanned_columns(plan)) == 1
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


@pytest.mark.parametrize(
    ("name", "group"),
    [
        ("answer_frequencies", ["ano_pesquisa", "codigo"]),
        ("technology_pairs", ["ano_pesquisa"]),
    ],
)
def test_group_totals_avoid_broadcast_and_partition_skew(
    spark, sample_dir, many_partitions, name, group
):
    result_df = named_queries()[name](spark, sample_dir).withColumn(
        "task", spark_partition_id()
    )
    assert "Broadcast" not in get_executed_plan(result_df)
    partition_ids_by_group = defaultdict(list)
    for row in result_df.collect():
        partition_ids_by_group[tuple(row[column] for column in group)].append(row.task)
    largest_group = max(partition_ids_by_group.values(), key=len)
    assert max(Counter(largest_group).values()) < len(largest_group) / 3


def test_unused_columns_are_pruned(spark, sample_dir):
    [columns] = parse_scanned_columns(
        get_query_plan(spark, sample_dir, "gender_by_level")
    )
    assert columns == {"row_no", "ano_pesquisa", "id_resposta", "genero", "nivel"}
    assert [
        len(columns)
        for columns in parse_scanned_columns(
            get_query_plan(spark, sample_dir, "clean_age_and_time")
        )
    ] == [2, 3, 3]


def test_rules_run_after_aggregation_despite_category_filter(spark, sample_dir):
    plan = get_query_plan(spark, sample_dir, "top_functions")
    post_aggregation, pre_aggregation = plan.split("partial_count(1)")
    assert "translate(" in post_aggregation
    assert "translate(" not in pre_aggregation


def test_edition_filter_prunes_partitions(spark, sample_dir, store):
    responses_df = Dataset(spark, sample_dir).responses.select("ano_pesquisa", "nivel")
    stored_df = write_parquet(responses_df, store.root, "ano_pesquisa")
    assert re.search(
        r"PartitionFilters: \[[^\]]*= 2024",
        get_executed_plan(stored_df.where("ano_pesquisa = 2024")),
    )


@pytest.mark.parametrize(
    "name", ["probe_csv_dialect", "csv_strict_check", "csv_permissive_read"]
)
def test_uploaded_content_is_never_shuffled(spark, sample_dir, name):
    assert not re.search("Exchange|Python", get_query_plan(spark, sample_dir, name))


def test_file_names_are_checked_without_reading_content(spark, sample_dir):
    assert parse_scanned_columns(
        get_query_plan(spark, sample_dir, "resolve_edition_files")
    ) == [{"object_key"}]


def test_technology_mentions_reuses_respondent_partitioning(spark, sample_dir):
    assert (
        get_query_plan(spark, sample_dir, "technology_mentions").count("Exchange") == 1
    )
