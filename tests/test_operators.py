"""Unit tests for the generic operators, using inputs built for each case."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, greatest, lit, spark_partition_id, upper

from crosswave.errors import InputError
from crosswave.operators.columns import (
    ensure_columns,
    order_column_names,
    require_columns,
    union_by_name,
)
from crosswave.operators.counting import Dimension, count_by
from crosswave.operators.duplicates import cells_digest
from crosswave.operators.multiselect import count_distinct_people_by_mark
from crosswave.operators.ranking import top_by_count, with_row_number
from crosswave.operators.respondents import (
    correct_technologies,
    deduplicate_responses,
    filter_invalid_keys,
)
from crosswave.operators.rollups import filtered_rollups
from crosswave.operators.shares import composition, with_group_total
from crosswave.operators.skew import with_salted_aggregates
from crosswave.runtime import collect_small, create_small_dataframe
from tests.support import to_multiset, rows

RESPONSES_SCHEMA = "ano_pesquisa int, id_resposta string, row_no bigint, nivel string"


def test_union_matches_columns_by_name(spark):
    union_df = union_by_name(
        [
            create_small_dataframe(spark, [(1, 2)], "b int, a int"),
            create_small_dataframe(spark, [(3, 4)], "a int, c int"),
        ]
    )
    assert rows(
        union_df, *order_column_names(union_df.columns, ["c", "absent"])
    ) == to_multiset([(None, 2, 1), (4, 3, None)])


def test_missing_columns_are_reported_or_added_as_nulls(spark):
    df = create_small_dataframe(spark, [(1,)], "a int")
    with pytest.raises(InputError, match="b, c"):
        require_columns(df, ["a", "b", "c"], "the table")
    assert rows(ensure_columns(df, ["a", "b"])) == to_multiset([(1, None)])


def test_deduplication_keeps_entire_first_row_per_respondent(spark):
    valid_records = [
        (2024, " a ", 2, "late"),
        (2024, "a", 1, None),
        (2024, "A", 3, "upper"),
        (2025, "a", 4, "next year"),
    ]
    responses_df = create_small_dataframe(
        spark,
        [*valid_records, (None, "a", 5, "x"), (2024, "\t", 6, "x")],
        RESPONSES_SCHEMA,
    )
    assert rows(deduplicate_responses(responses_df)) == to_multiset(valid_records[1:])
    assert rows(filter_invalid_keys(responses_df), "row_no", "reason") == to_multiset(
        [(5, "missing_edition"), (6, "blank_id")]
    )


def test_deduplication_is_order_independent_without_row_numbers(spark):
    records = [(2024, "a", 0, f"answer {number}") for number in range(30)]
    dfs = [
        create_small_dataframe(spark, ordered_records, RESPONSES_SCHEMA).drop("row_no")
        for ordered_records in (records, records[::-1])
    ]
    assert rows(deduplicate_responses(dfs[0])) == rows(
        deduplicate_responses(dfs[1].repartition(5))
    )


def test_technology_columns_are_corrected_by_edition_and_only_once(spark):
    schema = "ano_pesquisa int, cloud_preferida string, linguagem_preferida string"
    corrected_df = correct_technologies(
        create_small_dataframe(spark, [(2024, "R", "x"), (2025, "AWS", "SQL")], schema)
    )
    rerun_df = correct_technologies(
        corrected_df.withColumn("cloud_preferida", lit("changed"))
    )
    assert rows(rerun_df, "linguagem_corrigida", "cloud_corrigida") == to_multiset(
        [("R", None), ("SQL", "AWS")]
    )


def test_dimension_accepts_any_column_function(spark):
    respondents_df = create_small_dataframe(
        spark,
        [(2024, "1", 1, "ab"), (2024, "2", 2, "AB"), (2025, "1", 3, "c")],
        RESPONSES_SCHEMA,
    )
    assert rows(
        count_by(respondents_df, by=[], level=Dimension("nivel", upper))
    ) == to_multiset([("AB", 2), ("C", 1)])


def test_group_total_handles_null_keys_and_empty_key_list(spark):
    counts_df = create_small_dataframe(
        spark, [("a", 1), ("a", 2), (None, 4)], "kind string, quantidade bigint"
    )
    assert rows(with_group_total(counts_df, ["kind"])) == to_multiset(
        [("a", 1, 3), ("a", 2, 3), (None, 4, 4)]
    )
    assert rows(with_group_total(counts_df, []), "base") == to_multiset([(7,)] * 3)


def test_composition_zero_fills_missing_categories_and_ignores_unlisted(spark):
    counts_df = create_small_dataframe(
        spark,
        [(1, "x", 3), (1, "?", 9), (2, "?", 1)],
        "year int, label string, quantidade bigint",
    )
    assert rows(composition(counts_df, ["year"], {"label": ["x", "y"]})) == to_multiset(
        [
            (1, "x", 3, 3, 100.0),
            (1, "y", 0, 3, 0.0),
            (2, "x", 0, 0, 0.0),
            (2, "y", 0, 0, 0.0),
        ]
    )
    assert composition(counts_df, ["year"], {"label": []}).isEmpty()


def test_top_by_count_breaks_ties_by_ascending_label(spark):
    counts_df = create_small_dataframe(
        spark,
        [("b", 2), ("a", 2), ("Z", 2), ("c", 5)],
        "label string, quantidade bigint",
    )
    assert rows(
        top_by_count(counts_df, [], ["label"], 3), "label", "place"
    ) == to_multiset([("c", 1), ("Z", 2), ("a", 3)])


def test_rollup_falls_back_to_all_rows_when_filter_matches_nothing(spark):
    counts_df = create_small_dataframe(
        spark,
        [("x", "a", 1), ("y", "b", 3)],
        "kind string, label string, quantidade bigint",
    )
    requests = {"found": {"kind": "x", "no_such_column": 1}, "lost": {"kind": "z"}}
    result_df = filtered_rollups(counts_df, ["label"], requests, limit=5)
    assert rows(
        result_df, "request", "label", "place", "displayed_percent", "fell_back"
    ) == to_multiset(
        [
            ("found", "a", 1, 100.0, False),
            ("lost", "b", 1, 75.0, True),
            ("lost", "a", 2, 25.0, True),
        ]
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark, many_partitions):
    rng = random.Random(1)
    records = [
        (rng.choice("hhhhab"), value) for value in rng.sample(range(10_000), 3000)
    ]
    expected = [
        (group, value, row_number)
        for group in "hab"
        for row_number, value in enumerate(
            sorted((v for g, v in records if g == group), reverse=True), 1
        )
    ]
    numbered_df = with_row_number(
        create_small_dataframe(spark, records, "grp string, value int"),
        ["grp"],
        [desc("value")],
    )
    assert len(numbered_df.inputFiles()) > 4
    assert rows(numbered_df) == to_multiset(expected)


def test_salted_aggregates_spread_skewed_key_across_partitions(spark, many_partitions):
    skewed_df = spark.range(3000).withColumn("grp", greatest("id", lit(1999)))
    joined_df = with_salted_aggregates(skewed_df, "grp", "id", size=F.count("*"))
    assert rows(joined_df, "size") == to_multiset([(2000,)] * 2000 + [(1,)] * 1000)
    assert max(rows(joined_df, spark_partition_id()).values()) < 1000


def test_digest_distinguishes_rows_with_same_concatenation(spark):
    distinct_rows = [
        ["a\x1f", "b"],
        ["a", "\x1fb"],
        ["a", "b"],
        ["ab", ""],
        ["", "ab"],
        ["a ", "b"],
        ["\x1f", None],
    ]
    df = create_small_dataframe(
        spark,
        [(cells,) for cells in [*distinct_rows, ["ab", None], ["\x1f", ""]]],
        "cells array<string>",
    )
    assert df.select(cells_digest("cells")).distinct().count() == len(distinct_rows)


def test_marks_are_counted_once_per_respondent_across_bitmask_words(spark):
    rng = random.Random(2)
    records = [
        (rng.choice([1, 2]), str(rng.randrange(20)), rng.randrange(129))
        for _ in range(3000)
    ]
    df = create_small_dataframe(
        spark, records, "ano_pesquisa int, id_resposta string, mark int"
    )
    expected = to_multiset((year, mark) for year, _, mark in set(records))
    assert rows(count_distinct_people_by_mark(df, 129)) == to_multiset(
        (*key, count) for key, count in expected.items()
    )


def test_collect_small_raises_instead_of_truncating(spark):
    assert len(collect_small(spark.range(3), "numbers", limit=3)) == 3
    with pytest.raises(InputError, match="numbers should be small"):
        collect_small(spark.range(4), "numbers", limit=3)
