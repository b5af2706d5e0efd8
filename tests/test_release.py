"""Tests for release quality gates, covering published tables and recorded check results."""

from pathlib import Path

import pytest

from crosswave.errors import QualityGateError
from crosswave.jobs import release, selection
from crosswave.operators.respondents import count_respondents
from crosswave.runtime import create_small_dataframe
from tests.support import to_multiset, read_sheet_file, rows

RESPONSES_SCHEMA = "ano_pesquisa int, arquivo_origem string, id_resposta string"
VALID_RESPONSES = [
    (2023, "f", "a"),
    (2023, "f", " a"),
    (2024, "f", "a"),
    (2025, "f", "b"),
]
GOLD_SCHEMA = "ano_pesquisa int, nivel string, quantidade bigint, total_respondentes bigint, percentual double"


def test_duplicate_keys_are_reported_without_blocking_release(spark, store):
    checks_df = release.release_responses(
        create_small_dataframe(spark, VALID_RESPONSES, RESPONSES_SCHEMA), store
    )
    assert rows(checks_df.where("not passed")) == to_multiset(
        [("key_unique", 1, False, False, True)]
    )
    assert spark.read.parquet(store.path("published", "responses")).count() == len(
        VALID_RESPONSES
    )


def test_blocking_failure_prevents_release_and_records_all_checks(spark, store):
    checks_df = release.release_responses(
        create_small_dataframe(spark, VALID_RESPONSES[:3], RESPONSES_SCHEMA).drop(
            "id_resposta"
        ),
        store,
    )
    assert rows(
        checks_df.where("not passed"), "rule_name", "violations"
    ) == to_multiset(
        [("required_columns", 1), ("id_filled", 3), ("editions_present", 1)]
    )
    assert [
        row["publishable"] for row in read_sheet_file(store.path("checks", "responses"))
    ] == ["false"] * 7
    assert not Path(store.path("published")).exists()


def test_rejected_gold_table_does_not_overwrite_previous_release(spark, store):
    respondent_counts_df = count_respondents(
        create_small_dataframe(spark, VALID_RESPONSES, RESPONSES_SCHEMA)
    )
    valid_records = [(year, "Pleno", 1, 1, 100.0) for year in (2023, 2024, 2025)]
    release.release_gold(
        create_small_dataframe(spark, valid_records, GOLD_SCHEMA),
        "levels",
        ["nivel"],
        respondent_counts_df,
        store,
    )

    invalid_df = create_small_dataframe(
        spark, [(2023, "Não informado", 2, 1, 200.0), valid_records[1]], GOLD_SCHEMA
    )
    assert rows(
        release.release_gold(
            invalid_df, "levels", ["nivel"], respondent_counts_df, store
        )
    ) == to_multiset(
        [
            (2023, 1, 1, 1, 2, 1, 2, False),
            (2024, 1, 0, 0, 1, 1, 0, True),
            (2025, 0, 0, 0, 0, 1, 0, False),
        ]
    )
    assert [
        row["nivel"] for row in read_sheet_file(store.path("published", "levels"))
    ] == ["Pleno"] * 3


def test_reconciliation_detects_stale_summary(spark, store):
    _, summary_table = release.register_responses(
        create_small_dataframe(spark, VALID_RESPONSES[:3], RESPONSES_SCHEMA), store
    )
    reconciliation_df = release.reconcile(
        create_small_dataframe(spark, VALID_RESPONSES, RESPONSES_SCHEMA),
        spark.table(summary_table),
        store,
    )
    assert rows(reconciliation_df, "ano_pesquisa", "reconciled") == to_multiset(
        [(2023, True), (2024, True), (2025, False)]
    )


def test_selection_without_columns_raises_and_records_failure(spark, store):
    spark.range(3).createOrReplaceTempView("unrelated")
    with pytest.raises(QualityGateError, match="none of the selected columns"):
        selection.publish_selection(spark, "unrelated", store)
    [check_result] = read_sheet_file(store.path("checks", "selection"))
    assert (check_result["rule_name"], check_result["passed"]) == (
        "has_columns",
        "false",
    )


def test_missing_columns_are_published_as_nulls_and_recorded(spark, store):
    create_small_dataframe(
        spark, VALID_RESPONSES, RESPONSES_SCHEMA
    ).createOrReplaceTempView("keys_only")
    published_df = selection.publish_selection(spark, "keys_only", store)
    assert rows(published_df) == to_multiset(
        (*keys, *[None] * 31) for keys in VALID_RESPONSES
    )
    assert len(read_sheet_file(store.path("checks", "unasked"))) == 3 * 31


@pytest.mark.parametrize("editions", [3, 20])
def test_register_responses_does_not_sort_by_edition(
    spark, store, write_sorts, editions
):
    records = [(2000 + number % editions, "f", str(number)) for number in range(60)] + [
        (None, "f", "a")
    ]
    silver_table, _ = release.register_responses(
        create_small_dataframe(spark, records, RESPONSES_SCHEMA).coalesce(1), store
    )
    assert rows(
        spark.table(silver_table), "ano_pesquisa", "arquivo_origem", "id_resposta"
    ) == to_multiset(records)
    assert write_sorts == [False]
