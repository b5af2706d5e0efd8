"""Tests for profiling raw edition tables and writing their deduplicated and long-format copies."""

import pytest

from crosswave.jobs.raw_tables import store_distinct_rows, store_long_answers
from crosswave.operators.profiling import profile_editions
from crosswave.operators.wide import Question
from crosswave.runtime import create_small_dataframe
from crosswave.sources.csv_files import cell_schema
from tests.support import to_multiset, rows

RECORDS = [
    ("b.csv", "1", "x", None),
    ("b.csv", "1", "x", None),
    ("a.csv", "1", "x", ""),
    ("c.csv", "1 ", " x", "1"),
    ("c.csv", None, "z", "0"),
    ("c.csv", "2", "y", "0"),
    ("c.csv", "3", " ", "0"),
]


@pytest.fixture(scope="module")
def tables(spark):
    return {
        2024: create_small_dataframe(
            spark, RECORDS, "source_file string, c000 string, c001 string, c002 string"
        )
    }


def test_store_distinct_rows_writes_row_from_retained_source_file(spark, tables, store):
    assert rows(store_distinct_rows(spark, tables, store)) == to_multiset(
        [(2024, "1", 3, 2, 2, "a.csv")]
    )
    assert rows(
        spark.read.parquet(store.path("distinct", "edition_2024"))
    ) == to_multiset(RECORDS[2:])


def test_long_answers_keep_source_file_and_response_id(spark, tables, store):
    questions = [
        Question("0.a", 1, False, {2024: 0}),
        Question("1.b", 2, False, {2024: 1}),
    ]
    questions.append(Question("1.c.1", 3, True, {2024: 2}))
    codebook_df = store_long_answers(
        tables, {question.code: question for question in questions}, store
    )
    assert rows(codebook_df.drop("ano_pesquisa", "codigo")) == to_multiset(
        [("x", 4, 6, 1), ("y", 1, 6, 2), ("z", 1, 6, 3)]
    )
    stored_df = spark.read.parquet(store.path("long_answers"))
    assert set(rows(stored_df, "ano_pesquisa", "codigo")) == {(2024, "1.b")}
    assert rows(stored_df, "arquivo_origem", "id_resposta", "answer") == to_multiset(
        [
            *[(f"{name}.csv", "1", "x") for name in "bbac"],
            ("c.csv", None, "z"),
            ("c.csv", "2", "y"),
        ]
    )


def test_profile_editions_handles_wide_narrow_and_empty_tables(spark, tables):
    def make_record(source_file, *filled_indices):
        return source_file, *[
            "x" if i in filled_indices else "" if i % 2 else None for i in range(130)
        ]

    records = [
        make_record("a.csv", 0, 63, 64),
        make_record("b.csv", 0, 63, 64),
        make_record(None, 0, 129),
        make_record("a.csv"),
    ]
    wide_df = create_small_dataframe(
        spark, records, f"source_file string, {cell_schema(130)}"
    )
    assert rows(
        profile_editions({**tables, 2023: wide_df.limit(0), 2025: wide_df})
    ) == to_multiset(
        [
            (2023, 0, 130, 0, 0, 0, 130),
            (2024, 7, 3, 3, 2, 4, 0),
            (2025, 4, 130, 2, 1, 512, 126),
        ]
    )
