"""Tests for crosswalk validation, using a synthetic five-row sheet and hand-computed expected results."""

import pytest
from crosswave.operators import crosswalk, similarity
from crosswave.runtime import create_small_dataframe
from crosswave.sources.uploads import build_headers_df
from tests.support import to_multiset, rows

AGE_HEADER_2023 = "('P1_a ', 'Idade')"
HEADERS = {
    2023: [AGE_HEADER_2023, "obs"],
    2024: ["1.a_idade", "4.d.1 SQL", "a_Cor", "a_cor"],
    2025: ["1.a_idade"],
}
# Fields: line number, question code, label and header for each edition, chosen name, decision.
CROSSWALK_ROWS = [
    (
        1,
        "1.a",
        "Idade",
        AGE_HEADER_2023,
        "Sua idade",
        "1.a_idade",
        "Anos & meses",
        "1.a_idade",
        None,
        "separar:2025",
    ),
    (2, "4.d.1", "Usa SQL", None, "SQL", " 4.D.1  sql", None, None, "Escolha", "OK"),
    (
        3,
        "4.e",
        "SQL livre",
        None,
        "Cor",
        "A_COR",
        None,
        None,
        "escolha",
        "SEPARAR:2023",
    ),
    (4, "9.a", None, None, None, None, "Cor", "gone", None, "OK"),
    (5, "9.a", None, None, None, None, "Cor?", "gone", None, "OK"),
]


@pytest.fixture(scope="module")
def headers(spark):
    return build_headers_df(spark, HEADERS)


@pytest.fixture(scope="module")
def sheet(spark):
    schema = ", ".join(
        [
            "line_no bigint",
            *[f"{name} string" for name in crosswalk.REQUIRED_SHEET_COLUMNS],
        ]
    )
    return create_small_dataframe(
        spark,
        [(line_no, code, "1999", *rest) for line_no, code, *rest in CROSSWALK_ROWS],
        schema,
    )


def test_parses_code_and_label_from_each_header_style(headers):
    dictionary = crosswalk.build_question_dictionary(
        headers.where("survey_year < 2025 and ordinal < 3")
    )
    assert rows(
        dictionary, "bronze_column", "raw_question_code", "raw_question_label"
    ) == to_multiset(
        [
            ("c000", "P1_a", "Idade"),
            ("c001", "obs", "obs"),
            ("c000", "1.a", "idade"),
            ("c001", "4.d.1", "SQL"),
            ("c002", "a", "Cor"),
        ]
    )


def test_coverage_requires_exact_header_match(sheet, headers):
    assert rows(crosswalk.find_coverage_issues(sheet, headers)) == to_multiset(
        [
            (2023, "obs", "missing", 0, None),
            *[
                (2024, header, "missing", 0, None)
                for header in ("4.d.1 SQL", "a_Cor", "a_cor")
            ],
            (2024, " 4.D.1  sql", "extra", 1, 2),
            (2024, "A_COR", "extra", 1, 3),
            (2025, "gone", "extra", 2, 4),
            (2025, "gone", "duplicated", 2, 4),
        ]
    )


def test_normalised_header_resolves_only_on_unique_match(sheet, headers):
    resolved = crosswalk.resolve_headers(sheet.where("line_no < 5"), headers)
    assert rows(resolved, "line_no", "survey_year", "status", "ordinal") == to_multiset(
        [
            *[(1, year, "exact", 0) for year in HEADERS],
            (2, 2024, "normalised", 1),
            (3, 2024, "ambiguous", None),
            (4, 2025, "unresolved", None),
        ]
    )


def test_reports_duplicate_chosen_name_as_conflict(sheet):
    assert rows(crosswalk.find_name_conflicts(sheet)) == to_multiset(
        [
            ("escolha", "two_sources", "2024", "4.d.1,4.e", 2),
            ("escolha", "mixed_kinds", "all", "4.d.1,4.e", 2),
        ]
    )


def test_presence_counts_split_questions_separately(sheet):
    assert rows(crosswalk.presence_by_section(sheet)) == to_multiset(
        [
            ("1", 2, 0, 1, 1, 1),
            ("4", 2, 0, 0, 2, 0),
            ("9", 2, 0, 0, 2, 0),
            ("all", 6, 0, 1, 5, 1),
        ]
    )


def test_suggests_most_similar_earlier_label_and_breaks_ties_by_line_number(sheet):
    assert rows(
        similarity.match_similar_labels(sheet.where("line_no < 5"))
    ) == to_multiset(
        [
            ("1.a", 2024, "1.a", 0.5, "agrees"),
            ("4.d.1", 2024, "4.d.1", 0.5, "agrees"),
            ("4.e", 2024, None, None, "none"),
            ("1.a", 2025, None, None, "none"),
            ("9.a", 2025, "4.e", 1.0, "differs"),
        ]
    )
