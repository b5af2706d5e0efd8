"""Tests for the published indicators on seven synthetic respondents, with hand-computed expected rows.

The answers are chosen so that all candidate denominators differ and each ranking has a tie.
"""

import pytest

from crosswave.functions.rules import CategoryLists, Rule, RuleBook, RuleSet
from crosswave.indicators import published
from crosswave.indicators.crosstabs import with_confidence_intervals
from crosswave.questionnaire import AI_BARRIERS, AI_PRIORITY, AI_RESULTS, AI_USES
from crosswave.runtime import create_small_dataframe
from tests.support import to_multiset, rows

ANSWERS = {
    "funcao_atuacao": ["Dev", "Dev", "BI", "Ops", None, " ", "Dev"],
    "nivel": ["Jr", "Jr", "Jr", "Sr", "Guru", None, "Jr"],
    "faixa_salarial": ["Low", "High", "Odd", None, "Low", "Low", None],
    "regiao": ["Sul", "Sul", "Lua", None, None, "Sul", "Lua"],
    "genero": ["F", "M", "M", "F", "F", "M", "X"],
    "cloud_preferida": ["b, b", "c", "a,", None, "d", None, None],
    "modelo_trabalho_ideal": ["Home", "Home", "Office", "Quit", "Boat", None, "Home"],
    AI_PRIORITY: ["Top", "No", "No", "No", "Eh", None, None],
    AI_USES: ["code and chat", "code", "other", None, None, None, None],
    AI_BARRIERS: ["risk, cost", "cost", "risk", "other", "Não informado", None, "data"],
    AI_RESULTS: ["Sim", "Parcialmente", "Talvez", "Talvez", None, None, None],
}
TAGS = {"uso": ["code", "chat", "unused"], "motivo": ["risk", "data", "cost"]}
RULES = RuleBook(
    {
        name: RuleSet([Rule("word", tag, tag.title()) for tag in tags])
        for name, tags in TAGS.items()
    }
)
CATEGORY_LABELS = {
    "nivel": ["Jr", "Sr"],
    "salario": ["Low", "High"],
    "regiao": ["Sul", "Norte"],
    "genero": ["F", "M"],
    "prioridade": ["Top", "No"],
    "modelo": ["Home", "Office"],
    "intencao": ["Quit"],
}
CATEGORY_LISTS = CategoryLists(
    (name, label, position)
    for name, labels in CATEGORY_LABELS.items()
    for position, label in enumerate(labels, 1)
)


def make_respondents_df(spark, edition):
    schema = ", ".join(["ano_pesquisa int", *[f"{name} string" for name in ANSWERS]])
    return create_small_dataframe(
        spark, [(edition, *answers) for answers in zip(*ANSWERS.values())], schema
    )


@pytest.fixture(scope="module")
def people(spark):
    return make_respondents_df(spark, 2024)


def cells(df):
    return rows(df.drop("ano_pesquisa"))


def test_largest_edition_excludes_open_edition_and_breaks_ties_by_earliest_year(spark):
    counts_df = create_small_dataframe(
        spark,
        [(2023, 1200), (2024, 1200), (2025, 5000)],
        "ano_pesquisa int, quantidade bigint",
    )
    assert cells(published.respondent_kpis(counts_df)) == to_multiset(
        [
            ("2023", 1200, "1.200", 7400, False, True),
            ("2024", 1200, "1.200", 7400, False, False),
            ("2025–2026 (parcial)", 5000, "5.000", 7400, True, False),
        ]
    )


def test_top_functions_denominator_includes_all_non_blank_answers(people):
    assert cells(published.top_functions(people, RULES, limit=2)) == to_multiset(
        [("Dev", 1, 3, 5, 60), ("BI", 2, 1, 5, 20)]
    )


def test_level_denominator_excludes_unlisted_levels(people):
    assert cells(
        published.level_composition(people, RULES, CATEGORY_LISTS)
    ) == to_multiset([("Jr", 1, 4, 5, 80), ("Sr", 2, 1, 5, 20)])


def test_salary_denominator_excludes_unlisted_bands_and_mode_picks_first_on_tie(people):
    assert cells(
        published.salary_by_level(people, RULES, CATEGORY_LISTS).drop(
            "under_one_percent"
        )
    ) == to_multiset(
        [
            ("Jr", "Low", 1, 2, 50),
            ("Jr", "High", 1, 2, 50),
            ("Sr", "Low", 0, 0, 0),
            ("Sr", "High", 0, 0, 0),
        ]
    )
    modal_band_df = published.modal_salary_band(people, RULES, CATEGORY_LISTS)
    assert cells(modal_band_df) == to_multiset(
        [("Jr", "Low", 1, 2, 50), ("Sr", "sem respostas", 0, 0, 0)]
    )


def test_region_denominator_includes_unlisted_regions(people):
    assert cells(published.region_shares(people, RULES, CATEGORY_LISTS)) == to_multiset(
        [("Sul", 3, 5, 60), ("Norte", 0, 5, 0)]
    )


def test_gender_by_level_excludes_unlisted_levels_and_genders(people):
    assert cells(
        published.gender_by_level(people, RULES, CATEGORY_LISTS)
    ) == to_multiset(
        [
            ("Jr", "F", 1, 3, 100 / 3, 50),
            ("Jr", "M", 2, 3, 200 / 3, 50),
            ("Sr", "F", 1, 1, 100, 50),
            ("Sr", "M", 0, 1, 0, 50),
        ]
    )


@pytest.mark.parametrize(("edition", "kind"), [(2024, "Linguagens"), (2025, "Cloud")])
def test_top_technologies_divides_mentions_by_total_respondents(spark, edition, kind):
    assert cells(
        published.top_technologies(make_respondents_df(spark, edition), RULES)
    ) == to_multiset(
        [
            (kind, "b", 1, 2, 7, 200 / 7),
            (kind, "a", 2, 1, 7, 100 / 7),
            (kind, "c", 3, 1, 7, 100 / 7),
        ]
    )


def test_ai_adoption_divides_priorities_by_listed_answers_and_uses_by_total_respondents(
    people,
):
    assert cells(published.ai_adoption(people, RULES, CATEGORY_LISTS)) == to_multiset(
        [
            ("prioridade", "Top", 1, 4, 25),
            ("prioridade", "No", 3, 4, 75),
            ("uso", "Code", 2, 7, 200 / 7),
            ("uso", "Chat", 1, 7, 100 / 7),
        ]
    )


def test_ai_barrier_and_llm_stage_denominators_exclude_missing_answers(people):
    barriers_df = published.top_ai_barriers(people, RULES, limit=2)
    assert cells(barriers_df) == to_multiset(
        [("Cost", 1, 2, 5, 40), ("Risk", 2, 2, 5, 40)]
    )
    stages_df = published.llm_stages(people, RULES, limit=2)
    assert cells(stages_df) == to_multiset(
        [(1, "Talvez", 2, 4, 50), (2, "Piloto (impacto parcial)", 1, 4, 25)]
    )


def test_work_model_uses_different_questions_for_closed_and_open_editions(
    spark, people
):
    both_editions_df = people.union(make_respondents_df(spark, 2025))
    assert rows(
        published.work_model_by_edition(both_editions_df, RULES, CATEGORY_LISTS)
    ) == to_multiset(
        [
            (2024, "ideal", "Home", 6, 3, 4, 75),
            (2024, "ideal", "Office", 6, 1, 4, 25),
            (2025, "intencao", "Quit", 6, 1, 6, 100 / 6),
        ]
    )


def test_wilson_intervals_match_published_examples(spark):
    # Worked examples from Newcombe, Statistics in Medicine 17 (1998), in percent.
    examples = [
        (81, 263, 25.53, 36.62),
        (15, 148, 6.24, 16.05),
        (0, 20, 0.0, 16.11),
        (1, 29, 0.61, 17.18),
    ]
    intervals_df = with_confidence_intervals(
        create_small_dataframe(
            spark,
            [example[:2] for example in examples],
            "quantidade bigint, base bigint",
        )
    )
    rounded_df = intervals_df.selectExpr(
        "quantidade", "base", "round(low_percent, 2)", "round(high_percent, 2)"
    )
    assert rows(rounded_df) == to_multiset(examples)
