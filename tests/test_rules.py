"""Tests for keyword rules and category lists."""

import pytest

from crosswave.functions.rules import CategoryLists, Rule, RuleBook, RuleSet
from tests.support import evaluate_column_function


@pytest.mark.parametrize(
    ("rule", "matching", "others"),
    [
        (Rule("equals", "sul", "x"), [" SUL "], ["sul ok", None]),
        (Rule("equals", "", "x"), [None, " "], ["\xa0"]),
        (Rule("contains", "r$ 2.0", "x"), ["Até R$  2.000"], ["r$ 2x0"]),
        (Rule("contains", "Não", "x"), [], ["Não", "nao"]),
        (Rule("prefix", "nao", "x"), ["NÃO sei"], ["ainda não"]),
        (
            Rule("word", "bi", "x"),
            ["BI", "dados/bi:", "bim e bi", "x_bi"],
            ["bim", "2bi", "ambiente"],
        ),
        (Rule("word", "c++ (x)", "x"), ["usa c++ (x)."], ["cc (x)"]),
        (
            Rule("at_most", "2000", "x"),
            ["de 2.000 a 9.000", "1.2345"],
            ["2.001", "20000", "x"],
        ),
        (Rule("at_most", "02000", "x"), ["0", "002000"], ["9" * 50]),
        (
            Rule("at_least", "20001", "x"),
            ["20.001", "1" + ".000" * 20],
            ["20.000", "3", "", "20,001"],
        ),
        (Rule("at_least", "many", "x"), [], ["7"]),
        (
            Rule("contains", "a", "x", also_term="b", unless_term="c"),
            ["ba"],
            ["a", "abc"],
        ),
        (Rule("pattern", "a", "x"), [], ["a"]),
    ],
)
def test_rule_matches_normalised_text_literally(spark, rule, matching, others):
    expected = dict.fromkeys(matching, "x") | dict.fromkeys(others)
    assert (
        evaluate_column_function(spark, RuleSet([rule]).match, list(expected))
        == expected
    )


def test_category_uses_first_match_and_tags_use_all_matches(spark):
    rules = RuleSet(
        [
            Rule("contains", "b", "B"),
            Rule("contains", "a", "A"),
            Rule("contains", "c", "B"),
        ]
    )
    assert evaluate_column_function(spark, rules.category, ["abc", "ac"]) == {
        "abc": "B",
        "ac": "A",
    }
    assert evaluate_column_function(spark, rules.tags, ["abc", "z", None]) == {
        "abc": ("B", "A"),
        "z": (),
        None: (),
    }
    assert rules.categories == ["B", "A"]


def test_category_truncates_label_but_matches_on_full_text(spark):
    rules = RuleSet([Rule("contains", "end", "Found")])
    expected = {
        "x" * 30_000 + "end": "Found",
        " Some  thing": "Some t",
        None: "Não informado",
    }
    assert (
        evaluate_column_function(
            spark, lambda text: rules.category(text, cut=6), list(expected)
        )
        == expected
    )


def test_missing_rule_set_matches_nothing(spark):
    rules = RuleBook()["unknown"]
    expected = {"a": "Other", " ": "Não informado"}
    assert (
        evaluate_column_function(
            spark, lambda text: rules.category(text, unmatched="Other"), list(expected)
        )
        == expected
    )
    assert evaluate_column_function(spark, rules.tags, ["a"]) == {"a": ()}


@pytest.mark.parametrize(
    ("rule_set", "expected"),
    [
        (
            "nivel",
            {
                "junior": "Júnior",
                "Staff": "Especialista/Staff",
                "": "Não informado",
                "Trainee": "Outro nível",
            },
        ),
        (
            "resultado",
            {
                "Não sei opinar": "Não sabe opinar",
                "Sim, em alguns projetos": "Parcialmente",
                "Sim": "Sim",
            },
        ),
        (
            "salario",
            {
                "de R$ 1.001/mês a R$ 2.000/mês": "Até R$ 2 mil",
                "Acima de R$ 20.000": "Acima de R$ 20 mil",
                "20000": "R$ 16 a 20 mil",
                "a combinar": "a combinar",
            },
        ),
    ],
)
def test_questionnaire_rules_assign_expected_categories(
    spark, rules, rule_set, expected
):
    assert (
        evaluate_column_function(spark, rules[rule_set].category, list(expected))
        == expected
    )


def test_category_lists_sort_by_display_order_then_label():
    category_lists = CategoryLists(
        [("size", "L", 2), ("size", "S", 1), ("size", "K", 2)]
    )
    assert category_lists["size"] == ["S", "K", "L"]
    assert category_lists["unknown"] == []
