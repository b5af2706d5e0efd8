"""Standard dimensions that map raw answers to categories."""

from functools import partial

from pyspark.sql import DataFrame

from crosswave.functions.rules import RuleBook
from crosswave.operators.counting import Dimension
from crosswave.questionnaire import EDITION, RESPONSE_ID, RULE_SET_ANSWERS

OTHER_FUNCTION = "Outra atuação"
OTHER_ANSWER = "Outra resposta"

# Maximum chart label length for unmatched answers, in characters, by rule set.
LABEL_LENGTHS = {
    "funcao": 28,
    "modelo": 32,
    "salario": 22,
    "resultado": 22,
    "tecnologia": 22,
}


def category(
    rules: RuleBook,
    rule_set: str,
    answer_col: str | None = None,
    unmatched: str | None = None,
) -> Dimension:
    """Build a dimension that applies a rule set to ``answer_col``, or to the rule set's default column.

    Unmatched text is replaced with ``unmatched`` if given, and passed through otherwise.
    """
    return Dimension(
        answer_col or RULE_SET_ANSWERS[rule_set],
        partial(rules[rule_set].category, unmatched=unmatched),
    )


def chart_label(rules: RuleBook, rule_set: str) -> Dimension:
    """Like ``category``, but truncate unmatched text to fit a chart label."""
    return Dimension(
        RULE_SET_ANSWERS[rule_set],
        partial(rules[rule_set].category, cut=LABEL_LENGTHS.get(rule_set)),
    )


def job_function(rules: RuleBook) -> Dimension:
    """Build the job function dimension, grouping all unmatched answers into one category."""
    return category(rules, "funcao", unmatched=OTHER_FUNCTION)


def standardise(people: DataFrame, rules: RuleBook) -> DataFrame:
    """Return each respondent's standardised labels, with one column named after each rule set."""
    labels = [
        chart_label(rules, rule_set).column().alias(rule_set)
        for rule_set in RULE_SET_ANSWERS
    ]
    return people.select(EDITION, RESPONSE_ID, *labels)
