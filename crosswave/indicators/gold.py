"""Gold tables: respondent counts by edition and category, each with its share of the group total.

Inputs have one row per respondent, so a row count is already a distinct respondent count. For multi-select
questions, the total counts mentions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crosswave.functions.rules import RuleBook
from crosswave.indicators.dimensions import OTHER_ANSWER, category, job_function
from crosswave.indicators.technologies import TYPE, count_users
from crosswave.operators.counting import (
    CATEGORY,
    QUESTION,
    Dimension,
    count_by,
    count_items,
    count_labels,
    sum_counts_by_labels,
    count_combinations,
)
from crosswave.operators.shares import with_percent, with_group_total
from crosswave.questionnaire import (
    AI_BARRIERS,
    AI_USES,
    COUNT,
    EDITION,
    IDEAL_WORK_MODEL,
    NOT_INFORMED,
    TOTAL,
)

AI_PRIORITY_TYPE = "Prioridade de IA"


def _with_gold_metrics(counts: DataFrame, *group_cols: str) -> DataFrame:
    return with_percent(
        with_group_total(counts, [EDITION, *group_cols], TOTAL), TOTAL, decimals=2
    )


def build_summary_from_counts(respondent_counts: DataFrame) -> DataFrame:
    """Build the summary table from per-edition respondent counts."""
    return with_percent(
        respondent_counts.withColumn(TOTAL, col(COUNT)), TOTAL, decimals=2
    )


def summary(people: DataFrame) -> DataFrame:
    """Count respondents per edition. Each edition's total equals its count."""
    return build_summary_from_counts(count_combinations(people, EDITION))


def profile(people: DataFrame, rules: RuleBook) -> DataFrame:
    """Build the market profile: respondent counts by raw region, raw sector, job function and level."""
    counts = count_by(
        people,
        regiao_amigavel=Dimension("regiao"),
        setor_amigavel=Dimension("setor"),
        funcao_atuacao_amigavel=job_function(rules),
        nivel_amigavel=category(rules, "nivel"),
    )
    return _with_gold_metrics(counts)


def pay(people: DataFrame, rules: RuleBook) -> DataFrame:
    """Count respondents by level and salary band. Pay is reported as a range, so it is categorical, never averaged."""
    bands = category(rules, "salario")
    return _with_gold_metrics(
        count_by(
            people,
            nivel_amigavel=category(rules, "nivel"),
            faixa_salarial_amigavel=bands,
        )
    )


def build_diversity_from_counts(raw_counts: DataFrame, rules: RuleBook) -> DataFrame:
    """Build the diversity table from counts of raw level and gender answers."""
    level, gender = (
        category(rules, rule_set).column() for rule_set in ("nivel", "genero")
    )
    return _with_gold_metrics(
        sum_counts_by_labels(
            raw_counts, [EDITION], nivel_amigavel=level, genero_amigavel=gender
        )
    )


def diversity(people: DataFrame, rules: RuleBook) -> DataFrame:
    """Count respondents by level and gender."""
    return build_diversity_from_counts(
        count_combinations(people, EDITION, "nivel", "genero"), rules
    )


def work_model(people: DataFrame) -> DataFrame:
    """Count respondents by region and declared work model, using the raw answers for both."""
    models = Dimension(IDEAL_WORK_MODEL)
    return _with_gold_metrics(
        count_by(
            people, regiao_amigavel=Dimension("regiao"), modelo_trabalho_amigavel=models
        )
    )


def technologies(people: DataFrame, rules: RuleBook) -> DataFrame:
    """Count respondents who mention each technology, with shares computed within each technology type."""
    return _with_gold_metrics(count_users(people, rules), TYPE)


def ai_questions(rules: RuleBook) -> dict[str, Dimension]:
    """Return dimensions for the three AI questions, each mapping an answer to an array of labels."""
    return {
        AI_PRIORITY_TYPE: category(rules, "prioridade").as_array(),
        "Forma de uso de IA": Dimension(AI_USES, rules["uso_gold"].tags),
        "Resultado com LLM": category(
            rules, "resultado", unmatched=OTHER_ANSWER
        ).as_array(),
    }


def ai(people: DataFrame, rules: RuleBook) -> DataFrame:
    """Count AI priorities, use types and LLM results in one long-format table, excluding non-responses."""
    counts = count_labels(people, ai_questions(rules)).where(
        col(CATEGORY) != NOT_INFORMED
    )
    return _with_gold_metrics(
        counts.withColumnRenamed(QUESTION, "tipo_indicador"), "tipo_indicador"
    )


def ai_barriers(people: DataFrame, rules: RuleBook) -> DataFrame:
    """Count the reasons given for not using AI. A respondent can give more than one."""
    raw_counts = count_combinations(people, EDITION, AI_BARRIERS)
    return _with_gold_metrics(
        count_items(raw_counts, [EDITION], rules["motivo"].tags(AI_BARRIERS), "motivo")
    )
