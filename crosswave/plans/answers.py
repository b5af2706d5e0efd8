"""Queries for standardised answers and the free-text reports analysts use to maintain category rules."""

from pyspark.sql import DataFrame, SparkSession

from crosswave.indicators import answers, dimensions, technologies
from crosswave.questionnaire import (
    AI_BARRIERS,
    AI_USES,
    DATA_LAKE,
    DATA_WAREHOUSE,
    DRIFTED_COLUMNS,
    IDEAL_WORK_MODEL,
    RULE_SET_ANSWERS,
)
from crosswave.sources.dataset import Dataset

OPEN_ANSWERS = ("setor", "cargo_atual", "estado", "nivel_ensino")


def standardise_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorise each respondent's answers using the eight main rule sets."""
    dataset = Dataset(spark, data_dir)
    return dimensions.standardise(dataset.people, dataset.rules)


def technology_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the technology answers in long format, with one row per respondent, type and technology."""
    dataset = Dataset(spark, data_dir)
    return technologies.mentions(dataset.people, dataset.rules)


def valid_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid answers per edition for each question used by the indicators."""
    questions = [*RULE_SET_ANSWERS.values(), "setor", AI_USES, AI_BARRIERS]
    return answers.count_valid_answers(Dataset(spark, data_dir).people, questions)


def category_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent sectors, job titles, states and education levels."""
    return answers.top_answers(Dataset(spark, data_dir).people, OPEN_ANSWERS)


def answer_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group spelling variants of sectors, job titles, states and education levels."""
    return answers.spellings(Dataset(spark, data_dir).people, OPEN_ANSWERS)


def unmatched_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answers that do not match any keyword rule."""
    dataset = Dataset(spark, data_dir)
    rule_sets = [
        "funcao",
        "nivel",
        "genero",
        "regiao",
        "modelo",
        "salario",
        "prioridade",
    ]
    return answers.find_unrecognised_answers(dataset.people, dataset.rules, rule_sets)


def answer_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect semantic drift between editions in the stored technology and work model columns."""
    stored_cols = sorted({name for pair in DRIFTED_COLUMNS.values() for name in pair})
    return answers.detect_column_drift(
        Dataset(spark, data_dir).people,
        [*stored_cols, DATA_LAKE, DATA_WAREHOUSE, IDEAL_WORK_MODEL],
    )


def technology_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group free-text data lake and warehouse names with their misspellings to suggest alias rules."""
    return answers.group_similar_names(
        Dataset(spark, data_dir).responses, [DATA_LAKE, DATA_WAREHOUSE]
    )
