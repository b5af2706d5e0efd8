"""Queries for the nine published indicators."""

from pyspark.sql import DataFrame, SparkSession

from crosswave.indicators import published
from crosswave.operators.respondents import count_respondents
from crosswave.sources.dataset import Dataset


def respondent_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 1: respondent counts per edition, the overall total and the largest closed edition."""
    return published.respondent_kpis(
        count_respondents(Dataset(spark, data_dir).responses)
    )


def top_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 2: the five most common job functions per edition."""
    dataset = Dataset(spark, data_dir)
    return published.top_functions(dataset.people, dataset.rules)


def level_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 2: the seniority level distribution per edition."""
    dataset = Dataset(spark, data_dir)
    return published.level_composition(dataset.people, dataset.rules, dataset.lists)


def salary_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 3: the salary band distribution per seniority level."""
    dataset = Dataset(spark, data_dir)
    return published.salary_by_level(dataset.people, dataset.rules, dataset.lists)


def modal_salary_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 3: the most common salary band per seniority level."""
    dataset = Dataset(spark, data_dir)
    return published.modal_salary_band(dataset.people, dataset.rules, dataset.lists)


def region_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 4: each region's share of the respondents who reported a region."""
    dataset = Dataset(spark, data_dir)
    return published.region_shares(dataset.people, dataset.rules, dataset.lists)


def gender_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 5: the gender distribution per seniority level and per edition."""
    dataset = Dataset(spark, data_dir)
    return published.gender_by_level(dataset.people, dataset.rules, dataset.lists)


def top_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 6: the three most mentioned technologies of each type."""
    dataset = Dataset(spark, data_dir)
    return published.top_technologies(dataset.people, dataset.rules)


def ai_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 7: the reported priority of AI and the adoption rate of each usage type."""
    dataset = Dataset(spark, data_dir)
    return published.ai_adoption(dataset.people, dataset.rules, dataset.lists)


def top_ai_barriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 8: the five most common barriers to AI adoption."""
    dataset = Dataset(spark, data_dir)
    return published.top_ai_barriers(dataset.people, dataset.rules)


def llm_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 8: the five most common LLM project stages."""
    dataset = Dataset(spark, data_dir)
    return published.llm_stages(dataset.people, dataset.rules)


def work_model_by_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 9: the ideal work model or, for the open edition, the reaction to a return to the office."""
    dataset = Dataset(spark, data_dir)
    return published.work_model_by_edition(dataset.people, dataset.rules, dataset.lists)
