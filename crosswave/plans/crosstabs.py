"""Cross-tabulations that supplement the published indicators."""

from pyspark.sql import DataFrame, SparkSession

from crosswave.indicators import crosstabs, technologies
from crosswave.operators.respondents import deduplicate_responses, filter_latest_edition
from crosswave.questionnaire import EDITION
from crosswave.sources.dataset import Dataset


def filtered_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest edition's top sector and job function pairs for the senior and director levels."""
    dataset = Dataset(spark, data_dir)
    respondents_df = deduplicate_responses(filter_latest_edition(dataset.responses))
    return crosstabs.sectors_by_level(
        respondents_df, dataset.rules, ["Sênior", "Diretoria"]
    )


def nested_top_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest edition's technology types by total count and return the top three technologies of each."""
    dataset = Dataset(spark, data_dir)
    return technologies.nested_top(
        deduplicate_responses(filter_latest_edition(dataset.responses)), dataset.rules
    ).drop(EDITION)


def gender_by_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gender distribution of each job function, per seniority level and overall."""
    dataset = Dataset(spark, data_dir)
    return crosstabs.gender_by_function(dataset.people, dataset.rules, dataset.lists)


def technology_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adoption rates of twelve common tools by job function."""
    dataset = Dataset(spark, data_dir)
    return crosstabs.tool_adoption(dataset.people, dataset.rules)


def ai_use_by_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of respondents reporting each type of AI use, by job function."""
    dataset = Dataset(spark, data_dir)
    return crosstabs.ai_use_by_function(dataset.people, dataset.rules)


def region_level_work_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of current work models by region and seniority level."""
    dataset = Dataset(spark, data_dir)
    return crosstabs.region_level_work_model(
        dataset.people, dataset.rules, dataset.lists
    )


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-edition shares for women, top salary band, remote work, AI as top priority and skills gaps."""
    dataset = Dataset(spark, data_dir)
    return crosstabs.executive_kpis(dataset.people, dataset.rules)


def share_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in seniority, gender, region and salary band shares between consecutive editions."""
    dataset = Dataset(spark, data_dir)
    return crosstabs.with_edition_change(
        crosstabs.category_shares(dataset.people, dataset.rules, dataset.lists)
    )


def share_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seniority, gender, region and salary band shares with 95% confidence intervals."""
    dataset = Dataset(spark, data_dir)
    return crosstabs.with_confidence_intervals(
        crosstabs.category_shares(dataset.people, dataset.rules, dataset.lists)
    )


def technology_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of technologies mentioned by the same respondent."""
    dataset = Dataset(spark, data_dir)
    return technologies.named_together(dataset.people, dataset.rules)
